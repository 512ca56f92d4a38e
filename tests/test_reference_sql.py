"""Every job with reference SQL returns exactly the SQL's rows, on clean and odd tables."""

from __future__ import annotations

import pytest

from starmart.plans import jobs
from starmart.plans.sql import REFERENCE_SQL

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), REFERENCE_SQL[name], df.columns)
    assert_same_rows(got, want)
