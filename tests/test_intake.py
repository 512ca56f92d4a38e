"""Raw lines are taken in exactly once, also when a run dies between its two tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from starmart.session import new_work_dir
from starmart.sources.schemas import DVDREVIEW
from starmart.sources.tables import TableStore
from starmart.streaming.intake import account_for_lines, reject_table, take_in_lines


class _DiesOnce(TableStore):
    """A store that fails when rejected lines are first added, after the good ones were."""

    def append(self, name, df, batch=None):
        if name == reject_table("dvdreview"):
            raise RuntimeError("made-up crash for the test")
        super().append(name, df, batch)


def test_a_stop_between_rows_and_rejects_repeats_nothing(spark):
    landing = tempfile.mkdtemp(prefix="lines-")
    good, bad = "1,2,5,2020-01-01 00:00:00,fine", "1,2,5,yesterday,made-up bad line"
    for name, lines in {"a.csv": ["memberid,dvdid", good, bad], "b.csv": [good, good], "empty.csv": []}.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as file:
            file.write("".join(f"{line}\n" for line in lines))
    work = new_work_dir(spark, "intake_test")
    with pytest.raises(Exception):
        take_in_lines(spark, landing, DVDREVIEW, _DiesOnce(spark, f"{work}/t"), f"{work}/ckpt", files_per_batch=1)
    store = TableStore(spark, f"{work}/t")
    for _ in range(2):
        take_in_lines(spark, landing, DVDREVIEW, store, f"{work}/ckpt")
        found = account_for_lines(spark, landing, DVDREVIEW, store).collect()
        assert {os.path.basename(r.source_file): tuple(r)[1:] for r in found} == {"a.csv": (3, 1, 2), "b.csv": (2, 2, 0), "empty.csv": (0, 0, 0)}
