"""Rows that pass into a system with enforced keys, against plain loops over the tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from starmart.plans import jobs, migration
from starmart.sources.schemas import SPECS

from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_migration_copy_matches_plain_loops(spark, folder):
    kept, want = {}, {}
    for name in migration.TABLES:
        source = rows = pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()
        if name in ("rental", "payment"):
            rows = {r[SPECS[name].primary_key]: r for r in rows}.values()
        if name == "members":
            rows = {r["memberid"]: r for r in sorted(rows, key=lambda r: r["extracted_at"])}.values()
        limits = {c: SPECS[name].length_limit(c) for c in SPECS[name].string_columns}
        parents = [(c, {p[key] for p in kept[table]}) for c, table, key in SPECS[name].foreign_keys if table in kept]
        good = [
            r for r in rows
            if all(len(r[c] or "") <= most for c, most in limits.items()) and all(r[c] is None or r[c] in keys for c, keys in parents)
        ]
        kept[name] = good
        want[name] = (len(source), len(good), len(rows) - len(good), len(source) - len(rows))
    got = {r.table_name: tuple(r)[1:] for r in jobs.migration_copy(spark, data_dir(folder)).collect()}
    assert got == want
    assert sum(r[2] for r in want.values()) > 0


def test_rejected_rows_name_the_first_rule_they_break(spark):
    genres = spark.createDataFrame([(1, "Drama")], SPECS["genre"].ddl())
    titles = [(1, "x" * 257, 9), (2, "ok", 9), (3, "ok", None), (4, None, 1)]
    dvds = spark.createDataFrame([(i, t, g, None, None, None, 1, 1, 0) for i, t, g in titles], SPECS["dvd"].ddl())
    checked = migration.with_broken_rule(dvds, SPECS["dvd"], {"genre": genres})
    assert {r.dvdid: r.broken_rule for r in checked.collect()} == {1: "max_length(dvdtitle)", 2: "foreign_key(genreid)", 3: None, 4: None}
