"""Streaming loaders and maintained tables on small hand-made files, with late rows and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from collections import Counter

import pytest

from starmart.operators.history import month_end_snapshot
from starmart.plans.staging import members_snapshot
from starmart.sources.schemas import DVD_DAILY_STOCK, DVDREVIEW, MEMBERS
from starmart.streaming.loaders import load_new_files
from starmart.streaming.maintained import (
    maintain_members_snapshot,
    maintain_month_end_stock,
    read_members_snapshot,
    read_month_end_stock,
)

STOCK = ["dvdquantityonhand", "dvdquantityonrent", "dvdquantitylost"]


def land(spark, rows, schema, folder, name, order):
    """Write one Parquet file into ``folder`` with a modification time that follows ``order``."""
    tmp = tempfile.mkdtemp(prefix="land-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    dst = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(tmp, part), dst)
    stamp = time.time() - 1000 + order
    os.utime(dst, (stamp, stamp))


def test_month_end_stream_takes_late_rows(spark):
    d = dt.datetime
    files = [
        [(1, d(2023, 1, 5), 5, 1, 0), (1, d(2023, 1, 20), 4, 2, 0), (2, d(2023, 1, 9), 3, 0, None)],
        [(1, d(2023, 2, 3), 6, 0, 1), (1, d(2023, 2, 3), 6, 0, 1), (2, d(2023, 2, 1), None, 1, 0)],
        # Late rows: one later than the kept January row, one earlier.
        [(1, d(2023, 1, 31, 23), 9, 9, 9), (2, d(2023, 1, 2), 1, 1, 1)],
    ]
    root = tempfile.mkdtemp(prefix="me-")
    landing = os.path.join(root, "landing")
    for i, rows in enumerate(files):
        land(spark, rows, DVD_DAILY_STOCK.ddl(), landing, f"stock-{i}", i)
    state = {"n": 0}

    def crash_once(batch, epoch):
        if epoch == 1 and not state["n"]:
            state["n"] = 1
            raise RuntimeError("made-up crash for the test")

    with pytest.raises(Exception):
        maintain_month_end_stock(spark, landing, f"{root}/t", 1, crash_once)
    maintain_month_end_stock(spark, landing, f"{root}/t", 1)
    got = Counter(tuple(r) for r in read_month_end_stock(spark, f"{root}/t").collect())
    allrows = spark.createDataFrame([r for f in files for r in f], DVD_DAILY_STOCK.ddl())
    want_df = month_end_snapshot(allrows, ["dvdid"], "stocktimestamp", STOCK).select(
        "dvdid", "monthid", "stocktimestamp", *STOCK
    )
    assert got == Counter(tuple(r) for r in want_df.collect())
    assert got[(1, 202301, d(2023, 1, 31, 23), 9, 9, 9)] == 1


def test_new_files_load_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="nf-")
    landing, target, ckpt = f"{root}/landing", f"{root}/target", f"{root}/ckpt"
    # Made-up review rows for the test, with a repeated row and a NULL comment.
    waves = [
        [(1, 10, 5, dt.datetime(2020, 1, 1), "fine"), (1, 10, 5, dt.datetime(2020, 1, 1), "fine")],
        [(2, 11, None, None, None)],
        [(3, 12, 1, dt.datetime(2021, 5, 5), "a, b \n c")],
    ]
    land(spark, waves[0], DVDREVIEW.ddl(), landing, "r-0", 0)
    land(spark, waves[1], DVDREVIEW.ddl(), landing, "r-1", 1)
    load_new_files(spark, landing, DVDREVIEW, target, ckpt, files_per_batch=1)
    load_new_files(spark, landing, DVDREVIEW, target, ckpt)
    land(spark, waves[2], DVDREVIEW.ddl(), landing, "r-2", 2)
    load_new_files(spark, landing, DVDREVIEW, target, ckpt)
    load_new_files(spark, landing, DVDREVIEW, target, ckpt)
    got = Counter(tuple(r) for r in spark.read.parquet(target).select(*DVDREVIEW.column_names).collect())
    assert got == Counter(r for w in waves for r in w)


def test_files_far_older_than_loaded_ones_are_loaded(spark):
    root = tempfile.mkdtemp(prefix="old-")
    landing, target, ckpt = f"{root}/landing", f"{root}/target", f"{root}/ckpt"
    # Made-up review rows for the test.
    land(spark, [(1, 10, 5, None, "new")], DVDREVIEW.ddl(), landing, "r-0", 0)
    load_new_files(spark, landing, DVDREVIEW, target, ckpt)
    land(spark, [(2, 10, 5, None, "old")], DVDREVIEW.ddl(), landing, "r-1", 1)
    newest = max(os.path.getmtime(f"{landing}/{f}") for f in os.listdir(landing))
    old = next(f for f in os.listdir(landing) if "r-1" in f)
    os.utime(f"{landing}/{old}", (newest - 30 * 86400,) * 2)
    for _ in range(2):
        load_new_files(spark, landing, DVDREVIEW, target, ckpt)
    assert sorted(r.memberid for r in spark.read.parquet(target).collect()) == [1, 2]


def _member(mid, last, addr, email, extracted, first="Ann", plan=1):
    """A made-up member extract row for the test."""
    since = dt.datetime(2016, 1, 1)
    return (mid, first, last, None, addr, 7, None, email, "x", plan, since, extracted)


def test_members_stream_continues_in_order_and_replays_late_extracts(spark):
    d = dt.datetime
    files = [
        [_member(1, "Ng", "1 A St", "a@x", d(2020, 1, 1, 2)), _member(2, "O'Neil", None, None, d(2020, 1, 1, 2))],
        # Repeated row, a tracked change (address) and an untracked one (plan).
        [_member(1, "Ng", "2 B St", "a@x", d(2020, 1, 2, 2)), _member(1, "Ng", "2 B St", "a@x", d(2020, 1, 2, 2)),
         _member(2, "O'Neil", None, None, d(2020, 1, 2, 2), plan=2)],
        # New member, and member 2 gets an email.
        [_member(3, "Ruiz", "", "r@x", d(2020, 1, 4, 2)), _member(2, "O'Neil", None, "o@x", d(2020, 1, 4, 2))],
        # Late extract between the first two days: member 1 had changed surname.
        [_member(1, "Ngo", "1 A St", "a@x", d(2020, 1, 1, 14))],
        # In order again after the late one.
        [_member(1, "Ngo", "2 B St", " A@x", d(2020, 1, 5, 2)), _member(3, "Ruiz", "", "r@x", d(2020, 1, 5, 2))],
    ]
    root = tempfile.mkdtemp(prefix="ms-")
    landing = os.path.join(root, "landing")
    for i, rows in enumerate(files):
        land(spark, rows, MEMBERS.ddl(), landing, f"members-{i}", i)
    state = {"n": 0}

    def crash_once(batch, epoch):
        if epoch == 2 and not state["n"]:
            state["n"] = 1
            raise RuntimeError("made-up crash for the test")

    with pytest.raises(Exception):
        maintain_members_snapshot(spark, landing, f"{root}/t", 1, crash_once)
    maintain_members_snapshot(spark, landing, f"{root}/t", 1, stop_after_batches=1)
    maintain_members_snapshot(spark, landing, f"{root}/t", 1)
    got = read_members_snapshot(spark, f"{root}/t")
    allrows = spark.createDataFrame([r for f in files for r in f], MEMBERS.ddl())
    want = members_snapshot(allrows).select(*got.columns)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    assert got.filter("memberid = 1").count() == 4
