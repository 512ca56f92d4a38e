"""Incremental loads and type-2 history on hand-built batches, plus a brute-force replay."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pyarrow.parquet as pq

from starmart.operators.history import append_latest_batch, append_new_keys, append_since, scd2_replay
from starmart.plans.staging import MEMBER_COLS, MEMBER_TRACKED, members_snapshot

from tests.conftest import data_dir

T1, T2, T3 = dt.datetime(2023, 1, 1, 2), dt.datetime(2023, 1, 2, 2), dt.datetime(2023, 1, 3, 2)
SCHEMA = "id bigint, email string, phone bigint, plan bigint, ts timestamp_ntz"


def replay(spark, rows, history=None):
    df = spark.createDataFrame(rows, SCHEMA)
    return scd2_replay(df, "id", ["email", "phone"], "ts", history, ["id", "email", "phone", "plan"])


def versions(df):
    rows = [(r.id, r.email, r.phone, r.plan, r.valid_from, r.valid_to) for r in df.collect()]
    return sorted(rows, key=lambda t: (t[0], t[4]))


def test_scd2_rules(spark):
    rows = [
        (1, "a@x", 5, 1, T1), (1, "b@x", 5, 1, T2),  # tracked change
        (2, "c@x", None, 1, T1), (2, "c@x", 7, 1, T2),  # NULL to a value is a change
        (3, "d@x", 1, 1, T1), (3, "d@x", 1, 2, T2),  # untracked change keeps the version
        (4, "e@x", 1, 1, T1),  # absent later: stays open
        (5, "f@x", 1, 1, T2), (5, "f@x", 1, 1, T2),  # new key, repeated row counts once
        (6, None, None, 1, T1), (6, None, None, 1, T3),  # NULL to NULL is no change
    ]
    got = versions(replay(spark, rows))
    assert got == [
        (1, "a@x", 5, 1, T1, T2), (1, "b@x", 5, 1, T2, None),
        (2, "c@x", None, 1, T1, T2), (2, "c@x", 7, 1, T2, None),
        (3, "d@x", 1, 1, T1, None),
        (4, "e@x", 1, 1, T1, None),
        (5, "f@x", 1, 1, T2, None),
        (6, None, None, 1, T1, None),
    ]


def test_scd2_continues_history_and_rerun_adds_nothing(spark):
    first = replay(spark, [(1, "a@x", 5, 1, T1), (2, "z@x", 1, 1, T1)])
    first = spark.createDataFrame(first.collect(), first.schema)
    batch = [(1, "b@x", 5, 1, T2), (2, "z@x", 1, 9, T2), (3, "n@x", 1, 1, T2)]
    second = replay(spark, batch, first)
    second = spark.createDataFrame(second.collect(), second.schema)
    want = [
        (1, "a@x", 5, 1, T1, T2), (1, "b@x", 5, 1, T2, None),
        (2, "z@x", 1, 1, T1, None),
        (3, "n@x", 1, 1, T2, None),
    ]
    assert versions(second) == want
    assert versions(replay(spark, batch, second)) == want


def brute_force_history(rows):
    """Apply extracts one by one, exactly as the history rules say."""
    out, open_ = [], {}
    for ts in sorted({r["extracted_at"] for r in rows}):
        batch = {tuple(r.items()): r for r in rows if r["extracted_at"] == ts}.values()
        for r in batch:
            k = r["memberid"]
            cur = open_.get(k)
            if cur is None or any(cur[c] != r[c] for c in MEMBER_TRACKED):
                if cur is not None:
                    cur["valid_to"] = ts
                new = {c: r[c] for c in MEMBER_COLS}
                new.update(valid_from=ts, valid_to=None)
                out.append(new)
                open_[k] = new
    return Counter(tuple(v[c] for c in [*MEMBER_COLS, "valid_from", "valid_to"]) for v in out)


def test_member_history_matches_brute_force_on_odd_rows(spark):
    root = data_dir("odd")
    rows = pq.read_table(f"{root}/members.parquet").to_pylist()
    got = members_snapshot(spark.read.parquet(f"{root}/members.parquet"))
    cols = [*MEMBER_COLS, "valid_from", "valid_to"]
    assert Counter(tuple(r[c] for c in cols) for r in got.collect()) == brute_force_history(rows)


def days(spark, ds):
    return spark.createDataFrame([(d, dt.datetime(2023, 1, d)) for d in ds], "k bigint, ts timestamp_ntz")


def test_latest_batch_and_since(spark):
    target, source = days(spark, [1, 2]), days(spark, [1, 2, 3, 4])
    assert sorted(r.k for r in append_latest_batch(source, target, "ts").collect()) == [4]
    since = append_since(source, target, "ts", ["k", "ts"])
    assert sorted(r.k for r in since.collect()) == [3, 4]
    loaded = target.unionByName(since)
    assert append_since(source, loaded, "ts", ["k", "ts"]).count() == 0
    assert append_since(source, None, "ts", ["k", "ts"]).count() == 4


def test_append_new_keys_keeps_batch_repeats(spark):
    target = spark.createDataFrame([(1, "a")], "id bigint, v string")
    batch = spark.createDataFrame([(1, "changed"), (2, "b"), (2, "b")], "id bigint, v string")
    got = sorted(tuple(r) for r in append_new_keys(batch, target, ["id"]).collect())
    assert got == [(2, "b"), (2, "b")]


def test_append_since_equals_brute_force(spark):
    rnd = random.Random(3)

    def rows(n):
        out = []
        for _ in range(n):
            d = rnd.choice([None, 1, 2, 3, 4, 5, 6, 6])
            out.append((rnd.randint(0, 4), None if d is None else dt.datetime(2023, 1, d)))
        return out

    schema = "k bigint, ts timestamp_ntz"
    for _ in range(4):
        target_rows, source_rows = rows(12), rows(20) + [(9, None)] * 2
        target = spark.createDataFrame(target_rows, schema)
        source = spark.createDataFrame(source_rows, schema)
        got = Counter(tuple(r) for r in append_since(source, target, "ts", ["k", "ts"]).collect())
        dated = [t for _, t in target_rows if t is not None]
        latest = max(dated) if dated else None
        loaded = {(k, t) for k, t in target_rows if k is not None and t is not None}
        want = Counter(
            (k, t)
            for k, t in source_rows
            if (latest is None or (t is not None and t >= latest)) and not (t is not None and (k, t) in loaded)
        )
        assert got == want
