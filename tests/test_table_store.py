"""Stored tables: batches that readers see whole or not at all, and builds that are published at once."""

from __future__ import annotations

import datetime as dt
import random

from starmart.operators.history import scd2_replay, scd2_with_late_rows
from starmart.session import new_work_dir
from starmart.sources.tables import TableStore, publish_views


def _store(spark):
    return TableStore(spark, new_work_dir(spark, "store"))


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_a_half_finished_append_is_never_seen(spark):
    store = _store(spark)
    store.append("t", spark.range(3), "first")
    stopped = store.batch_path("t", "second")
    spark.range(3, 5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert _ids(store.read("t")) == [0, 1, 2]
    for _ in range(2):  # tried again, and once more after it was added
        store.append("t", spark.range(3, 7), "second")
        assert _ids(store.read("t")) == list(range(7))
    store.append("t", spark.range(7, 8))
    store.append("t", spark.range(7, 8))
    assert _ids(store.read("t")) == [*range(8), 7]
    store.overwrite("t", store.read("t").distinct())
    store.append("t", spark.range(8, 9))
    assert _ids(store.read("t")) == list(range(9))


def test_files_of_a_table_are_asked_for_its_columns_once(spark):
    store, context = _store(spark), spark.sparkContext
    store.overwrite("t", spark.range(3))
    store.read("t")
    context.setJobGroup("read again", "")
    try:
        again = store.read("t")
        assert not list(context.statusTracker().getJobIdsForGroup("read again"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert _ids(again) == [0, 1, 2]
    store.append("t", spark.range(3, 4))
    assert _ids(store.read("t")) == [0, 1, 2, 3]


def test_readers_keep_one_build_until_the_next_is_published(spark):
    store = _store(spark)
    store.overwrite("a", spark.range(2))
    store.append("b", spark.range(2))
    store.publish(["a", "b"])
    store.overwrite("a", spark.range(5))
    store.append("b", spark.range(2, 5))
    assert {name: _ids(df) for name, df in store.published().items()} == {"a": [0, 1], "b": [0, 1]}
    store.publish(["a", "b"])
    assert publish_views(store) == ["a", "b"]
    assert spark.sql("SELECT count(*) AS n FROM a JOIN b USING (id)").first().n == 5


def test_late_rows_take_their_place_in_the_history(spark):
    rng = random.Random(4)
    columns = "k int, tracked string, other int, at timestamp_ntz"
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rows = [(k, rng.choice(["a", "b", None]), rng.randint(0, 99), day(n)) for k in range(40) for n in rng.sample(range(30), rng.randint(1, 9))]
    rng.shuffle(rows)
    rows += rows[:10]
    options = ("k", ["tracked"], "at")
    history = applied = None
    for at in range(0, len(rows), 70):
        batch = spark.createDataFrame(rows[at : at + 70], columns)
        for _ in range(2):  # applied again, the batch changes nothing
            history = scd2_with_late_rows(batch, applied, *options, history, ["k", "tracked", "other"]).checkpoint()
            applied = batch if applied is None else applied.unionAll(batch)
        once = scd2_replay(spark.createDataFrame(rows[: at + 70], columns), *options)
        assert sorted(map(str, history.collect())) == sorted(map(str, once.collect()))
