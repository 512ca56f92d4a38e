"""Tables kept up to date while their input streams in.

Both maintained tables follow one pattern, chosen so that the result never
depends on micro-batch boundaries, arrival order or restarts:

1. Each micro-batch's rows are written to an *input log*, partitioned by the
   table's partition key and, inside it, by the batch's epoch
   (``<log>/<key>=<value>/epoch=<n>``). Dynamic partition overwrite replaces
   exactly that epoch's folders, so a micro-batch replayed after a crash
   rewrites the same files instead of adding copies.
2. The partitions the batch touched are recomputed from all logged rows of
   those partitions and written over the table's partitions with dynamic
   partition overwrite. Other partitions are not touched.

The recomputation lists and reads only the touched partitions' folders of the
log, so a late row costs one partition's rebuild, and no row is ever dropped
for being late. ``month_end_stock`` is partitioned by month; the member history
by a hash bucket of the member id.

The member history does not replay every logged extract on each micro-batch,
which would make a long-running stream cost the square of its length: a batch
whose extracts are all newer than every extract applied so far continues the
stored versions of its buckets instead (applying an extract twice opens
nothing, so a replayed batch is harmless). The newest applied extract time is
recorded per epoch under ``_applied``. A late or undated extract, and a bucket
with no stored folder, are rebuilt from the log as above.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.history import latest_row_per_group
from starmart.operators.sets import union_all
from starmart.plans.staging import MEMBER_COLS, members_snapshot
from starmart.sources.schemas import DVD_DAILY_STOCK, MEMBERS, TableSpec
from starmart.sources.tables import HadoopFS
from starmart.streaming.loaders import BatchHook, file_stream, run_until_done

STOCK_VALUES = ["dvdquantityonhand", "dvdquantityonrent", "dvdquantitylost"]

# Buckets of the member history; a micro-batch rebuilds only the buckets of
# the members it carries.
MEMBER_BUCKETS = 64


def _touched(batch: DataFrame, key: str) -> list:
    """Distinct partition values of a micro-batch (at most one per partition)."""
    return [r[0] for r in batch.select(key).distinct().collect()]


def _applied_until(spark: SparkSession, applied_dir: str, epoch: int):
    """Latest input time applied by the micro-batches before ``epoch`` (None if none)."""
    if not HadoopFS(spark).exists(applied_dir):
        return None
    done = spark.read.parquet(applied_dir).filter(F.col("epoch") < epoch)
    return done.agg(F.max("applied_until")).first()[0]


def _maintain(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    log_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    key: str,
    add_key: Callable[[DataFrame], DataFrame],
    rebuild: Callable[[DataFrame], DataFrame],
    files_per_batch: int,
    after_batch: BatchHook | None,
    stop_after_batches: int | None,
    advance: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ts: str | None = None,
    applied_dir: str | None = None,
) -> None:
    fs = HadoopFS(spark)

    def apply(batch: DataFrame, epoch: int) -> None:
        keyed = add_key(batch).withColumn("epoch", F.lit(epoch))
        (
            keyed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key, "epoch")
            .parquet(log_dir)
        )
        touched = _touched(keyed, key)
        replay, carry_on = touched, []
        if advance is not None and touched:
            lo, hi, undated = keyed.agg(
                F.min(ts), F.max(ts), F.count_if(F.col(ts).isNull())
            ).first()
            mark = _applied_until(spark, applied_dir, epoch)
            # Input newer than everything applied continues the stored rows of
            # its partitions; late or undated input, and partitions with no
            # stored folder, are rebuilt from the whole log.
            if mark is not None and lo is not None and lo > mark and not undated:
                carry_on = [v for v in touched if fs.exists(f"{table_dir}/{key}={v}")]
                replay = [v for v in touched if v not in carry_on]
        parts = []
        if replay:
            paths = [f"{log_dir}/{key}={v}" for v in replay]
            parts.append(rebuild(spark.read.option("basePath", log_dir).parquet(*paths).drop("epoch")))
        if carry_on:
            paths = [f"{table_dir}/{key}={v}" for v in carry_on]
            stored = spark.read.option("basePath", table_dir).parquet(*paths)
            parts.append(advance(stored, keyed.filter(F.col(key).isin(carry_on)).drop("epoch")))
        if parts:
            (
                union_all(parts)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(key)
                .parquet(table_dir)
            )
        if advance is not None and touched:
            mark_row = spark.createDataFrame([(epoch, hi)], f"epoch bigint, applied_until {dict(keyed.dtypes)[ts]}")
            (
                mark_row.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("epoch")
                .parquet(applied_dir)
            )
        if after_batch is not None:
            after_batch(batch, epoch)

    query = (
        file_stream(spark, source_dir, spec, "parquet", files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query, stop_after_batches)


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("monthid", (F.year("stocktimestamp") * 100 + F.month("stocktimestamp")).cast("bigint"))


def _month_end(logged: DataFrame) -> DataFrame:
    out = latest_row_per_group(logged, ["dvdid", "monthid"], "stocktimestamp", STOCK_VALUES)
    return out.select("dvdid", "monthid", "stocktimestamp", *STOCK_VALUES)


def maintain_month_end_stock(
    spark: SparkSession,
    source_dir: str,
    root: str,
    files_per_batch: int = 1,
    after_batch: BatchHook | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Keep ``<root>/month_end_stock`` current while daily stock files stream in.

    Progress is saved under ``<root>/_checkpoint``; rerunning resumes from it.
    """
    _maintain(
        spark, source_dir, DVD_DAILY_STOCK, f"{root}/_input_log", f"{root}/month_end_stock",
        f"{root}/_checkpoint", "monthid", _month, _month_end, files_per_batch, after_batch, stop_after_batches,
    )


def read_month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    t = spark.read.parquet(f"{root}/month_end_stock")
    return t.select("dvdid", F.col("monthid").cast("bigint").alias("monthid"), "stocktimestamp", *STOCK_VALUES)


def _bucket(df: DataFrame, buckets: int = MEMBER_BUCKETS) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("memberid"), F.lit(buckets)).cast("int"))


def _history(logged: DataFrame) -> DataFrame:
    return _bucket(members_snapshot(logged.drop("bucket")))


def _continue_history(stored: DataFrame, extracts: DataFrame) -> DataFrame:
    return _bucket(members_snapshot(extracts.drop("bucket"), stored.drop("bucket")))


def maintain_members_snapshot(
    spark: SparkSession,
    source_dir: str,
    root: str,
    files_per_batch: int = 1,
    after_batch: BatchHook | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Keep the type-2 member history in ``<root>/members_snapshot`` current.

    Extracts apply in ``extracted_at`` order whatever order they arrive in: an
    in-order batch continues the stored history of its buckets, and a batch
    holding a late extract replays all logged extracts of the buckets it touches.
    """
    _maintain(
        spark, source_dir, MEMBERS, f"{root}/_input_log", f"{root}/members_snapshot",
        f"{root}/_checkpoint", "bucket", _bucket, _history, files_per_batch, after_batch, stop_after_batches,
        advance=_continue_history, ts="extracted_at", applied_dir=f"{root}/_applied",
    )


def read_members_snapshot(spark: SparkSession, root: str, columns: Sequence[str] = ()) -> DataFrame:
    t = spark.read.parquet(f"{root}/members_snapshot")
    return t.select(*(columns or [*MEMBER_COLS, "valid_from", "valid_to"]))
