"""Structured Streaming loaders over a landing folder.

``load_new_files`` appends every new file's rows to a Parquet table exactly
once: the file source remembers which files it has taken in the checkpoint, and
the file sink commits each micro-batch atomically in its own log, so a stopped
or crashed run resumes without skipping or repeating a file.

``stream_review_staging`` stages reviews micro-batch by micro-batch with the
incremental rule of ``stg_dvdreview_since``: a batch appends the reviews dated at
or after the latest loaded date that are not loaded yet. The rule is idempotent,
so a micro-batch that is replayed after a crash appends nothing twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.staging import stg_dvdreview_since
from starmart.sources.schemas import TableSpec
from starmart.sources.tables import HadoopFS

BatchHook = Callable[[DataFrame, int], None]


def file_stream(
    spark: SparkSession, source_dir: str, spec: TableSpec, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Stream of the rows of files landing in ``source_dir``, oldest file first.

    A file is taken however old its modification time is, so backfills and
    copies that keep their times are loaded too.
    """
    reader = spark.readStream.format(fmt).schema(spec.ddl()).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def load_new_files(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    target_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Append the rows of every file not yet loaded to ``target_dir``, then stop.

    ``stop_after_batches`` stops the run early, once that many micro-batches
    have completed (an operator's stop); the next run resumes from the saved
    progress.
    """
    query = (
        file_stream(spark, source_dir, spec, fmt, files_per_batch)
        .writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query, stop_after_batches)


def run_until_done(query: StreamingQuery, stop_after_batches: int | None = None) -> None:
    """Wait for an available-now query; optionally stop it after some micro-batches.

    The stop is an operator's stop: the query ends wherever it is, and the next
    run resumes from the progress saved in its checkpoint.
    """
    if stop_after_batches is not None:
        while query.isActive:
            finished = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(finished) >= stop_after_batches:
                query.stop()
                break
            time.sleep(0.05)
    query.awaitTermination()


def _read_target(spark: SparkSession, target_dir: str, fs_exists: Callable[[str], bool]) -> DataFrame | None:
    return spark.read.parquet(target_dir) if fs_exists(f"{target_dir}/_SUCCESS") else None


def stream_review_staging(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    after_batch: BatchHook | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Stage streamed reviews into ``target_dir`` with the since-latest-date rule.

    Each micro-batch's increment is computed against the target as it stands
    and appended. ``after_batch(batch, epoch)`` runs after a batch is written.
    """
    fs = HadoopFS(spark)

    def apply(batch: DataFrame, epoch: int) -> None:
        target = _read_target(spark, target_dir, fs.exists)
        increment = stg_dvdreview_since(batch, target)
        increment.write.mode("append").parquet(target_dir)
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
