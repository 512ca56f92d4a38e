"""Raw lines taken in as their files land: good lines to a table, all others to a reject table.

Both tables live in a ``TableStore``. Every micro-batch adds one batch of rows to each,
named after the stream and the micro-batch. A micro-batch that runs again after a stop
finds its name and adds nothing twice. Both tables are published together, so a reader
finds each line of a file that was taken in exactly one of them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.csv import split_lines
from starmart.sources.ledger import list_files, rows_per_file, source_file
from starmart.sources.schemas import TableSpec
from starmart.sources.tables import TableStore
from starmart.streaming.loaders import run_until_done


def reject_table(name: str) -> str:
    return f"{name}_rejects"


def take_in_lines(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    store: TableStore,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Take in every file of ``source_dir`` that isn't yet, then stop.

    Lines are judged by ``split_lines``. Kept rows go to the table ``spec.name`` with their ``source_file``, all other
    lines to ``reject_table(spec.name)`` with theirs. ``stop_after_batches`` ends the run early; the next one goes on.
    """

    def apply(lines: DataFrame, epoch: int) -> None:
        with_id = spark.read.text(f"{checkpoint_dir}/metadata").first()
        batch = f"{json.loads(with_id.value)['id']}-{epoch:06d}"
        rows, rejects = split_lines(lines, spec, keep=["source_file"])
        store.append(spec.name, rows, batch)
        store.append(reject_table(spec.name), rejects, batch)
        store.publish([spec.name, reject_table(spec.name)])

    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(source_dir).select("value", source_file()).withColumnRenamed("value", "raw_line")
    query = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    run_until_done(query, stop_after_batches)


def account_for_lines(spark: SparkSession, source_dir: str, spec: TableSpec, store: TableStore) -> DataFrame:
    """Every file of ``source_dir`` with its ``file_lines``, and how many of them were kept and rejected."""
    lines = spark.read.option("lineSep", "\n").text(source_dir).select(source_file())
    taken = store.published()
    return rows_per_file(
        list_files(spark, source_dir), file_lines=lines, rows_kept=taken[spec.name], rows_rejected=taken[reject_table(spec.name)]
    )
