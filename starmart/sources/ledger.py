"""Which file each loaded row came from, and whether a table holds every file once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def source_file() -> Column:
    """Path of the file that a row of a file source was read from, as column ``source_file``."""
    return _one_form(F.col("_metadata.file_path")).alias("source_file")


def _one_form(path: Column) -> Column:
    """Spark names local files ``file:/a`` in some reads and ``file:///a`` in others; this is the latter."""
    return F.regexp_replace(path, "^file:/+", "file:///")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file`` of every file under ``folder``, empty ones too. The names come from the listing that any read makes."""
    names = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).inputFiles()
    return spark.createDataFrame([(name,) for name in names], "source_file string").select(_one_form(F.col("source_file")).alias("source_file"))


def rows_per_file(files: DataFrame, **tables: DataFrame) -> DataFrame:
    """Each of ``files`` with its number of rows in every table.

    The tables have a ``source_file`` column and are given under the name of their count. All are counted in one
    grouping, where a file costs one row per task, however many rows it has.
    """
    counted = files.select("source_file", *(F.lit(0).alias(name) for name in tables))
    for name, table in tables.items():
        counted = counted.unionAll(table.select("source_file", *(F.lit(int(name == n)).alias(n) for n in tables)))
    return counted.groupBy("source_file").agg(*(F.sum(name).alias(name) for name in tables))


def audit_load(files: DataFrame, source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compare a loaded table with its files: ``source_file``, ``file_rows``, ``loaded_rows`` and ``load_status``.

    A file is 'complete' if the table holds as many rows of it as it has, 'missing' if it holds none of them,
    'partial' if it holds fewer, and 'repeated' if it holds more.
    """
    counts = rows_per_file(files, file_rows=source, loaded_rows=loaded)
    status = (
        F.when(F.col("loaded_rows") == F.col("file_rows"), "complete")
        .when(F.col("loaded_rows") == 0, "missing")
        .when(F.col("loaded_rows") < F.col("file_rows"), "partial")
        .otherwise("repeated")
    )
    return counts.withColumn("load_status", status)
