"""Landing-folder listings, JDBC extraction and CSV export to the lake."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.sets import union_all
from starmart.sources.csv import write_csv


def list_stage(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """One row per file under ``<root>/<table>/`` for each table.

    Columns: ``table_name``, ``path`` (full URI), ``length`` in bytes and
    ``modified``. The binary-file source is asked only for metadata columns, so
    no file content is read. Names starting with '.' or '_' are skipped, as by
    every Spark file source.
    """
    frames = []
    for t in tables:
        frames.append(
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(f"{root.rstrip('/')}/{t}")
            .select(
                F.lit(t).alias("table_name"),
                F.col("path"),
                F.col("length").cast("bigint").alias("length"),
                F.col("modificationTime").alias("modified"),
            )
        )
    return union_all(frames)


def extract_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table over JDBC in ``num_partitions`` parallel ranges.

    The bounds come from one ``min``/``max`` query; Spark then issues one range
    query per partition. The first and last ranges are open, so no row is lost.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props,
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )


EXPORT_STATUS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def export_csv(
    spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]], root: str
) -> DataFrame:
    """Write each table to ``<root>/<name>/`` as CSV with a header line.

    ``tables`` maps a name to a function that builds its DataFrame, so that a
    table that cannot even be read fails on its own. One failure does not stop
    the others. Returns one status row per table: 'ok' with the number of data
    rows written, or 'failed' with a NULL count.
    """
    status = []
    for name, build in tables.items():
        out = f"{root.rstrip('/')}/{name}"
        try:
            df = build()
            write_csv(df, out)
            written = spark.read.option("header", "true").option("multiLine", "true").csv(out).count()
            status.append((name, "ok", int(written)))
        except Exception:  # each table's failure is reported, not raised
            status.append((name, "failed", None))
    return spark.createDataFrame(status, EXPORT_STATUS)
