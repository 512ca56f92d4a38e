"""CSV loads into typed tables, in the three modes the source loads use.

* ``load_csv_strict``  -- comma separated, one header line per file, quotes are
  data, and any malformed record aborts the load.
* ``load_csv_quoted``  -- as strict, but fields may be enclosed in double quotes
  (inner quotes doubled, line breaks allowed inside quotes).
* ``load_csv_tolerant`` -- every physical line is a record; lines that do not
  parse are set aside as rejects instead of failing the load.

Loads return DataFrames; ``load_into`` writes one to a target so that a failed
parse leaves the target without rows (the write job never commits).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import INT, STR, TS, TableSpec
from starmart.functions.columns import strip_literal

# Text form of timestamps in the staged files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Shape a raw timestamp field must have: yyyy-MM-dd HH:mm:ss[.ffffff].
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Marker the parser substitutes for an empty unquoted field, so that it reads
# as NULL while a quoted empty field ("") stays the empty string.
_UNQUOTED_EMPTY = "\u0000"


def _reader(spark: SparkSession, spec: TableSpec):
    return (
        spark.read.schema(spec.ddl())
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", "true")
    )


def load_csv_strict(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Unquoted CSV with one header line per file; a bad record fails the load."""
    return _reader(spark, spec).option("quote", "").csv(path)


def load_csv_quoted(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """CSV whose fields may be enclosed in '"', with '""' for an inner quote.

    An empty unquoted field is NULL and ``""`` is the empty string.
    """
    return (
        _reader(spark, spec)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .csv(path)
    )


def _parse_field(text, type_name: str):
    """Typed value of a raw field and whether the field is acceptable."""
    empty = (text == F.lit("")) | text.isNull()
    if type_name == INT:
        ok = empty | text.rlike("^[+-]?[0-9]+$")
        value = F.when(~empty, text.try_cast("bigint"))
        ok = ok & (empty | value.isNotNull())
    elif type_name == TS:
        shaped = text.rlike(TIMESTAMP_TEXT)
        value = F.when(~empty & shaped, text.try_cast("timestamp_ntz"))
        ok = empty | value.isNotNull()
    elif type_name == STR:
        value = F.when(~empty, text)
        ok = F.lit(True)
    else:
        value = F.when(~empty, text.try_cast(type_name))
        ok = empty | value.isNotNull()
    return value, ok


def split_lines(
    lines: DataFrame, spec: TableSpec, required: tuple[str, ...] | None = None, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split raw unquoted CSV lines (``raw_line``) into parsed rows and rejected lines.

    A line is kept when it has exactly as many comma-separated fields as
    ``spec`` has columns, every field parses to its type (empty means NULL) and
    the ``required`` columns (default: the spec's not-null columns) are present.
    A header line fails to parse and is rejected.

    Returns ``(rows, rejects)``: rows in the spec's schema, and rejects with
    ``raw_line``, both followed by the columns ``keep`` of ``lines``. Together
    they hold every line exactly once.
    """
    required = spec.not_null if required is None else required
    fields = F.split(F.col("raw_line"), ",", -1)
    parsed = []
    ok = F.size(fields) == F.lit(len(spec.columns))
    for i, (name, type_name) in enumerate(spec.columns):
        value, good = _parse_field(F.get(fields, i), type_name)
        parsed.append(value.alias(name))
        ok = ok & good
        if name in required:
            ok = ok & value.isNotNull()
    staged = lines.select("raw_line", F.coalesce(ok, F.lit(False)).alias("_ok"), *parsed, *keep)
    return staged.filter("_ok").select(*spec.column_names, *keep), staged.filter(~F.col("_ok")).select("raw_line", *keep)


def load_csv_tolerant(
    spark: SparkSession, path: str, spec: TableSpec, required: tuple[str, ...] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows and rejected lines of raw unquoted CSV files, where each physical line is one record (see ``split_lines``)."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "raw_line")
    return split_lines(lines, spec, required)


def tolerant_with_status(rows: DataFrame, rejects: DataFrame, spec: TableSpec) -> DataFrame:
    """Kept rows and rejected lines in one frame with ``line_status`` and ``raw_line``."""
    kept = rows.select(*spec.column_names, F.lit("kept").alias("line_status"), F.lit(None).cast(STR).alias("raw_line"))
    bad = rejects.select(
        *[F.lit(None).cast(t).alias(c) for c, t in spec.columns],
        F.lit("rejected").alias("line_status"),
        "raw_line",
    )
    return kept.unionByName(bad)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write with a header line, quoting fields only where needed, no index column."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def load_into(df: DataFrame, target: str, mode: str = "append") -> None:
    """Write a load to Parquet; a parse failure aborts the job before commit."""
    df.write.mode(mode).parquet(target)


def clean_csv(
    spark: SparkSession, src: str, dst: str, spec: TableSpec, column: str, text: str = "'"
) -> DataFrame:
    """Remove every ``text`` from ``column`` of a CSV export and write it to ``dst``.

    ``src`` is read with a header and standard quoting; ``dst`` must be a new
    folder, so the input is never touched. Returns the rows read back from
    ``dst``.
    """
    df = load_csv_quoted(spark, src, spec)
    cleaned = df.withColumn(column, strip_literal(column, text))
    write_csv(cleaned, dst)
    return load_csv_quoted(spark, dst, spec)
