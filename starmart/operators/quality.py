"""Data-quality checks and table profiles.

Checks V1-V8 return the offending rows (an empty result means the check
passes). NULL passes every check except ``check_not_null``. The summary
operators (``quality_report``, ``check_constraints``) compute many counts in
one conditional aggregation per table instead of one scan per check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import is_blank
from starmart.operators.sets import union_all
from starmart.sources.schemas import TableSpec


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``cols`` that occur more than once, with ``occurrences``."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    keyed = df.filter(present)
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_not_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is '' or U+0020 spaces only."""
    return df.filter(is_blank(col))


def check_range(df: DataFrame, col: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows outside ``[min_value, max_value]`` (or the open interval); bounds may be Columns."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
        bad = bad | ((c < lo) if inclusive else (c <= lo))
    if max_value is not None:
        hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
        bad = bad | ((c > hi) if inclusive else (c >= hi))
    return df.filter(bad)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose value is outside ``values``; comparison is exact."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_membership_cost(df: DataFrame, col: str, fees: Sequence = (20, 25)) -> DataFrame:
    """Rows whose amount is none of the accepted fees, with the amount as ``amount_paid``."""
    return check_accepted_values(df, col, fees).withColumnRenamed(col, "amount_paid")


def check_stock_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with any of ``cols`` below zero; zero and NULL pass."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.coalesce(F.col(c) < 0, F.lit(False))
    return df.filter(bad)


@dataclass(frozen=True)
class RowCheck:
    """A named per-row test: ``failing`` is true for an offending row."""

    name: str
    table: str
    failing: Column


@dataclass(frozen=True)
class UniqueCheck:
    """A named uniqueness test: failures count the values occurring twice or more."""

    name: str
    table: str
    column: str


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[RowCheck | UniqueCheck]) -> DataFrame:
    """Failure count and 'pass'/'fail' status per check.

    All row checks on one table are counted in a single aggregation; each
    uniqueness check is one grouped count with map-side combining.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[RowCheck]] = {}
    for chk in checks:
        if isinstance(chk, RowCheck):
            by_table.setdefault(chk.table, []).append(chk)
    for table, row_checks in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(F.coalesce(c.failing, F.lit(False))).alias(f"_{i}") for i, c in enumerate(row_checks)]
        )
        stack = F.expr(
            "stack({n}, {args}) as (check_name, failures)".format(
                n=len(row_checks),
                args=", ".join(f"'{c.name}', `_{i}`" for i, c in enumerate(row_checks)),
            )
        )
        parts.append(counts.select(stack))
    for chk in checks:
        if isinstance(chk, UniqueCheck):
            dup = check_unique(tables[chk.table], [chk.column])
            parts.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(chk.name).alias("check_name"), "failures"))
    return union_all(parts).select(
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def key_usage(
    tables: Mapping[str, DataFrame], primary_keys: Mapping[str, str], foreign_keys: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Every integer key value, with its rows as a key and in each column that refers to it.

    Returns ``key_table``, ``key_column``, ``key_value``, ``key_rows``, and for the i-th foreign key (child table, column,
    parent table, column) its child rows in ``used_i``. NULLs are left out. Each table is read once for all of its keys, and
    one grouping serves all tables, so a value costs one row per task, however often it occurs.
    """
    keys = list(dict.fromkeys([*primary_keys.items(), *((pt, pc) for _, _, pt, pc in foreign_keys)]))
    cells: dict[str, list[str]] = {}
    for table, column in keys:
        cells.setdefault(table, []).append(f"'{table}', '{column}', -1, cast(`{column}` as bigint)")
    for i, (table, column, pt, pc) in enumerate(foreign_keys):
        cells.setdefault(table, []).append(f"'{pt}', '{pc}', {i}, cast(`{column}` as bigint)")
    values = union_all(
        tables[t].select(F.expr(f"stack({len(c)}, {', '.join(c)}) as (key_table, key_column, used_by, key_value)"))
        for t, c in cells.items()
    )
    return values.filter(F.col("key_value").isNotNull()).groupBy("key_table", "key_column", "key_value").agg(
        F.count_if(F.col("used_by") == -1).alias("key_rows"),
        *(F.count_if(F.col("used_by") == i).alias(f"used_{i}") for i in range(len(foreign_keys))),
    )


def check_constraints(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    primary_keys: Mapping[str, str] | None = None,
    foreign_keys: Sequence[tuple[str, str, str, str]] | None = None,
) -> DataFrame:
    """Breaches of declared not-null, length, primary and foreign keys.

    One row per (table_name, column_name, rule) with at least one breaching row,
    ``failures`` being the number of such rows. ``max_length`` counts Unicode
    code points. For ``primary_key`` the rows whose key occurs more than once
    breach; for ``foreign_key`` the child rows whose non-NULL value has no
    parent. ``primary_keys`` (table -> column) and ``foreign_keys`` (child
    table, column, parent table, column) default to the specs' declarations.
    """
    if primary_keys is None:
        primary_keys = {t: s.primary_key for t, s in specs.items() if s.primary_key and t in tables}
    if foreign_keys is None:
        foreign_keys = [
            (t, c, pt, pc) for t, s in specs.items() if t in tables for c, pt, pc in s.foreign_keys if pt in tables
        ]
    parts: list[DataFrame] = []
    for t, spec in specs.items():
        if t not in tables:
            continue
        df = tables[t]
        measures: list[tuple[str, str, Column]] = []
        for c in spec.not_null:
            measures.append((c, "not_null", F.col(c).isNull()))
        for c in spec.string_columns:
            measures.append((c, "max_length", F.char_length(F.col(c)) > F.lit(spec.length_limit(c))))
        agg = df.agg(*[F.count_if(F.coalesce(m, F.lit(False))).alias(f"_{i}") for i, (_, _, m) in enumerate(measures)])
        stack = F.expr(
            "stack({n}, {args}) as (column_name, rule, failures)".format(
                n=len(measures),
                args=", ".join(f"'{c}', '{r}', `_{i}`" for i, (c, r, _) in enumerate(measures)),
            )
        )
        parts.append(agg.select(F.lit(t).alias("table_name"), stack))
    rules = [(t, c, "primary_key") for t, c in primary_keys.items()] + [(t, c, "foreign_key") for t, c, _, _ in foreign_keys]
    repeated = [
        F.when((F.col("key_table") == t) & (F.col("key_column") == c) & (F.col("key_rows") > 1), F.col("key_rows"))
        for t, c in primary_keys.items()
    ]
    orphans = [F.when(F.col("key_rows") == 0, F.col(f"used_{i}")) for i in range(len(foreign_keys))]
    failures = key_usage(tables, primary_keys, foreign_keys).agg(*(F.sum(n).alias(f"_{i}") for i, n in enumerate(repeated + orphans)))
    rows = ", ".join(f"'{t}', '{c}', '{rule}', `_{i}`" for i, (t, c, rule) in enumerate(rules))
    parts.append(failures.select(F.expr(f"stack({len(rules)}, {rows}) as (table_name, column_name, rule, failures)")))
    return union_all(parts).select(
        "table_name", "column_name", "rule", F.col("failures").cast("bigint").alias("failures")
    ).filter("failures > 0")


def orphan_values(tables: Mapping[str, DataFrame], foreign_keys: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Values of foreign keys without a parent row, with the number of child rows holding each."""
    uses = ", ".join(f"'{t}.{c}', `used_{i}`" for i, (t, c, _, _) in enumerate(foreign_keys))
    orphans = key_usage(tables, {}, foreign_keys).filter("key_rows = 0")
    orphans = orphans.select("key_value", F.expr(f"stack({len(foreign_keys)}, {uses}) as (child, child_rows)"))
    return orphans.filter("child_rows > 0").select("child", "key_value", "child_rows")


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text; distinctness is kept for all the types used here."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def _value_pairs(df: DataFrame) -> DataFrame:
    """(column_name, value-as-text) for every non-NULL cell of ``df``."""
    cols = df.columns
    pairs = _as_text(df).select(
        F.expr(
            "stack({n}, {args}) as (column_name, value)".format(
                n=len(cols), args=", ".join(f"'{c}', `{c}`" for c in cols)
            )
        )
    )
    return pairs.filter(F.col("value").isNotNull())


def profile_tables(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """Row count, and per column the non-NULL and distinct value counts, of every table.

    All tables are unpivoted to (table, column, value) triples of their
    non-NULL cells, and one grouped aggregation serves every column of every
    table: grouping by (table, column, value) gives the distinct values and,
    summed, the non-NULL counts. Map-side combining keeps a hot value (a third
    of a column, say) to one row per map task, and only one shuffle runs for the
    whole profile. With ``exact=False`` each column's values feed one
    HyperLogLog++ sketch (``approx_count_distinct``, 1% relative standard
    deviation) and only the sketches are shuffled, giving ``distinct_estimate``.
    The per-column results (one row per column) are joined to the column list
    so that a column with no value still gets a row.
    """
    frames = list(tables.items())
    spark = frames[0][1].sparkSession
    pairs = union_all(
        _value_pairs(df).select(F.lit(name).alias("table_name"), "column_name", "value") for name, df in frames
    )
    counts = union_all(
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in frames
    )
    keys = ["table_name", "column_name"]
    if exact:
        per_value = pairs.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"))
        stats = per_value.groupBy(*keys).agg(F.sum("_n").alias("_nn"), F.count(F.lit(1)).alias("_d"))
        name, dtype = "distinct_values", "bigint"
    else:
        stats = pairs.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_nn"), F.approx_count_distinct("value", 0.01).alias("_d")
        )
        name, dtype = "distinct_estimate", "double"
    columns = spark.createDataFrame(
        [(t, c) for t, df in frames for c in df.columns], "table_name string, column_name string"
    )
    out = columns.join(F.broadcast(counts), "table_name").join(F.broadcast(stats), keys, "left")
    return out.select(
        "table_name",
        "column_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.coalesce(F.col("_nn"), F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(F.col("_d"), F.lit(0)).cast(dtype).alias(name),
    )


def profile_table(df: DataFrame, table_name: str, exact: bool = True) -> DataFrame:
    """``profile_tables`` for a single table."""
    return profile_tables({table_name: df}, exact)
