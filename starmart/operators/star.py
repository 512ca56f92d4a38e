"""Star-schema operators: aggregation, ranking, top-k and tuple exclusion.

Rankings over a whole table (``global_row_number``) never move all rows into
one task: rows are range-partitioned and sorted by Spark, and each partition
adds the row counts of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import decimal_ratio
from starmart.operators.joins import checked_broadcast
from starmart.session import ensure_checkpoint_dir


def group_sum(df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column]) -> DataFrame:
    """Grouped sums of columns or expressions; ``sum(a + b)`` skips rows where either is NULL."""
    return df.groupBy(*keys).agg(*[F.sum(e).alias(n) for n, e in exprs.items()])


def ratio_of_sums(num: Column, den: Column, places: int = 0) -> Column:
    """``round((1 - sum(num) / sum(den)) * 100)``, exact; NULL when the sum of ``den`` is 0."""
    n = F.sum(num)
    d = F.sum(den)
    return decimal_ratio((d - n) * 100, d, places)


def group_avg(df: DataFrame, keys: Sequence[str], col: str, name: str, places: int = 2) -> DataFrame:
    """Mean of non-NULL ``col`` per group as ``decimal(38, places)``, rounded half up."""
    agg = df.groupBy(*keys).agg(F.sum(col).alias("_s"), F.count(col).alias("_c"))
    return agg.select(*keys, decimal_ratio("_s", "_c", places).cast(f"decimal(38,{places})").alias(name))


def filter_aggregate(df: DataFrame, measure: str) -> DataFrame:
    """Drop groups whose aggregated ``measure`` is NULL."""
    return df.filter(F.col(measure).isNotNull())


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, rank_name: str, rank_type: str = "int") -> DataFrame:
    """Top ``n`` rows by ``order`` with their place 1..n in ``rank_name``.

    Each task keeps its own top ``n`` before the final merge, so at most
    ``n`` rows per task move; the rank is then numbered over those ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number every row 1, 2, 3... in ``order`` without a single-task window.

    ``orderBy`` range-partitions and sorts the rows across the cluster. The
    sorted rows are checkpointed (so both passes below see the same partition
    assignment), each partition's row count is taken, and a row's number is the
    count of all earlier partitions plus its place within its own partition.
    Only one row per partition goes through the small offset window. ``order``
    must be a total order for the numbering to be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    numbered = sorted_rows.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    return numbered.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint")).drop(
        "_pid", "_mid", "_off", "_first"
    )


def rank_within(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number rows 1, 2, 3... within each ``group`` in ``order``, with no task per group.

    Rows are numbered globally in (group, order) with ``global_row_number``;
    subtracting each group's first number (a grouped minimum, combined map-side)
    gives the place inside the group. A group as large as a third of the table
    is still sorted across many tasks.
    """
    numbered = global_row_number(df, [F.col(group).asc_nulls_last(), *order], "_g")
    starts = numbered.groupBy(group).agg(F.min("_g").alias("_g0"))
    joined = numbered.join(starts, numbered[group].eqNullSafe(starts[group])).drop(starts[group])
    return joined.withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("bigint")).drop("_g", "_g0")


def nearest_rank_percentiles(hist: DataFrame, key: str, value: str, count: str, percents: Mapping[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``key`` from a histogram.

    ``hist`` holds one row per (key, value) with ``count`` rows of that value.
    The p-th percentile is the smallest value whose running count reaches
    ``p / 100`` of the key's rows. The running count is a window over one key's
    distinct values, so its size is bounded by the value domain (days here),
    not by how many rows the key holds.
    """
    running = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key)
    cum = hist.select(
        key, value, F.sum(count).over(running).alias("_cum"), F.sum(count).over(whole).alias("_tot")
    )
    return cum.groupBy(key).agg(
        *[
            F.min(F.when(F.col("_cum") * 100 >= F.col("_tot") * p, F.col(value))).alias(name)
            for name, p in percents.items()
        ]
    )


def exclude_tuples(df: DataFrame, cols: Sequence[str], tuples: Sequence[tuple]) -> DataFrame:
    """Rows whose ``cols`` combination is not in ``tuples`` (NULL matches NULL).

    The list is a small literal table joined with a null-safe anti join; the
    cross product of the columns' values is never built.
    """
    if not tuples:
        return df
    spark = df.sparkSession
    schema = ", ".join(f"`_x{i}` {df.schema[c].dataType.simpleString()}" for i, c in enumerate(cols))
    listed = spark.createDataFrame([tuple(t) for t in tuples], schema)
    cond = None
    for i, c in enumerate(cols):
        part = df[c].eqNullSafe(listed[f"_x{i}"])
        cond = part if cond is None else cond & part
    return df.join(F.broadcast(listed), cond, "left_anti")


def align_facts(facts: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Several facts side by side: a full outer join on ``by`` in which NULL meets NULL.

    Each fact holds at most one row per combination of ``by``, and measures under names of its own. The facts are stacked
    and grouped, so any number of them costs one shuffle.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    return stacked.groupBy(*by).agg(*(F.max(c).alias(c) for c in stacked.columns if c not in by))


@dataclass(frozen=True)
class Relationship:
    """A dimension of a star: ``fact.fk = dim.pk``, with the attributes it offers."""

    dim: DataFrame
    fk: str
    pk: str
    attributes: tuple[str, ...]


def star_query(
    fact: DataFrame,
    relationships: Sequence[Relationship],
    by: Sequence[str],
    measures: Mapping[str, str],
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Sum fact ``measures`` by dimension attributes ``by``.

    Only the dimensions that provide an attribute of ``by`` are joined. The fact
    is first summed by the foreign keys involved, so each dimension joins one
    row per key value rather than every fact row; a dimension's attributes are
    taken once per key, so measures are never multiplied. Dimensions are
    broadcast only when their row count is within ``max_broadcast_rows``.
    ``measures`` maps output names to fact columns; NULLs are skipped and a sum
    over only NULLs is NULL.
    """
    used = [r for r in relationships if any(a in by for a in r.attributes)]
    fact_keys = [a for a in by if a in fact.columns] + [r.fk for r in used]
    partial = fact.groupBy(*dict.fromkeys(fact_keys)).agg(*[F.sum(c).alias(n) for n, c in measures.items()])
    out = partial
    for r in used:
        attrs = [a for a in r.attributes if a in by]
        dim = r.dim.select(F.col(r.pk).alias(f"_pk_{r.fk}"), *attrs).dropDuplicates([f"_pk_{r.fk}"])
        dim = checked_broadcast(dim, max_broadcast_rows)
        out = out.join(dim, out[r.fk] == dim[f"_pk_{r.fk}"], "left").drop(f"_pk_{r.fk}")
    return out.groupBy(*by).agg(*[F.sum(n).alias(n) for n in measures])
