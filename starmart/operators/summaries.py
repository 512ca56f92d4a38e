"""Daily summaries of distinct values that add up to any longer period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches with 2 ** 14 registers are off by about 0.8% (one standard deviation), and exact for small counts.
REGISTERS_LOG2 = 14


def summarize_days(df: DataFrame, ts: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``day`` of ``ts`` with a sketch of the distinct values of each of ``columns``; rows without ``ts`` are left out."""
    dated = df.select(F.to_date(ts).alias("day"), *columns).filter(F.col("day").isNotNull())
    return dated.groupBy("day").agg(*(F.hll_sketch_agg(c, F.lit(REGISTERS_LOG2)).alias(c) for c in columns))


def add_summaries(summaries: DataFrame, more: DataFrame) -> DataFrame:
    """Both sets of summaries as one row per day. Rows that were summarized before change nothing."""
    return _union_by(summaries.unionByName(more), "day")


def distinct_per_period(summaries: DataFrame, periods: Sequence[str] = ("day", "month", "year")) -> DataFrame:
    """Estimated distinct values per ``period`` and ``period_start``, from daily summaries alone."""
    starts = {p: F.col("day") if p == "day" else F.trunc("day", p) for p in periods}
    at = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), start.alias("start")) for p, start in starts.items())))
    sketches = [c for c in summaries.columns if c != "day"]
    dated = summaries.withColumn("_at", at).select(F.col("_at.period"), F.col("_at.start").alias("period_start"), *sketches)
    merged = _union_by(dated, "period", "period_start")
    return merged.select("period", "period_start", *(F.hll_sketch_estimate(c).cast("double").alias(c) for c in sketches))


def _union_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.hll_union_agg(c).alias(c) for c in df.columns if c not in keys))
