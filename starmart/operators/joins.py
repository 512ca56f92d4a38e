"""Join operators: checked broadcasts, lookups, null-aware anti joins, skew-safe
equi-joins and the as-of (range) join onto a type-2 history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side that is ever broadcast on an explicit hint.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and about ``max_bytes``, else ``df`` unchanged.

    The check looks at ``max_rows + 1`` rows at most and counts texts by their
    length and other columns as 16 bytes. Beyond the bounds the join stays a
    shuffle join, which AQE may still turn into a broadcast from runtime sizes.
    """
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    width = F.lit(16 * len(df.columns))
    for c in texts:
        width = width + F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0))
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


def join_left_lookup(df: DataFrame, dim: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """Left join that takes ``key`` from ``dim``: an orphan or NULL key becomes NULL.

    ``dim`` must be unique on ``key`` (a dimension), so no row multiplies.
    """
    right = dim.select(F.col(key).alias("_lk"), *keep)
    joined = df.join(right, df[key] == right["_lk"], "left")
    return joined.drop(key).withColumnRenamed("_lk", key)


def anti_join_not_in(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``key NOT IN (SELECT key FROM right)`` with SQL's NULL rules.

    A NULL on the right rejects every row, and a NULL left key passes only if
    the right side is empty.
    Unlike the null-aware anti join Spark plans for ``NOT IN``, this needs no
    broadcast of ``right``: it is a plain anti join plus a scalar NULL check.
    """
    right_keys = right.select(F.col(key).alias("_k"))
    has_null = right_keys.agg(F.max(F.col("_k").isNull().cast("int"))).scalar()
    kept = left.join(
        right_keys.filter(F.col("_k").isNotNull()).distinct(), F.col(key) == F.col("_k"), "left_anti"
    )
    return kept.filter(has_null.isNull() | ((has_null == 0) & F.col(key).isNotNull()))


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float = 0.01, max_salts: int | None = None) -> DataFrame:
    """Keys holding more than ``min_share`` of ``df``'s rows, with ``_salts``.

    ``_salts`` is the number of sub-keys that spread a key to about
    ``min_share`` of the rows each (at least 2, at most ``max_salts``), so a key
    holding a third of the rows gets about a third of ``1 / min_share``
    sub-keys. There can be at most ``1 / min_share`` hot keys, so the result has
    a proven size bound and may be broadcast. The count is a partial
    aggregation.
    """
    return hot_counts(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), keys, min_share, max_salts)


def hot_counts(counts: DataFrame, keys: Sequence[str], min_share: float = 0.01, max_salts: int | None = None) -> DataFrame:
    """As ``hot_keys``, from a table that already holds each key's number of rows ``_n``."""
    unit = counts.agg(F.sum("_n")).scalar() * F.lit(min_share)
    salts = F.greatest(F.lit(2), F.ceil(F.col("_n") / unit).cast("int"))
    if max_salts is not None:
        salts = F.least(F.lit(int(max_salts)), salts)
    return counts.filter(F.col("_n") > unit).select(*keys, salts.alias("_salts"))


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = 1024,
    min_share: float = 0.01,
    salt_from: Sequence[str] | None = None,
    partitions: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join where a few keys of ``big`` may hold a large share of its rows.

    Rows of ``big`` with a hot key (see ``hot_keys``) are spread over that
    key's sub-keys by a hash of ``salt_from`` columns (default: all of
    ``big``'s columns); the matching rows of ``small`` are copied once per
    sub-key. A hot key gets sub-keys in proportion to its size (about
    ``min_share`` of ``big`` each, at most ``salts``), so the largest key is
    split the most. Other keys use sub-key 0 and are not copied. ``small``
    should hold few rows per key. The result equals the plain join exactly:
    every pair still meets once. ``how`` is 'inner' or 'left' (``big`` on the
    left).

    ``partitions`` fixes the number of join partitions. Use it when the join
    multiplies rows (many ``small`` rows per key): adaptive execution sizes
    partitions by the shuffled *input*, and would otherwise squeeze a large
    output into a few tasks. Then no key may hold more than one partition's
    share: ``min_share`` is at most ``1 / partitions``, and ``salts`` at most
    ``partitions``.

    ``counts`` may give the rows ``_n`` of each key of ``big``, exactly or
    nearly, if they are known; otherwise ``big`` is read once more to count them.
    """
    keys = list(keys)
    if partitions:
        min_share = min(min_share, 1.0 / partitions)
        salts = min(salts, partitions)
    hot = hot_keys(big, keys, min_share, salts) if counts is None else hot_counts(counts, keys, min_share, salts)
    hot = F.broadcast(hot)  # at most 1 / min_share keys
    cols = list(salt_from) if salt_from else big.columns
    salted_big = big.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_salts")).cast("int")).otherwise(
            F.lit(0)
        ),
    ).drop("_salts")
    spread_small = small.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_salts")
    if partitions:
        salted_big = salted_big.repartition(partitions, *keys, "_salt")
        spread_small = spread_small.repartition(partitions, *keys, "_salt")
    return salted_big.join(spread_small, [*keys, "_salt"], how).drop("_salt")


def _period(c: Column, unit: str) -> Column:
    return F.trunc(F.to_date(c), unit)


def asof_version_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    version_cols: Sequence[str],
    until: Column | None = None,
    bucket: str = "year",
) -> DataFrame:
    """Left join each event to the ``history`` version valid at its time ``at``.

    A version is valid at ``t`` when ``valid_from <= t`` and ``valid_to`` is
    NULL or after ``t``. Rather than pairing every event of a key with every
    version of that key, both sides are keyed by period (``bucket``, 'year' or
    'month'): each version is repeated for the periods it spans (bounded by
    ``until``, default the latest event time), and each event meets only the
    versions of its own period. A hot key is thus split by period, and AQE can
    split a still-skewed period further. Yearly periods keep the repeated
    history far smaller than the events while versions per period stay few.
    Events with no valid version keep NULL version columns.
    """
    if until is None:
        until = events.agg(F.max(at)).scalar()
    spans = history.select(
        F.col(key).alias("_vk"),
        F.col("valid_from").alias("_vf"),
        F.col("valid_to").alias("_vt"),
        *[F.col(c).alias(f"_v_{c}") for c in version_cols],
    ).withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                _period(F.col("_vf"), bucket),
                F.greatest(
                    _period(F.col("_vf"), bucket), _period(F.coalesce(F.col("_vt"), until, F.col("_vf")), bucket)
                ),
                F.expr(f"interval 1 {bucket}"),
            )
        ),
    )
    ev = events.withColumn("_bucket", _period(F.col(at), bucket))
    cond = (
        (ev[key] == spans["_vk"])
        & (ev["_bucket"] == spans["_bucket"])
        & (spans["_vf"] <= ev[at])
        & (spans["_vt"].isNull() | (spans["_vt"] > ev[at]))
    )
    joined = ev.join(spans, cond, "left")
    return joined.select(
        *[ev[c] for c in events.columns],
        *[F.col(f"_v_{c}").alias(c) for c in version_cols],
    )
