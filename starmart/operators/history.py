"""Incremental loads and slowly changing history.

All operators return the rows to write; storing them is the caller's choice
(see ``starmart.sources.tables.TableStore``). Nothing here collects data to the
driver: scalar cut-offs stay in the plan as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import null_safe_equal_all


def append_new_keys(source: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """SCD0 increment: source rows whose key is not yet in ``target``.

    Loaded rows are never updated. Repeated rows of one batch all land, since
    only keys already in the target are excluded. A ``None`` target is a first
    run and takes every row.
    """
    if target is None:
        return source
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti").select(*source.columns)


def append_latest_batch(source: DataFrame, target: DataFrame | None, ts: str) -> DataFrame:
    """Increment of rows dated at the *source's* latest ``ts``.

    A first run takes every row. Every later run appends the newest rows again,
    which is the behaviour of a cut-off read from the source itself.
    """
    if target is None:
        return source
    latest = source.agg(F.max(ts)).scalar()
    return source.filter(F.col(ts) == latest)


def append_since(
    source: DataFrame,
    target: DataFrame | None,
    ts: str,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Increment of rows dated at or after the *target's* latest ``ts``.

    With ``keys``, rows whose ``keys`` already occur in the target are skipped,
    so boundary rows are not loaded twice and a rerun appends nothing. A missing
    or empty target takes every source row (its maximum would be NULL).

    When ``ts`` is one of ``keys``, a target row can share the keys of a new
    row only if it is dated at or after the latest ``ts`` too, so only those
    boundary rows of the target take part in the anti join: each increment
    costs what it loads, not the size of everything loaded before.
    """
    if target is None:
        return source
    latest = target.agg(F.max(ts)).scalar()
    since = source.filter((F.col(ts) >= latest) | latest.isNull())
    if keys:
        loaded = target.filter((F.col(ts) >= latest) | latest.isNull()) if ts in keys else target
        loaded = loaded.select(*(F.col(k).alias(f"_loaded_{k}") for k in keys)).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_loaded_{k}")) for k in keys]
        since = since.join(loaded, same, "left_anti")
    return since


def scd2_replay(
    rows: DataFrame,
    key: str,
    check_cols: Sequence[str],
    ts: str,
    history: DataFrame | None = None,
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Type-2 history from timestamped extracts, optionally continuing ``history``.

    ``rows`` holds any number of extracts; ``ts`` is each extract's time and is
    the order in which they apply. Exact repeated rows count once. Per ``key``:

    * the first row opens a version;
    * a row whose ``check_cols`` differ (null-safely) from the previous row
      closes the open version at its ``ts`` and opens a new one with all of its
      values; a change only to other columns keeps the stored version as it is;
    * a key absent from later extracts stays open.

    Comparing with the previous row is the same as comparing with the open
    version, because a row that differs from the open version always opens a
    new one. The whole replay is one window pass partitioned by ``key``, so its
    cost grows with the rows, not with the number of extracts.

    With ``history`` (columns ``value_cols`` + ``valid_from`` + ``valid_to``),
    closed versions pass through, each open version is the starting point of its
    key, and rows no later than that version's ``valid_from`` are already
    applied and ignored -- so rerunning an extract opens nothing.

    Returns ``value_cols`` + ``valid_from`` + ``valid_to`` (NULL while open).
    """
    if value_cols is None:
        value_cols = [c for c in rows.columns if c != ts]
    value_cols = list(value_cols)
    # One shuffle by key serves the de-duplication and both windows: the
    # aggregation behind dropDuplicates is satisfied by hash partitioning on a
    # subset of its columns.
    fresh = (
        rows.select(*value_cols, F.col(ts).alias("_ts"))
        .repartition(key)
        .dropDuplicates()
        .withColumn("_seed", F.lit(False))
    )
    closed = None
    if history is not None:
        closed = history.filter(F.col("valid_to").isNotNull()).select(*value_cols, "valid_from", "valid_to")
        opened = history.filter(F.col("valid_to").isNull()).select(
            *value_cols, F.col("valid_from").alias("_ts"), F.lit(True).alias("_seed")
        )
        fresh = (
            fresh.join(opened.select(key, F.col("_ts").alias("_open_from")), key, "left")
            .filter(F.col("_open_from").isNull() | (F.col("_ts") > F.col("_open_from")))
            .drop("_open_from")
        )
        fresh = opened.unionByName(fresh)

    order: list[Column] = [F.col("_ts"), F.col("_seed").desc(), *[F.col(c).asc_nulls_first() for c in check_cols]]
    w = Window.partitionBy(key).orderBy(*order)
    prev = [F.lag(c).over(w) for c in check_cols]
    same = null_safe_equal_all([F.col(c) for c in check_cols], prev)
    flagged = fresh.withColumn("_first", F.row_number().over(w) == 1).withColumn(
        "_opens", F.col("_first") | ~same
    )
    versions = flagged.filter("_opens")
    wv = Window.partitionBy(key).orderBy("_ts")
    out = versions.select(
        *value_cols,
        F.col("_ts").alias("valid_from"),
        F.lead("_ts").over(wv).alias("valid_to"),
    )
    return out if closed is None else closed.unionByName(out)


def scd2_with_late_rows(
    rows: DataFrame,
    applied: DataFrame | None,
    key: str,
    check_cols: Sequence[str],
    ts: str,
    history: DataFrame | None,
    value_cols: Sequence[str],
) -> DataFrame:
    """Type-2 history after ``rows`` that may be older than rows already in it.

    ``applied`` holds all rows that ``history`` was made from. A late row can
    split a version, and the later part then starts with a row that the history
    has dropped since it changed nothing. So keys with a late row are replayed
    from all their rows. All other keys go on from their open version, and keys
    without new rows keep their versions. The result equals one replay of all
    rows in time order, and applying rows again changes nothing.

    Only the key and time of ``applied`` are read in full. Whole rows are read
    for keys with late rows.
    """
    if applied is None or history is None:
        return scd2_replay(rows, key, check_cols, ts, None, value_cols)
    last = applied.groupBy(key).agg(F.max(ts).alias("_last"))
    first = rows.groupBy(key).agg(F.min(ts).alias("_first"))
    late = first.join(last, key).where(F.col("_first") <= F.col("_last")).select(key)
    used = [*value_cols, ts]
    replayed = scd2_replay(
        applied.select(*used).unionAll(rows.select(*used)).join(late, key, "left_semi"), key, check_cols, ts, None, value_cols
    )
    in_order = scd2_replay(
        rows.join(late, key, "left_anti"), key, check_cols, ts, history.join(late, key, "left_anti"), value_cols
    )
    return in_order.unionByName(replayed)


def versions_at(history: DataFrame, at: Column) -> DataFrame:
    """History versions valid at ``at``: valid_from <= at < valid_to (or open)."""
    return history.filter(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    )


def latest_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Each group's row with the greatest ``order_col``.

    One hash aggregate of ``max(struct(order_col, values...))``: partial
    aggregation collapses each group map-side before the shuffle, so a hot group
    costs one row per map task. Exact repeats give the same struct and count
    once; a tie on ``order_col`` between different rows goes to the greater
    values, so the result is deterministic.
    """
    packed = F.max(F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in value_cols])).alias("_m")
    agg = df.groupBy(*group_cols).agg(packed)
    return agg.select(*group_cols, F.col(f"_m.{order_col}").alias(order_col), *[F.col(f"_m.{c}").alias(c) for c in value_cols])


def daily_snapshot(df: DataFrame, keys: Sequence[str], ts: str, value_cols: Sequence[str]) -> DataFrame:
    """One stamped copy per day: each key's latest row of each calendar day.

    Adds ``snapshot_date`` (the date of ``ts``). Store the result partitioned by
    ``snapshot_date`` with dynamic partition overwrite, so rerunning a day
    replaces only that day.
    """
    dated = df.withColumn("snapshot_date", F.to_date(ts))
    return latest_row_per_group(dated, ["snapshot_date", *keys], ts, value_cols)


def month_end_snapshot(df: DataFrame, keys: Sequence[str], ts: str, value_cols: Sequence[str]) -> DataFrame:
    """Each key's last row in each month, with ``monthid`` = year * 100 + month."""
    dated = df.withColumn("monthid", (F.year(ts) * 100 + F.month(ts)).cast("bigint"))
    return latest_row_per_group(dated, [*keys, "monthid"], ts, value_cols)
