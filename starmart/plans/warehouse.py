"""The nightly warehouse build.

Order: member history -> staging -> dimensions -> facts -> data tests, all for
one as-of time. Every model is written with ``TableStore``:

* full rebuilds land in a new version folder, so a build that stops midway never
  damages the tables of the previous complete build;
* ``stg_dvd`` and ``stg_dvdreview`` only append rows that are not loaded yet,
  and the member history opens versions only for changed tracked columns.

Hence running the build again, or restarting it after it stopped at any model,
leaves every table equal to that of one clean run.

A build that is complete is published: readers of ``TableStore.published`` go on
with the tables of the build before until then.

By default, ``members`` and ``dvdreview`` hold everything known so far. If they
hold only what arrived since the last build, in any order, the build is given the
name of that ``delivery``. Each delivery then counts once, and the tables equal
those of one build over all deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import checks, dimensions, erasure, facts, staging
from starmart.operators.sets import union_all
from starmart.sources.tables import TableStore

# Every table the build writes, in build order.
BUILD_ORDER = [
    "members_snapshot",
    "stg_member", "stg_dvd", "stg_dvdreview", "stg_rating", "stg_genre", "stg_membership", "stg_payment",
    "stg_state", "stg_date", "stg_month",
    "dim_date", "dim_month", "dim_dvd", "dim_genre", "dim_members", "dim_membership", "dim_payment",
    "dim_rating", "dim_state",
    "fact_inventory", "fact_member", "fact_review",
    "quality_report",
]


class BuildStopped(RuntimeError):
    """Raised when a build is asked to stop after a given model."""


def build_warehouse(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    store: TableStore,
    as_of: str,
    stop_after: str | None = None,
    run: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Build every model from the raw ``sources`` into ``store``, then publish them.

    Returns one row per written table with the number of rows it holds.
    ``stop_after`` names a model after which the build raises ``BuildStopped``
    (used to exercise restarts). A build that is given the name ``run`` notes
    there which models it has written; started again under that name, it
    goes on with the others. ``delivery`` names the batch of member extracts and
    reviews in ``sources`` when these are partial (see the module's text).
    """

    def build(name: str, write: Callable[[], object]) -> DataFrame:
        if run is None or not store.noted(run, name):
            write()
            if run is not None:
                store.note(run, name)
            if stop_after == name:
                raise BuildStopped(name)
        return store.read(name)

    def rebuild(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        return build(name, lambda: store.overwrite(name, rows()))

    def append(name: str, increment_of: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        return build(name, lambda: store.append(name, increment_of(store.read_or_none(name))))

    stored = store.read_or_none
    sources = erasure.without_erased(sources, stored(erasure.REQUESTS))
    if delivery is None:
        history = rebuild("members_snapshot", lambda: staging.members_snapshot(sources["members"], stored("members_snapshot")))
    else:
        if stored("members_snapshot") is not None and stored("members_extracts") is None:  # earlier builds had no deliveries
            store.append("members_extracts", staging.versions_as_extracts(store.read("members_snapshot")), "history")
        history = rebuild("members_snapshot", lambda: staging.members_snapshot_with_late_extracts(
            sources["members"], stored("members_extracts"), stored("members_snapshot")
        ))
        store.append("members_extracts", sources["members"], delivery)

    stg_member = rebuild("stg_member", lambda: staging.stg_member(history, as_of))
    stg_dvd = append("stg_dvd", lambda t: staging.stg_dvd(sources["dvd"], t, as_of))
    if delivery is None:
        stg_dvdreview = append("stg_dvdreview", lambda t: staging.stg_dvdreview_since(sources["dvdreview"], t))
    else:
        reviews = staging.with_review_key(sources["dvdreview"])
        stg_dvdreview = build("stg_dvdreview", lambda: store.append("stg_dvdreview", reviews, delivery))
    stg_rating = rebuild("stg_rating", lambda: staging.stg_rating(sources["rating"]))
    stg_genre = rebuild("stg_genre", lambda: staging.stg_copy(sources["genre"]))
    stg_membership = rebuild("stg_membership", lambda: staging.stg_copy(sources["membership"]))
    stg_payment = rebuild("stg_payment", lambda: staging.stg_copy(sources["payment"]))
    stg_state = rebuild("stg_state", lambda: staging.stg_copy(sources["states"]))
    stg_date = rebuild("stg_date", lambda: staging.stg_date(sources["calendar"]))
    stg_month = rebuild("stg_month", lambda: staging.stg_month(spark))

    dim_date = rebuild("dim_date", lambda: dimensions.dim_date(stg_date))
    dim_month = rebuild("dim_month", lambda: dimensions.dim_copy(stg_month))
    rebuild("dim_dvd", lambda: dimensions.dim_copy(stg_dvd))
    rebuild("dim_genre", lambda: dimensions.dim_copy(stg_genre))
    rebuild("dim_members", lambda: dimensions.dim_members(stg_member))
    rebuild("dim_membership", lambda: dimensions.dim_membership(stg_membership))
    rebuild("dim_payment", lambda: dimensions.dim_copy(stg_payment))
    rebuild("dim_rating", lambda: dimensions.dim_copy(stg_rating))
    rebuild("dim_state", lambda: dimensions.dim_copy(stg_state))

    rebuild("fact_inventory", lambda: facts.fact_inventory(stg_dvd, stg_genre, stg_rating, dim_month, as_of))
    current = staging.current_members(history)
    rebuild("fact_member", lambda: facts.fact_member(
        facts.member_values(current, stg_membership, sources["zipcode"], stg_state, as_of),
        sources["rental"], stg_dvd, stg_payment, dim_date, as_of,
    ))
    rebuild("fact_review", lambda: facts.fact_review(stg_dvdreview, stg_dvd, stg_genre, dim_month))

    rebuild("quality_report", lambda: checks.quality_report(stg_dvd, stg_member, stg_payment, as_of))

    store.publish(BUILD_ORDER)
    return row_counts(spark, store, BUILD_ORDER)


def row_counts(spark: SparkSession, store: TableStore, names) -> DataFrame:
    """Rows held by each stored table, as one lazy union of per-table counts.

    Each count reads only Parquet footers, and all of them run in one job when
    the result is used.
    """
    parts = [
        store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return union_all(parts)
