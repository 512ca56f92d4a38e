"""Runnable jobs of the rental warehouse: each takes a session and the folder of
raw source tables (``<root>/<table>.parquet``) and returns a DataFrame.

Jobs that must leave a table behind write it with ``TableStore`` under a fresh
folder inside the cluster's shared checkpoint folder and return the stored
rows. Everything else stays lazy: the caller decides when to act.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import run_clock
from starmart.operators.history import daily_snapshot, month_end_snapshot, versions_at
from starmart.operators.joins import asof_version_join
from starmart.operators.similarity import similar_items
from starmart.plans import checks, demand, dimensions, dispatch, facts, migration, overview, reports, staging
from starmart.plans.dashboard import refresh_dashboard
from starmart.plans.warehouse import build_warehouse
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.tables import TableStore, materialize_table, scan_table
from starmart.session import new_work_dir

# The run time used when a job needs "now".
AS_OF = "2023-08-01 00:00:00"

# Instant at which ``members_as_of`` reads the member history.
MEMBERS_AS_OF = "2020-01-01 00:00:00"

# Member shown by the member-ratings sheet, and the years it covers.
RATINGS_MEMBER, RATINGS_YEARS = 29, (2015, 2030)

# Stock percentages below / above which a DVD is under- / over-stocked.
STOCK_LOW, STOCK_HIGH = 20, 80

STOCK_VALUES = ["dvdquantityonhand", "dvdquantityonrent", "dvdquantitylost"]


def src(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every raw source table under ``root``, typed."""
    return {n: src(spark, root, n) for n in RAW_TABLES}


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, name))


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return materialize_table(_store(spark, name), name, df)


# --- member history ---------------------------------------------------------


def history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 member history replayed from every daily extract (not stored)."""
    return staging.members_snapshot(src(spark, root, "members"))


# Extract time that splits the member extracts over the two runs of ``members_snapshot``.
HISTORY_FIRST_RUN_BEFORE = "2020-01-01 00:00:00"


def members_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Keep the member history as a table across two runs and return its rows.

    Run 1 replays the extracts taken before ``HISTORY_FIRST_RUN_BEFORE``; run 2
    receives every extract and continues the stored history, so the extracts
    already applied open nothing and the rest apply in time order.
    """
    store = _store(spark, "members_snapshot")
    extracts = src(spark, root, "members")
    first = extracts.filter(F.col("extracted_at") < run_clock(HISTORY_FIRST_RUN_BEFORE))
    for batch in (first, extracts):
        store.overwrite("members_snapshot", staging.members_snapshot(batch, store.read_or_none("members_snapshot")))
    return store.read("members_snapshot")


def stg_member(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_member(history(spark, root), AS_OF)


def dim_members(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_members(stg_member(spark, root))


def members_as_of(spark: SparkSession, root: str, at: str = MEMBERS_AS_OF) -> DataFrame:
    """Member attributes as they stood at ``at``."""
    return versions_at(history(spark, root), run_clock(at))


def rentals_with_member_version(spark: SparkSession, root: str) -> DataFrame:
    """Each rental with its member's version valid at the request time."""
    rental = src(spark, root, "rental").select("rentalid", "memberid", "dvdid", "rentalrequestdate")
    return asof_version_join(
        rental,
        history(spark, root),
        "memberid",
        "rentalrequestdate",
        ["memberlastname", "memberaddres", "memberaddressid", "membershipid", "valid_from"],
    )


# --- calendars and code tables ---------------------------------------------


def stg_date(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_date(src(spark, root, "calendar"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_date(stg_date(spark, root))


def stg_month(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_month(spark)


def stg_rating(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_rating(src(spark, root, "rating"))


def dim_membership(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_membership(staging.stg_copy(src(spark, root, "membership")))


# --- facts -------------------------------------------------------------------


def first_run_stg_dvd(spark: SparkSession, root: str) -> DataFrame:
    """``stg_dvd`` as a first run at the as-of time: every DVD, stamped."""
    return staging.stg_dvd(src(spark, root, "dvd"), None, AS_OF)


def first_run_stg_dvdreview(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_dvdreview_since(src(spark, root, "dvdreview"), None)


def fact_inventory_rows(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_inventory(
        first_run_stg_dvd(spark, root), src(spark, root, "genre"), src(spark, root, "rating"), staging.stg_month(spark), AS_OF
    )


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Build the inventory fact, write it as a table and return its rows."""
    return _stored(spark, "fact_inventory", fact_inventory_rows(spark, root))


def member_values(spark: SparkSession, root: str) -> DataFrame:
    current = staging.current_members(history(spark, root))
    return facts.member_values(current, src(spark, root, "membership"), src(spark, root, "zipcode"), src(spark, root, "states"), AS_OF)


def fact_member_rows(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_member(
        member_values(spark, root), src(spark, root, "rental"), src(spark, root, "dvd"),
        src(spark, root, "payment"), dim_date(spark, root), AS_OF,
    )


def fact_member_grain(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_member_grain(
        member_values(spark, root), src(spark, root, "rental"), src(spark, root, "dvd"),
        src(spark, root, "payment"), dim_date(spark, root), AS_OF,
    )


def fact_member(spark: SparkSession, root: str) -> DataFrame:
    """Build the member fact (rental x payment grain), write it and return its rows."""
    return _stored(spark, "fact_member", fact_member_rows(spark, root))


def fact_review_rows(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_review(
        first_run_stg_dvdreview(spark, root), src(spark, root, "dvd"), src(spark, root, "genre"), staging.stg_month(spark)
    )


def fact_review(spark: SparkSession, root: str) -> DataFrame:
    """Build the review fact, write it and return its rows."""
    return _stored(spark, "fact_review", fact_review_rows(spark, root))


def fact_review_own_month(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_review_own_month(
        src(spark, root, "dvdreview"), src(spark, root, "dvd"), src(spark, root, "genre"), staging.stg_month(spark)
    )


# --- stock ---------------------------------------------------------------------


def month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    """Each DVD's last saved stock counts in each month."""
    stock = src(spark, root, "dvd_daily_stock")
    out = month_end_snapshot(stock, ["dvdid"], "stocktimestamp", STOCK_VALUES)
    return out.select("dvdid", "monthid", "stocktimestamp", *STOCK_VALUES)


def daily_stock_rows(spark: SparkSession, root: str) -> DataFrame:
    stock = src(spark, root, "dvd_daily_stock")
    out = daily_snapshot(stock, ["dvdid"], "stocktimestamp", STOCK_VALUES)
    return out.select("snapshot_date", "dvdid", "stocktimestamp", *STOCK_VALUES)


def daily_stock_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store one copy of DVD stock per day, partitioned by day; return the stored rows.

    The table is written partitioned by ``snapshot_date``; the latest day is then
    rebuilt on its own with dynamic partition overwrite, which replaces that day
    and leaves every other day as it was.
    """
    # A day's rows go to a few tasks, so that a day has a few files, not one from every task.
    rows = daily_stock_rows(spark, root).repartition("snapshot_date", F.pmod(F.xxhash64("dvdid"), F.lit(4)))
    store = _store(spark, "daily_stock_snapshot")
    store.overwrite("daily_stock_snapshot", rows, ["snapshot_date"])
    last_day = rows.agg(F.max("snapshot_date")).scalar()
    store.overwrite_partitions(
        "daily_stock_snapshot", daily_stock_rows(spark, root).filter(F.col("snapshot_date") == last_day), ["snapshot_date"]
    )
    stored = store.read("daily_stock_snapshot")
    return stored.select("snapshot_date", "dvdid", "stocktimestamp", *STOCK_VALUES)


def fact_inventory_month_end(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_inventory_month_end(
        month_end_stock(spark, root), src(spark, root, "dvd"), src(spark, root, "genre"), src(spark, root, "rating")
    )


def dvds_lost_per_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.dvds_lost_per_month(month_end_stock(spark, root))


def stock_assessment(spark: SparkSession, root: str) -> DataFrame:
    return reports.stock_assessment(month_end_stock(spark, root), STOCK_LOW, STOCK_HIGH)


# --- reports -------------------------------------------------------------------


def most_stocked_dvd(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_stocked_dvd(first_run_stg_dvd(spark, root))


def top_dvd_titles_in_stock(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_dvd_titles_in_stock(fact_inventory_rows(spark, root), src(spark, root, "dvd"))


def member_genre_ratings(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_genre_ratings(
        fact_review_rows(spark, root), staging.stg_month(spark), src(spark, root, "genre"), RATINGS_MEMBER, RATINGS_YEARS
    )


def member_value_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_value_by_state(fact_member_grain(spark, root), src(spark, root, "states"))


def most_valuable_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_valuable_members(fact_member_grain(spark, root), dim_members(spark, root))


def valued_members(spark: SparkSession, root: str) -> DataFrame:
    current = staging.current_members(history(spark, root))
    return reports.valued_members(current, src(spark, root, "membership"), AS_OF)


def member_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    current = staging.current_members(history(spark, root))
    return reports.member_lifetime_value(current, src(spark, root, "membership"), AS_OF).select("memberid", "membervalue", "value_rank")


def discount_offers(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_offers(valued_members(spark, root))


def popular_states(spark: SparkSession, root: str) -> DataFrame:
    current = staging.current_members(history(spark, root))
    return reports.popular_states(current, src(spark, root, "zipcode"), src(spark, root, "states"))


def member_value_by_state_once(spark: SparkSession, root: str) -> DataFrame:
    current = staging.current_members(history(spark, root))
    return reports.member_value_by_state_once(
        valued_members(spark, root), current, src(spark, root, "zipcode"), src(spark, root, "states")
    )


def genre_preference(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_preference(src(spark, root, "dvdreview"), src(spark, root, "dvd"), src(spark, root, "genre"))


def dvd_recommendations_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return reports.dvd_recommendations_by_genre(
        src(spark, root, "dvdreview"), src(spark, root, "dvd"), src(spark, root, "genre"), src(spark, root, "rental")
    )


# --- checks ----------------------------------------------------------------------


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: src(spark, root, n) for n in names}


def quality_report_rows(spark: SparkSession, root: str) -> DataFrame:
    return checks.quality_report(
        first_run_stg_dvd(spark, root), stg_member(spark, root), staging.stg_copy(src(spark, root, "payment")), AS_OF
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The nine data tests as the nightly build runs them: after the facts, stored as a table.

    ``quality_report_rows`` computes the same rows directly from the sources.
    """
    store = _store(spark, "warehouse")
    build_warehouse(spark, sources(spark, root), store, AS_OF)
    return store.read("quality_report")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_keys(_tables(spark, root, checks.PRIMARY_KEYS))


def blank_strings(spark: SparkSession, root: str) -> DataFrame:
    return checks.blank_strings(src(spark, root, "dvd"), src(spark, root, "members"))


def out_of_range_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.out_of_range_values(src(spark, root, "dvd"), AS_OF)


def accepted_title_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.accepted_title_values(src(spark, root, "dvd"))


def orphan_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    names = {t for fk in checks.FOREIGN_KEYS for t in (fk[0], fk[2])}
    return checks.orphan_foreign_keys(_tables(spark, root, names))


def invalid_membership_payments(spark: SparkSession, root: str) -> DataFrame:
    return checks.invalid_membership_payments(staging.stg_copy(src(spark, root, "payment")))


def negative_dvd_stock(spark: SparkSession, root: str) -> DataFrame:
    return checks.negative_dvd_stock(first_run_stg_dvd(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_constraints(_tables(spark, root, checks.CONSTRAINED_TABLES))


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    return checks.profile_tables(_tables(spark, root, RAW_TABLES), exact=True)


def profile_tables_approx(spark: SparkSession, root: str) -> DataFrame:
    return checks.profile_tables(_tables(spark, root, RAW_TABLES), exact=False)


# --- incremental review staging ------------------------------------------------------


def stg_dvdreview_latest_batch(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """Run the source-cut-off review load ``runs`` times over the whole source.

    The first run loads every row; each rerun appends the rows dated at the
    source's latest review date again. Returns the target's rows.
    """
    store = _store(spark, "stg_dvdreview")
    reviews = src(spark, root, "dvdreview")
    for _ in range(runs):
        target = store.read_or_none("stg_dvdreview")
        store.append("stg_dvdreview", staging.stg_dvdreview_latest_batch(reviews, target))
    return store.read("stg_dvdreview")



# --- nightly build ---------------------------------------------------------------------


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """One nightly build into a fresh warehouse folder; row count of every written table."""
    store = _store(spark, "warehouse")
    return build_warehouse(spark, sources(spark, root), store, AS_OF)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One nightly build, then all four dashboard sheets from its stored tables."""
    store = _store(spark, "warehouse")
    build_warehouse(spark, sources(spark, root), store, AS_OF)
    return refresh_dashboard(store, RATINGS_MEMBER, RATINGS_YEARS)


def member_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_activity_by_month(src(spark, root, "rental"))


def monthly_rentals_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_rentals_by_genre(src(spark, root, "rental"), src(spark, root, "dvd"), src(spark, root, "genre"))


def payment_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_coverage_gaps(src(spark, root, "payment"))


def rental_turnaround_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.rental_turnaround_by_month(src(spark, root, "rental"))


def plan_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    return reports.plan_limit_breaches(src(spark, root, "rental"), history(spark, root), src(spark, root, "membership"))


def member_cohort_payments(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_cohort_payments(staging.current_members(history(spark, root)), src(spark, root, "payment"))


def rental_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide rental table, write it and return its rows."""
    names = ("dvdreview", "dvd", "genre", "rating", "membership", "zipcode", "city", "states")
    rows = reports.rental_wide_table(src(spark, root, "rental"), history(spark, root), **_tables(spark, root, names))
    return _stored(spark, "rental_wide_table", rows)


def queue_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Ship queued DVDs: store the shipped entries and the remaining queue, and return the shipped ones."""
    entries = dispatch.queue_entries(src(spark, root, "rentalqueue"))
    current = staging.current_members(history(spark, root))
    places = dispatch.free_places(current, src(spark, root, "membership"), src(spark, root, "rental"))
    store = _store(spark, "queue_dispatch")
    store.overwrite("shipped", dispatch.shipped_entries(entries, places, src(spark, root, "dvd")))
    shipped = store.read("shipped")
    store.overwrite("rentalqueue", dispatch.waiting_entries(entries, shipped))
    return shipped


def genre_month_overview(spark: SparkSession, root: str) -> DataFrame:
    tables = (src(spark, root, t) for t in ("dvdreview", "rental", "dvd", "genre"))
    return overview.genre_month_overview(month_end_stock(spark, root), *tables, valued_members(spark, root))


def members_missing_from_fact(spark: SparkSession, root: str) -> DataFrame:
    tables = (src(spark, root, t) for t in ("rental", "dvd", "payment", "membership", "zipcode", "states"))
    return overview.members_missing_from_fact(staging.current_members(history(spark, root)), *tables, valued_members(spark, root))


def stock_against_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.stock_against_demand(src(spark, root, "rental"), src(spark, root, "dvd"), AS_OF)


def similar_dvds(spark: SparkSession, root: str) -> DataFrame:
    """Members who rented this DVD also rented: the ten DVDs that share most of its renters."""
    found = similar_items(src(spark, root, "rental"), "memberid", "dvdid", k=10, min_shared=2)
    return found.withColumnsRenamed({"item": "dvdid", "similar_item": "similar_dvdid", "shared": "shared_renters"})


def migration_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy the rental database for a system that enforces keys; how many rows of each table pass."""
    return migration.migration_copy(_tables(spark, root, migration.TABLES), _store(spark, "migration"))
