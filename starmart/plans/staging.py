"""Staging models of the rental warehouse: cleaned, typed copies of the sources.

Incremental models take the current target (or ``None`` on a first run) and
return the rows to append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendars import month_calendar
from starmart.functions.columns import current_flag, run_clock, strip_pattern, surrogate_key
from starmart.operators.history import append_latest_batch, append_new_keys, append_since, scd2_replay, scd2_with_late_rows
from starmart.sources.schemas import MEMBER_COLUMNS

MEMBER_COLS = [c for c, _ in MEMBER_COLUMNS]

# Columns whose change opens a new member version; plan, zip code and first name
# are deliberately not tracked.
MEMBER_TRACKED = ["memberlastname", "memberinitial", "memberaddres", "memberphone", "memberemail"]

# Day calendar cut-off: staged dates are strictly after this day.
DATE_CUTOFF = "2015-01-01"

# Span of the generated month calendar (192 months).
MONTH_START, MONTH_END = "2015-01-01", "2030-12-31"


def members_snapshot(extracts: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Type-2 member history from the daily extracts, continuing ``history`` if given.

    Batches are the extracts' ``extracted_at`` values, applied in time order.
    """
    return scd2_replay(extracts, "memberid", MEMBER_TRACKED, "extracted_at", history, MEMBER_COLS)


def members_snapshot_with_late_extracts(extracts: DataFrame, applied: DataFrame | None, history: DataFrame | None) -> DataFrame:
    """Type-2 member history after more ``extracts``, which may be older than the ``applied`` ones."""
    return scd2_with_late_rows(extracts, applied, "memberid", MEMBER_TRACKED, "extracted_at", history, MEMBER_COLS)


def versions_as_extracts(history: DataFrame) -> DataFrame:
    """Member extracts that give ``history`` again: each version as it opened."""
    return history.select(*MEMBER_COLS, F.col("valid_from").alias("extracted_at"))


def current_members(history: DataFrame) -> DataFrame:
    """The open version of every member."""
    return history.filter(F.col("valid_to").isNull())


def stg_member(history: DataFrame, as_of) -> DataFrame:
    """Every history version's 11 member columns, the run time and a current flag."""
    return history.select(
        *MEMBER_COLS,
        run_clock(as_of).alias("ingestion_timestamp"),
        current_flag("valid_to").alias("current_flag"),
    )


def stg_date(calendar: DataFrame) -> DataFrame:
    """Renamed day calendar after the cut-off; the year loses its thousands comma."""
    return calendar.filter(F.col("date") > F.to_date(F.lit(DATE_CUTOFF))).select(
        F.col("date").alias("fulldate"),
        F.col("day_name_abv").alias("day"),
        F.col("month_name_abv").alias("month"),
        F.col("quarter_num").alias("quarter"),
        strip_pattern("year", ",").alias("year"),
    )


def stg_month(spark: SparkSession, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """Generated month calendar: ``year``, ``month`` label and ``monthid``."""
    return month_calendar(spark, start, end)


def stamp_ingestion(df: DataFrame, as_of) -> DataFrame:
    return df.withColumn("ingestion_timestamp", run_clock(as_of))


def stg_dvd(dvd: DataFrame, target: DataFrame | None, as_of) -> DataFrame:
    """Append-only DVD staging increment: DVDs whose id is not yet loaded, stamped."""
    return stamp_ingestion(append_new_keys(dvd, target, ["dvdid"]), as_of)


def with_review_key(dvdreview: DataFrame) -> DataFrame:
    """Reviews with ``surrogate_id`` = MD5 of 'memberid-dvdid' in front."""
    return dvdreview.select(surrogate_key("memberid", "dvdid").alias("surrogate_id"), *dvdreview.columns)


def stg_dvdreview_since(dvdreview: DataFrame, target: DataFrame | None) -> DataFrame:
    """Review increment: dated at or after the loaded maximum, not yet loaded.

    A review counts as loaded when its (surrogate_id, reviewdate) is in the
    target, so a rerun appends nothing.
    """
    return append_since(with_review_key(dvdreview), target, "reviewdate", ["surrogate_id", "reviewdate"])


def stg_dvdreview_latest_batch(dvdreview: DataFrame, target: DataFrame | None) -> DataFrame:
    """Review increment with the cut-off taken from the source: its newest rows, every run."""
    return append_latest_batch(with_review_key(dvdreview), target, "reviewdate")


def stg_rating(rating: DataFrame) -> DataFrame:
    """Ratings with every double quote removed from the description."""
    return rating.withColumn("ratingdescription", strip_pattern("ratingdescription", '"'))


def stg_copy(df: DataFrame) -> DataFrame:
    """Staging copy of a code table (genre, membership, payment, state)."""
    return df.select(*df.columns)
