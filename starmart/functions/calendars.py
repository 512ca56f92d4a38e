"""Generated calendars at day and month grain.

Calendars are produced from a ``sequence`` of dates and ``explode``; their size
depends only on the date range, never on the fact data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import month_id, month_label

# Three-letter day and month names of the day calendar.
DAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per month from ``start`` to ``end`` (dates, inclusive).

    Columns: ``year`` bigint, ``month`` label ('June' for month 6) and
    ``monthid`` = year * 100 + month.
    """
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.trunc(F.to_date(F.lit(start)), "month"),
                F.trunc(F.to_date(F.lit(end)), "month"),
                F.expr("interval 1 month"),
            )
        ).alias("d")
    )
    return months.select(
        F.year("d").cast("bigint").alias("year"),
        month_label("d").alias("month"),
        month_id("d").alias("monthid"),
    )


def day_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day, shaped like the raw calendar source.

    Columns: ``date``, ``day_name_abv``, ``month_name_abv``, ``quarter_num`` and
    ``year`` as text with a thousands comma ('2,023').
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    day_names = F.array(*[F.lit(d) for d in DAY_ABBREVIATIONS])
    month_names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return days.select(
        "date",
        F.element_at(day_names, F.weekday("date") + 1).alias("day_name_abv"),
        F.element_at(month_names, F.month("date")).alias("month_name_abv"),
        F.quarter("date").cast("bigint").alias("quarter_num"),
        F.format_number(F.year("date"), 0).alias("year"),
    )
