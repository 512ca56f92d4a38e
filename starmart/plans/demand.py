"""How many copies of each DVD its rentals keep busy, against the copies owned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import run_clock

# Share of each month's surprise that enters the smoothed size and chance of demand.
SMOOTHING = 0.1

DAYS_PER_MONTH = 30


def expected_rentals(monthly: DataFrame, key: str, last_month: int) -> DataFrame:
    """Smoothed rentals per month of each ``key``, for demand with many idle months.

    ``monthly`` has ``key``, ``month`` (a running number) and ``n`` > 0. Size is the smoothed number of rentals in months
    with any, and chance that of a month having some. They start at the first month's ``n`` and 1. A later month with
    rentals moves both by SMOOTHING of their distance to ``n`` and 1, and an idle month lowers the chance by that share.
    Returns size * chance after ``last_month``. A key has one row per month with rentals, so its history is a short array,
    folded in order.
    """
    keep = 1 - SMOOTHING
    idle = lambda state, until: F.pow(F.lit(keep), (until - state.month).cast("double"))
    months = F.array_sort(F.collect_list(F.struct("month", F.col("n").cast("double").alias("n"))))
    start = F.struct(F.col("months")[0].month.alias("month"), F.col("months")[0].n.alias("size"), F.lit(1.0).alias("chance"))

    def step(state, month):
        chance = state.chance * idle(state, month.month - 1)
        return F.struct(
            month.month.alias("month"),
            (state.size + SMOOTHING * (month.n - state.size)).alias("size"),
            (chance + SMOOTHING * (1 - chance)).alias("chance"),
        )

    later = F.slice("months", F.lit(2), F.size("months"))
    folded = F.aggregate(later, start, step, lambda state: state.size * state.chance * idle(state, F.lit(last_month)))
    return monthly.groupBy(key).agg(months.alias("months")).select(key, folded.alias("expected_rentals"))


def stock_against_demand(rental: DataFrame, dvd: DataFrame, as_of) -> DataFrame:
    """Each DVD's expected rentals a month, mean days out, and the copies needed and to spare.

    Rentals requested before the as-of time count, each once; smoothing ends with the month before it. A DVD without
    rentals needs no copies. Rentals are shuffled once to drop copies, then only sums per DVD and month.
    """
    now = run_clock(as_of)
    month = F.year("rentalrequestdate") * 12 + F.month("rentalrequestdate")
    shipped, returned = F.col("rentalshippeddate"), F.col("rentalreturneddate")
    micros = F.timestamp_diff("MICROSECOND", shipped, returned)
    rentals = rental.filter(F.col("rentalrequestdate") < now).dropDuplicates(["rentalid"])
    monthly = rentals.withColumn("out", F.when(returned >= shipped, micros)).groupBy("dvdid", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("out").alias("_out"), F.count("out").alias("_back")
    )
    last = rental.sparkSession.range(1).select(F.year(now) * 12 + F.month(now) - 1).first()[0]
    days = F.when(F.sum("_back") > 0, F.sum("_out") / F.sum("_back") / F.lit(86_400_000_000.0))
    out = monthly.groupBy("dvdid").agg(days.alias("days_out"))
    found = dvd.select("dvdid", (F.col("dvdquantityonhand") + F.col("dvdquantityonrent")).alias("_owned"))
    found = found.join(expected_rentals(monthly, "dvdid", last), "dvdid", "left").join(out, "dvdid", "left")
    needed = F.when(F.col("expected_rentals").isNull(), 0.0).otherwise(F.col("expected_rentals") * F.col("days_out") / DAYS_PER_MONTH)
    found = found.withColumn("copies_needed", needed).withColumn("expected_rentals", F.coalesce("expected_rentals", F.lit(0.0)))
    return found.select("dvdid", "expected_rentals", "days_out", "copies_needed", (F.col("_owned") - F.col("copies_needed")).alias("surplus_copies"))
