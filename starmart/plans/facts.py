"""Facts of the rental warehouse.

``fact_member`` has the grain member x rental row x payment row, which is
quadratic per member: one very active member can own a large share of all
rows. Two forms are built from the same per-member values:

* ``fact_member``: the rows themselves, joined with a skew-safe salted join so
  that a hot member's rentals spread over many tasks.
* ``fact_member_grain``: one row per member with ``fact_rows`` = its number of
  rows in ``fact_member``. Any sum over the fact equals the sum over members of
  ``measure * fact_rows``, so dashboards read this form and never expand the
  fan-out.

``fact_review`` reproduces the join of every review with every review of the
same (member, DVD) key. Its n x n rows are never materialised either: per key
the star sum and count are multiplied by the number of reviews in each month,
which gives the same means exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import decimal_ratio, percent_stock, run_clock, tier_case
from starmart.operators.joins import checked_broadcast, join_left_lookup, skew_safe_join
from starmart.operators.star import ratio_of_sums
from starmart.session import ensure_checkpoint_dir

# Days in the month used to turn a monthly price into a daily one.
DAYS_PER_MONTH = 30

# Rows of the member fact that one task of its join makes.
ROWS_PER_PARTITION = 5_000_000


def member_value(price: Column, since: Column, as_of) -> Column:
    """Lifetime value: price / 30 rounded half up to 6 places, times days since joining.

    The day count is calendar days from the date of ``since`` to the as-of date.
    Kept as ``decimal(38,6)``; NULL when ``since`` is NULL.
    """
    daily = F.round(price.cast("decimal(20,0)") / F.lit(DAYS_PER_MONTH).cast("decimal(20,0)"), 6)
    days = F.datediff(F.to_date(run_clock(as_of)), F.to_date(since))
    return (daily * days).cast("decimal(38,6)")


def discount_offer(value: Column, price: Column) -> Column:
    """Discount tiers on the unrounded value; values matching no tier give NULL.

    At least 300: 25% of the price; 200 to 299 inclusive: 10%; under 100: 0.
    """
    return tier_case(
        [
            (value >= 300, price * F.lit(0.25).cast("decimal(3,2)")),
            (value.between(200, 299), price * F.lit(0.10).cast("decimal(3,2)")),
            (value < 100, F.lit(0).cast("decimal(3,2)")),
        ]
    )


def member_values(
    current: DataFrame, membership: DataFrame, zipcode: DataFrame, states: DataFrame, as_of
) -> DataFrame:
    """Per current member: plan, state, price, unrounded value and discount.

    Members without a plan, zip code or state drop out (inner joins). Code
    tables are broadcast only after their size is checked.
    """
    plans = checked_broadcast(membership.select("membershipid", F.col("membershipmonthlyprice").alias("price")))
    zips = checked_broadcast(zipcode.select(F.col("zipcodeid").alias("memberaddressid"), "stateid"))
    st = checked_broadcast(states.select("stateid"))
    m = current.select("memberid", "membershipid", "memberaddressid", "membershipsincedate")
    j = m.join(plans, "membershipid").join(zips, "memberaddressid").join(st, "stateid")
    value = member_value(F.col("price"), F.col("membershipsincedate"), as_of)
    return j.select(
        "memberid",
        "membershipid",
        "stateid",
        "price",
        value.alias("value"),
        discount_offer(value, F.col("price")).alias("discount_raw"),
    )


def _fact_measures() -> list[Column]:
    return [
        F.round("price", 0).cast("decimal(38,0)").alias("membershipcost"),
        F.round("value", 0).cast("decimal(38,0)").alias("membervalue"),
        F.round("discount_raw", 2).cast("decimal(38,2)").alias("discount"),
    ]


def _with_run_date(values: DataFrame, dim_date: DataFrame, as_of) -> DataFrame:
    """Attach the run date's ``dateid``; empty when the calendar lacks that date.

    The date is one value for the whole run, so it is looked up once as a scalar
    subquery instead of joining every row to the calendar.
    """
    run_date = F.to_date(run_clock(as_of))
    dateid = dim_date.filter(F.col("fulldate") == run_date).agg(F.max("dateid")).scalar()
    return values.withColumn("dateid", dateid).filter(F.col("dateid").isNotNull())


def _rentals_with_dvd(rental: DataFrame, dvd: DataFrame) -> DataFrame:
    rentals = rental.select("memberid", "dvdid", "rentalid", "rentalrequestdate")
    return rentals.join(checked_broadcast(dvd.select("dvdid")), "dvdid")


def _rows_per_member(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals ``_n`` and their pairs with payments ``_pairs`` of each member who has both; stored, so both tables are counted once."""
    ensure_checkpoint_dir(rental.sparkSession)
    n_r, n_p = (df.groupBy("memberid").agg(F.count(F.lit(1)).alias(name)) for df, name in ((rental, "_n"), (payment, "_np")))
    return n_r.join(n_p, "memberid").select("memberid", "_n", (F.col("_n") * F.col("_np")).alias("_pairs")).checkpoint()


def fact_member(
    values: DataFrame, rental: DataFrame, dvd: DataFrame, payment: DataFrame, dim_date: DataFrame, as_of
) -> DataFrame:
    """One row per (current member, rental row, payment row) with value and discount."""
    mp = _with_run_date(values, dim_date, as_of).join(payment.select("memberid", "paymentid"), "memberid")
    rentals = _rentals_with_dvd(rental, dvd)
    # Each rental meets all of its member's payments, so the join's output is a
    # multiple of its input: its partitions follow from the rows it makes.
    partitions = int(rental.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _rows_per_member(rental, payment)
    partitions = max(partitions, -(-(counts.agg(F.sum("_pairs")).first()[0] or 0) // ROWS_PER_PARTITION))
    rows = skew_safe_join(
        rentals, mp, ["memberid"], salt_from=["rentalid", "dvdid", "rentalrequestdate"], partitions=partitions, counts=counts
    )
    return rows.select(
        "memberid", "dvdid", "stateid", "paymentid", "membershipid", "dateid", *_fact_measures()
    )


def fact_member_grain(
    values: DataFrame, rental: DataFrame, dvd: DataFrame, payment: DataFrame, dim_date: DataFrame, as_of
) -> DataFrame:
    """Per current member: the fact's measures and ``fact_rows``, its row count in the fact."""
    n_r = _rentals_with_dvd(rental, dvd).groupBy("memberid").agg(F.count(F.lit(1)).alias("_nr"))
    n_p = payment.groupBy("memberid").agg(F.count(F.lit(1)).alias("_np"))
    j = _with_run_date(values, dim_date, as_of).join(n_r, "memberid").join(n_p, "memberid")
    return j.select(
        "memberid",
        "stateid",
        "membershipid",
        "dateid",
        *_fact_measures(),
        (F.col("_nr") * F.col("_np")).alias("fact_rows"),
    )


def _month_in(ts: Column, stg_month: DataFrame, year: Column | None = None) -> Column:
    """``monthid`` of a timestamp (in a fixed year, if given); NULL outside the month calendar.

    The calendar is one unbroken span of months, so its two ends decide and no join is planned.
    """
    month = ((F.year(ts) if year is None else year) * 100 + F.month(ts)).cast("bigint")
    first, last = (stg_month.agg(end("monthid")).scalar() for end in (F.min, F.max))
    return F.when(month.between(first, last), month)


def fact_inventory(
    stg_dvd: DataFrame, stg_genre: DataFrame, stg_rating: DataFrame, stg_month: DataFrame, as_of
) -> DataFrame:
    """Stock measures per DVD, placed in its ingestion month of the as-of year."""
    genres = checked_broadcast(stg_genre.select("genreid"))
    ratings = checked_broadcast(stg_rating.select("ratingid"))
    placed = stg_dvd.withColumn("monthid", _month_in(F.col("ingestion_timestamp"), stg_month, F.year(run_clock(as_of))))
    d = join_left_lookup(join_left_lookup(placed.filter(F.col("monthid").isNotNull()), genres, "genreid"), ratings, "ratingid")
    measures = d.groupBy("dvdid", "genreid", "ratingid", "monthid").agg(
        F.sum(F.col("dvdquantityonhand") + F.col("dvdquantityonrent")).alias("dvdtotalquantity"),
        F.sum("dvdquantitylost").alias("dvdtotallost"),
        F.sum("dvdquantityonrent").alias("dvdtotalrent"),
        ratio_of_sums(F.col("dvdquantityonrent"), F.col("dvdquantityonhand"), 0).alias("dvdpercentagestock"),
    )
    return measures.select(
        "dvdid",
        "genreid",
        "ratingid",
        "monthid",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in ["dvdtotalquantity", "dvdtotallost", "dvdtotalrent", "dvdpercentagestock"]
        ],
    )


def _in_genre(reviews: DataFrame, stg_dvd: DataFrame, stg_genre: DataFrame) -> DataFrame:
    dvd_genre = stg_dvd.select("dvdid", "genreid").join(checked_broadcast(stg_genre.select("genreid")), "genreid")
    return reviews.join(checked_broadcast(dvd_genre), "dvdid")


def _mean(sum_col: str, count_col: str) -> Column:
    return decimal_ratio(sum_col, count_col, 2).cast("decimal(38,2)")


def fact_review(
    stg_dvdreview: DataFrame, stg_dvd: DataFrame, stg_genre: DataFrame, stg_month: DataFrame
) -> DataFrame:
    """Mean stars per (member, genre, month) with the date-free surrogate-key self-join.

    Every review of a key meets every dated review of that key, so each review's
    stars count once in every month in which that key has a review, weighted by
    the number of reviews there. The key stands for (member, DVD), so those ids
    are grouped by instead. Reviews are shuffled once, as sums per month; the
    window then sees a pair's months only.
    """
    monthly = (
        stg_dvdreview.withColumn("monthid", _month_in(F.col("reviewdate"), stg_month))
        .groupBy("memberid", "dvdid", "monthid")
        .agg(F.sum("starvalue").alias("_s"), F.count("starvalue").alias("_c"), F.count(F.lit(1)).alias("_k"))
    )
    pair = Window.partitionBy("memberid", "dvdid")
    whole = monthly.withColumns({"_s": F.sum("_s").over(pair), "_c": F.sum("_c").over(pair)})
    out = (
        _in_genre(whole.filter(F.col("monthid").isNotNull()), stg_dvd, stg_genre)
        .groupBy("memberid", "genreid", "monthid")
        .agg(F.sum(F.col("_s") * F.col("_k")).alias("_s"), F.sum(F.col("_c") * F.col("_k")).alias("_c"))
    )
    return out.select("memberid", "genreid", "monthid", _mean("_s", "_c").alias("avg_rating"))


def fact_review_own_month(
    stg_dvdreview: DataFrame, stg_dvd: DataFrame, stg_genre: DataFrame, stg_month: DataFrame
) -> DataFrame:
    """Mean stars per (member, genre, month), each review in the month of its own date."""
    reviews = _in_genre(stg_dvdreview, stg_dvd, stg_genre)
    dated = reviews.withColumn("monthid", _month_in(F.col("reviewdate"), stg_month))
    out = dated.filter(F.col("monthid").isNotNull()).groupBy("memberid", "genreid", "monthid").agg(
        F.sum("starvalue").alias("_s"), F.count("starvalue").alias("_c")
    )
    return out.select("memberid", "genreid", "monthid", _mean("_s", "_c").alias("avg_rating"))


def inventory_measures(df: DataFrame) -> list[Column]:
    """The inventory rules applied to one stock row."""
    h, r = F.col("dvdquantityonhand"), F.col("dvdquantityonrent")
    return [
        (h + r).cast("bigint").alias("dvdtotalquantity"),
        F.col("dvdquantitylost").cast("bigint").alias("dvdtotallost"),
        r.cast("bigint").alias("dvdtotalrent"),
        percent_stock(h, r).alias("dvdpercentagestock"),
    ]


def fact_inventory_month_end(
    month_end: DataFrame, dvd: DataFrame, genre: DataFrame, rating: DataFrame
) -> DataFrame:
    """Inventory measures of each DVD's month-end row, in its true year and month."""
    ids = dvd.select("dvdid", "genreid", "ratingid")
    ids = join_left_lookup(join_left_lookup(ids, checked_broadcast(genre.select("genreid")), "genreid"),
                           checked_broadcast(rating.select("ratingid")), "ratingid")
    joined = month_end.join(ids, "dvdid", "left")
    return joined.select("dvdid", "genreid", "ratingid", "monthid", *inventory_measures(joined))
