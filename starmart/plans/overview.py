"""Questions over several facts at once, and what the member fact leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import checked_broadcast, join_left_lookup
from starmart.operators.star import align_facts, group_avg, group_sum


def _month(ts: str) -> Column:
    return (F.year(ts) * 100 + F.month(ts)).cast("bigint").alias("monthid")


def genre_month_overview(
    month_end: DataFrame, dvdreview: DataFrame, rental: DataFrame, dvd: DataFrame, genre: DataFrame, valued: DataFrame
) -> DataFrame:
    """Stock, mean stars and member value side by side per month and genre.

    DVDs without a known genre form a genre of their own (NULL). Each fact is
    summed by month and genre before the three meet, so nothing is multiplied:
    a member's value counts once in each month and genre that the member rented
    in. A measure is NULL where its fact has nothing.
    """
    genres = checked_broadcast(join_left_lookup(dvd.select("dvdid", "genreid"), checked_broadcast(genre.select("genreid")), "genreid"))
    by = ["monthid", "genreid"]
    copies = {"stock_copies": F.col("dvdquantityonhand") + F.col("dvdquantityonrent"), "lost_copies": F.col("dvdquantitylost")}
    stock = group_sum(month_end.join(genres, "dvdid", "left"), by, copies)
    reviews = dvdreview.filter(F.col("reviewdate").isNotNull()).select("dvdid", _month("reviewdate"), "starvalue")
    stars = group_avg(reviews.join(genres, "dvdid", "left"), by, "starvalue", "avg_stars")
    rentals = rental.filter(F.col("rentalrequestdate").isNotNull()).select("dvdid", _month("rentalrequestdate"), "memberid")
    renters = rentals.join(genres, "dvdid", "left").select(*by, "memberid").distinct()
    value = renters.join(valued.select("memberid", "membervalue"), "memberid", "left").groupBy(*by).agg(
        F.sum("membervalue").cast("decimal(38,6)").alias("member_value")
    )
    return align_facts([stock, stars, value], by)


def members_missing_from_fact(
    current: DataFrame,
    rental: DataFrame,
    dvd: DataFrame,
    payment: DataFrame,
    membership: DataFrame,
    zipcode: DataFrame,
    states: DataFrame,
    valued: DataFrame,
) -> DataFrame:
    """Current members without a row in the member fact, with a flag for each reason and their unseen value.

    The fact joins a member's rentals of known DVDs, payments, plan and state;
    a member drops out if any of these is missing. Only the distinct members of
    rentals and payments are joined.
    """
    rented = rental.select("memberid", "dvdid").join(checked_broadcast(dvd.select("dvdid")), "dvdid", "left_semi")
    zips = zipcode.join(checked_broadcast(states.select("stateid")), "stateid", "left_semi")
    found = {
        "no_rental": ("memberid", rented.select("memberid")),
        "no_payment": ("memberid", payment.select("memberid")),
        "no_plan": ("membershipid", checked_broadcast(membership.select("membershipid"))),
        "no_state": ("memberaddressid", checked_broadcast(zips.select(F.col("zipcodeid").alias("memberaddressid")))),
    }
    members = current.select("memberid", "membershipid", "memberaddressid")
    for flag, (key, keys) in found.items():
        keys = keys.distinct().select(F.col(key).alias(f"_{flag}"))
        members = members.join(keys, members[key] == keys[f"_{flag}"], "left").withColumn(flag, F.col(f"_{flag}").isNull())
    missing = members.filter(" OR ".join(found)).join(valued.select("memberid", "membervalue"), "memberid", "left")
    return missing.select("memberid", *found, "membervalue")
