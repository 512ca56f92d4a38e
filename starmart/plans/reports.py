"""Dashboard sheets and business questions over the rental warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import decimal_ratio, percent_stock, tier_case
from starmart.operators.joins import asof_version_join, checked_broadcast
from starmart.operators.star import (
    Relationship,
    exclude_tuples,
    filter_aggregate,
    global_row_number,
    nearest_rank_percentiles,
    rank_within,
    ranked_top,
    star_query,
    top_rows,
)
from starmart.plans.facts import discount_offer, member_value


def most_stocked_dvd(stg_dvd: DataFrame) -> DataFrame:
    """The staged DVD with the most copies on hand; ties go to the smallest id."""
    return top_rows(
        stg_dvd.filter(F.col("dvdquantityonhand").isNotNull()),
        [F.col("dvdquantityonhand").desc(), F.col("dvdid").asc()],
        1,
    )


def top_dvd_titles_in_stock(fact_inventory: DataFrame, dim_dvd: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles with the highest summed stock percentage; DVDs sharing a title merge.

    A star query over the inventory fact: the fact is summed per DVD before
    the title lookup, so the join sees one row per DVD.
    """
    dvds = Relationship(dim_dvd, "dvdid", "dvdid", ("dvdtitle",))
    by_title = star_query(fact_inventory, [dvds], ["dvdtitle"], {"stock_sum": "dvdpercentagestock"})
    by_title = by_title.withColumn("stock_sum", F.col("stock_sum").cast("bigint"))
    order = [F.col("stock_sum").desc_nulls_last(), F.col("dvdtitle").asc_nulls_last()]
    return ranked_top(by_title, order, n, "title_rank").select("title_rank", "dvdtitle", "stock_sum")


def member_genre_ratings(
    fact_review: DataFrame,
    dim_month: DataFrame,
    genre: DataFrame,
    memberid: int = 29,
    years: tuple[int, int] = (2015, 2030),
) -> DataFrame:
    """One member's summed monthly average ratings by year, month label and genre name."""
    months = Relationship(dim_month, "monthid", "monthid", ("year", "month"))
    genres = Relationship(genre, "genreid", "genreid", ("genrename",))
    member_rows = fact_review.filter(F.col("memberid") == F.lit(memberid))
    sums = star_query(member_rows, [months, genres], ["year", "month", "genrename"], {"rating_sum": "avg_rating"})
    return sums.filter(F.col("year").between(years[0], years[1])).select(
        F.lit(memberid).cast("bigint").alias("memberid"),
        F.col("year").cast("bigint").alias("year"),
        "month",
        "genrename",
        F.col("rating_sum").cast("decimal(38,2)").alias("rating_sum"),
    )


def member_value_by_state(fact_grain: DataFrame, states: DataFrame) -> DataFrame:
    """Summed member value per state name over every row of the member fact.

    Reads the per-member grain: each member adds ``membervalue * fact_rows``,
    which is its value summed over its rental-by-payment rows.
    """
    weighted = fact_grain.filter(F.col("fact_rows") > 0).withColumn(
        "_value_rows", F.col("membervalue") * F.col("fact_rows")
    )
    names = Relationship(states, "stateid", "stateid", ("statename",))
    sums = star_query(weighted, [names], ["statename"], {"member_value_sum": "_value_rows"})
    return sums.select("statename", F.col("member_value_sum").cast("decimal(38,0)").alias("member_value_sum"))


def most_valuable_members(
    fact_grain: DataFrame, dim_members: DataFrame, n: int = 10, exclude: Sequence[tuple] = ()
) -> DataFrame:
    """Top ``n`` (first name, id, last name) tuples by the member's summed discount.

    The top ``n`` are taken before the exclusion list is applied, so fewer than
    ``n`` rows may remain; ``value_rank`` is the place before the exclusion.
    """
    sums = fact_grain.filter(F.col("fact_rows") > 0).select(
        "memberid", (F.col("discount") * F.col("fact_rows")).cast("decimal(38,2)").alias("discount_sum")
    )
    tuples = dim_members.select("memberfirstname", "memberid", "memberlastname").distinct()
    rows = filter_aggregate(tuples.join(sums, "memberid"), "discount_sum")
    order = [
        F.col("discount_sum").desc(),
        F.col("memberid").asc(),
        F.col("memberfirstname").asc_nulls_last(),
        F.col("memberlastname").asc_nulls_last(),
    ]
    top = ranked_top(rows, order, n, "value_rank")
    top = exclude_tuples(top, ["memberfirstname", "memberid", "memberlastname"], exclude)
    return top.select("value_rank", "memberfirstname", "memberid", "memberlastname", "discount_sum")


def valued_members(current: DataFrame, membership: DataFrame, as_of) -> DataFrame:
    """Each current member with a plan, valued once: ``memberid``, ``price``, ``membervalue``."""
    plans = checked_broadcast(membership.select("membershipid", F.col("membershipmonthlyprice").alias("price")))
    valued = current.select("memberid", "membershipid", "membershipsincedate").join(plans, "membershipid")
    return valued.select(
        "memberid", "price", member_value(F.col("price"), F.col("membershipsincedate"), as_of).alias("membervalue")
    )


def member_lifetime_value(current: DataFrame, membership: DataFrame, as_of) -> DataFrame:
    """Each current member with a plan, valued once, ranked by value (NULL last)."""
    order = [F.col("membervalue").desc_nulls_last(), F.col("memberid").asc()]
    return global_row_number(valued_members(current, membership, as_of), order, "value_rank")


def discount_offers(lifetime: DataFrame) -> DataFrame:
    """Discount offer per member from the value tiers, one row per member."""
    return lifetime.select(
        "memberid",
        F.col("price").cast("decimal(38,0)").alias("membershipcost"),
        F.round("membervalue", 0).cast("decimal(38,0)").alias("membervalue"),
        F.round(discount_offer(F.col("membervalue"), F.col("price")), 2).cast("decimal(38,2)").alias("discount"),
    )


def _member_states(current: DataFrame, zipcode: DataFrame, states: DataFrame) -> DataFrame:
    zips = checked_broadcast(zipcode.select(F.col("zipcodeid").alias("memberaddressid"), "stateid"))
    names = checked_broadcast(states.select("stateid", "statename"))
    return current.select("memberid", "memberaddressid").join(zips, "memberaddressid").join(names, "stateid")


def popular_states(current: DataFrame, zipcode: DataFrame, states: DataFrame) -> DataFrame:
    """Current members per state name through their zip code, ranked by count."""
    counts = _member_states(current, zipcode, states).groupBy("statename").agg(
        F.count_distinct("memberid").alias("member_count")
    )
    order = [F.col("member_count").desc(), F.col("statename").asc_nulls_last()]
    return global_row_number(counts, order, "popularity_rank").select("statename", "member_count", "popularity_rank")


def member_value_by_state_once(
    lifetime: DataFrame, current: DataFrame, zipcode: DataFrame, states: DataFrame
) -> DataFrame:
    """Member value per state with each current member counted once."""
    located = _member_states(current, zipcode, states).select("memberid", "statename")
    rows = lifetime.select("memberid", F.round("membervalue", 0).alias("_v")).join(located, "memberid")
    return rows.groupBy("statename").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.sum("_v").cast("decimal(38,0)").alias("member_value_sum"),
    )


def genre_means(dvdreview: DataFrame, dvd: DataFrame, genre: DataFrame) -> DataFrame:
    """Star sum, count and exact mean per (member, genre); reviews repeat as they occur."""
    dvd_genre = dvd.select("dvdid", "genreid").join(checked_broadcast(genre.select("genreid", "genrename")), "genreid")
    reviews = dvdreview.select("memberid", "dvdid", "starvalue").join(checked_broadcast(dvd_genre), "dvdid")
    agg = reviews.groupBy("memberid", "genreid", "genrename").agg(
        F.sum("starvalue").alias("_s"), F.count("starvalue").alias("review_count")
    )
    return agg.filter(F.col("review_count") > 0).withColumn("_mean", decimal_ratio("_s", "review_count"))


def genre_preference(dvdreview: DataFrame, dvd: DataFrame, genre: DataFrame) -> DataFrame:
    """Each member's favourite genre: highest exact mean, ties to the smallest genre id.

    One aggregate of ``max(struct(mean, -genreid, ...))`` per member; a member's
    rows are one per genre, so no member's reviews gather in one task.
    """
    means = genre_means(dvdreview, dvd, genre)
    best = means.groupBy("memberid").agg(
        F.max(
            F.struct(
                F.col("_mean").alias("m"),
                (-F.col("genreid")).alias("g"),
                F.col("genreid").alias("genreid"),
                F.col("genrename").alias("genrename"),
                F.col("_s").alias("s"),
                F.col("review_count").alias("c"),
            )
        ).alias("b")
    )
    return best.select(
        "memberid",
        F.col("b.genreid").alias("genreid"),
        F.col("b.genrename").alias("genrename"),
        decimal_ratio(F.col("b.s"), F.col("b.c"), 2).cast("decimal(38,2)").alias("avg_rating"),
        F.col("b.c").cast("bigint").alias("review_count"),
    )


def dvd_recommendations_by_genre(
    dvdreview: DataFrame,
    dvd: DataFrame,
    genre: DataFrame,
    rental: DataFrame,
    top_genres: int = 3,
    per_genre: int = 5,
) -> DataFrame:
    """Recommend DVDs from each member's best-rated genres.

    For each member, the ``top_genres`` genres with the highest mean rating
    (ties to the smaller genre id) each get the ``per_genre`` most rented DVDs
    of that genre that the member has neither rented nor reviewed. Popularity is
    the rental count (ties to the smaller DVD id).

    Exactness without pairing members with whole genres: if a member has seen
    ``s`` DVDs of a genre, its picks lie among the genre's ``per_genre + s``
    most popular DVDs. Each (member, genre) is expanded to exactly those ranks
    and joined on (genre, rank), so the work per member is bounded by what it
    has seen plus ``per_genre``.

    Columns: memberid, genreid, genre_rank, dvdid, dvdtitle, rentals,
    recommendation_rank.
    """
    means = genre_means(dvdreview, dvd, genre)
    top = means.withColumn(
        "genre_rank",
        F.row_number().over(
            Window.partitionBy("memberid").orderBy(
                F.col("_mean").desc(), F.col("genreid").asc()
            )
        ),
    ).filter(F.col("genre_rank") <= top_genres)

    dvd_genre = dvd.select("dvdid", "dvdtitle", "genreid").filter(F.col("genreid").isNotNull())
    seen = (
        rental.select("memberid", "dvdid")
        .unionByName(dvdreview.select("memberid", "dvdid"))
        .distinct()
        .join(dvd_genre.select("dvdid", "genreid"), "dvdid")
    )
    seen_per_genre = seen.groupBy("memberid", "genreid").agg(F.count(F.lit(1)).alias("_seen"))
    # Deepest popularity rank any member can need; one scalar for the whole run.
    depth = per_genre + (seen_per_genre.agg(F.max("_seen")).first()[0] or 0)

    popularity = rental.groupBy("dvdid").agg(F.count(F.lit(1)).alias("rentals"))
    catalogue = dvd_genre.join(popularity, "dvdid", "left").withColumn("rentals", F.coalesce("rentals", F.lit(0)))
    ranked_dvds = rank_within(
        catalogue, "genreid", [F.col("rentals").desc(), F.col("dvdid").asc()], "_pop_rank"
    ).filter(F.col("_pop_rank") <= F.lit(int(depth)))

    wants = top.select("memberid", "genreid", "genre_rank").join(seen_per_genre, ["memberid", "genreid"], "left")
    wants = wants.withColumn(
        "_pop_rank", F.explode(F.sequence(F.lit(1), F.lit(per_genre) + F.coalesce("_seen", F.lit(0)).cast("int")))
    )
    # Everyone who likes a genre wants its first ranks, so these must not meet on one shuffle key.
    candidates = wants.join(checked_broadcast(ranked_dvds), ["genreid", "_pop_rank"])
    unseen = candidates.join(seen.select("memberid", "dvdid"), ["memberid", "dvdid"], "left_anti")
    w = Window.partitionBy("memberid", "genreid").orderBy("_pop_rank")
    picked = unseen.withColumn("recommendation_rank", F.row_number().over(w)).filter(
        F.col("recommendation_rank") <= per_genre
    )
    return picked.select(
        "memberid", "genreid", "genre_rank", "dvdid", "dvdtitle", "rentals", "recommendation_rank"
    )


def dvds_lost_per_month(month_end: DataFrame) -> DataFrame:
    """Lost copies per month from month-end stock, with the change from the month before.

    The previous month is found by an equi-join on its ``monthid`` rather than
    a window over all months, so no single task sees the whole table.
    """
    per_month = month_end.groupBy("monthid").agg(F.sum("dvdquantitylost").alias("dvds_lost"))
    month_start = F.to_date(F.concat((F.col("monthid") / 100).cast("int").cast("string"), F.lit("-"),
                                     F.lpad((F.col("monthid") % 100).cast("string"), 2, "0"), F.lit("-01")))
    prev_id = (F.year(F.add_months(month_start, -1)) * 100 + F.month(F.add_months(month_start, -1))).cast("bigint")
    keyed = per_month.withColumn("_prev", prev_id)
    prev = per_month.select(F.col("monthid").alias("_prev"), F.col("dvds_lost").alias("_prev_lost"))
    joined = keyed.join(prev, "_prev", "left")
    return joined.select(
        F.col("monthid").cast("bigint").alias("monthid"),
        F.col("dvds_lost").cast("bigint").alias("dvds_lost"),
        (F.col("dvds_lost") - F.col("_prev_lost")).cast("bigint").alias("change_from_previous"),
    )


def stock_assessment(month_end: DataFrame, low: int = 20, high: int = 80) -> DataFrame:
    """Over- or under-stocking per DVD and month against ``low`` and ``high`` percentages."""
    pct = percent_stock(F.col("dvdquantityonhand"), F.col("dvdquantityonrent"))
    rows = month_end.select("dvdid", "monthid", pct.alias("dvdpercentagestock"))
    status = tier_case(
        [
            (F.col("dvdpercentagestock") > high, "over"),
            (F.col("dvdpercentagestock") < low, "under"),
            (F.col("dvdpercentagestock").isNotNull(), "ok"),
        ]
    )
    return rows.withColumn("stock_status", status)


def member_activity_by_month(rental: DataFrame) -> DataFrame:
    """Rentals per member and request month, for churn and engagement questions.

    Repeated copies of a rental row count once (rows equal in ``rentalid`` are
    copies). Rentals without a request date have no month and are left out.
    Columns: memberid, monthid, rentals, distinct_dvds, returned, not_returned,
    avg_days_out (mean days from shipping to return over rentals returned on or
    after shipping, rounded half up to 2 places; NULL when there is none).
    Grouping by member *and* month splits a very active member's rows over its
    months, and every aggregate combines map-side.
    """
    rentals = rental.dropDuplicates(["rentalid"]).filter(F.col("rentalrequestdate").isNotNull())
    out_days = F.when(
        F.col("rentalreturneddate") >= F.col("rentalshippeddate"),
        F.datediff(F.to_date("rentalreturneddate"), F.to_date("rentalshippeddate")),
    )
    keyed = rentals.select(
        "memberid",
        (F.year("rentalrequestdate") * 100 + F.month("rentalrequestdate")).cast("bigint").alias("monthid"),
        "dvdid",
        F.col("rentalreturneddate").isNotNull().alias("_ret"),
        out_days.alias("_days"),
    )
    agg = keyed.groupBy("memberid", "monthid").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("dvdid").alias("distinct_dvds"),
        F.count_if("_ret").alias("returned"),
        F.sum("_days").alias("_s"),
        F.count("_days").alias("_c"),
    )
    return agg.select(
        "memberid",
        "monthid",
        "rentals",
        "distinct_dvds",
        F.col("returned").cast("bigint").alias("returned"),
        (F.col("rentals") - F.col("returned")).cast("bigint").alias("not_returned"),
        decimal_ratio("_s", "_c", 2).cast("decimal(38,2)").alias("avg_days_out"),
    )


def rental_turnaround_by_month(rental: DataFrame) -> DataFrame:
    """How fast rentals ship and come back, per request month, for fulfilment planning.

    Copies of a rental row count once (rows equal in ``rentalid`` are copies);
    rentals without a request date are left out. Columns: monthid, rentals,
    shipped, returned, returned_before_shipped (returned earlier than shipped,
    a data fault worth watching), avg_days_to_ship (calendar days from request
    to shipping, over rentals shipped on or after the request), avg_days_out
    (calendar days from shipping to return, over rentals returned on or after
    shipping), and median_days_out / p90_days_out, the exact nearest-rank 50th
    and 90th percentiles of days out. Means are rounded half up to 2 places;
    a month with no such rental has NULL there.

    Every measure is a per-month aggregate that combines map-side; the
    percentiles come from a (month, days out) histogram, so a month holding a
    third of all rentals never gathers its rows in one task.
    """
    rentals = rental.dropDuplicates(["rentalid"]).filter(F.col("rentalrequestdate").isNotNull())
    req, ship, ret = F.col("rentalrequestdate"), F.col("rentalshippeddate"), F.col("rentalreturneddate")
    keyed = rentals.select(
        (F.year(req) * 100 + F.month(req)).cast("bigint").alias("monthid"),
        ship.isNotNull().alias("_shipped"),
        ret.isNotNull().alias("_returned"),
        (ret < ship).alias("_early"),
        F.when(ship >= req, F.datediff(F.to_date(ship), F.to_date(req))).alias("_to_ship"),
        F.when(ret >= ship, F.datediff(F.to_date(ret), F.to_date(ship))).alias("_out"),
    )
    totals = keyed.groupBy("monthid").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if("_shipped").alias("shipped"),
        F.count_if("_returned").alias("returned"),
        F.count_if(F.coalesce("_early", F.lit(False))).alias("returned_before_shipped"),
        F.sum("_to_ship").alias("_ss"),
        F.count("_to_ship").alias("_cs"),
        F.sum("_out").alias("_so"),
        F.count("_out").alias("_co"),
    )
    hist = keyed.filter(F.col("_out").isNotNull()).groupBy("monthid", "_out").agg(F.count(F.lit(1)).alias("_n"))
    ranks = nearest_rank_percentiles(hist, "monthid", "_out", "_n", {"median_days_out": 50, "p90_days_out": 90})
    return totals.join(ranks, "monthid", "left").select(
        "monthid",
        "rentals",
        *[F.col(c).cast("bigint").alias(c) for c in ("shipped", "returned", "returned_before_shipped")],
        decimal_ratio("_ss", "_cs", 2).cast("decimal(38,2)").alias("avg_days_to_ship"),
        decimal_ratio("_so", "_co", 2).cast("decimal(38,2)").alias("avg_days_out"),
        F.col("median_days_out").cast("bigint").alias("median_days_out"),
        F.col("p90_days_out").cast("bigint").alias("p90_days_out"),
    )


def plan_limit_breaches(rental: DataFrame, history: DataFrame, membership: DataFrame) -> DataFrame:
    """Members who rented more in a month than their membership plan allows.

    Each rental takes the plan of the member's history version valid at its
    request time (``history`` is the type-2 member history). Per member and
    request month, ``rentals`` counts the rentals (rows equal in rental id,
    member and request time count once; undated rentals are left out) and
    ``plan_limit`` is the highest monthly limit among the plans in effect at
    those rentals, so a mid-month upgrade never raises a false alarm. A month
    whose plans are all unknown or have no limit is not judged. Columns:
    memberid, monthid, rentals, plan_limit, over_limit (rentals above the limit);
    only months with over_limit > 0 are returned.

    The as-of join splits a very active member by year, and the count per
    (member, month) combines map-side, so no member's rentals meet in one task.
    """
    rentals = (
        rental.select("rentalid", "memberid", "rentalrequestdate")
        .filter(F.col("rentalrequestdate").isNotNull())
        .distinct()
    )
    versioned = asof_version_join(rentals, history, "memberid", "rentalrequestdate", ["membershipid"])
    limits = checked_broadcast(membership.select("membershipid", "membershiplimitpermonth"))
    joined = versioned.join(limits, "membershipid", "left").withColumn(
        "monthid", (F.year("rentalrequestdate") * 100 + F.month("rentalrequestdate")).cast("bigint")
    )
    per_month = joined.groupBy("memberid", "monthid").agg(
        F.count(F.lit(1)).alias("rentals"), F.max("membershiplimitpermonth").alias("plan_limit")
    )
    return per_month.filter(F.col("rentals") > F.col("plan_limit")).select(
        "memberid",
        "monthid",
        "rentals",
        F.col("plan_limit").cast("bigint").alias("plan_limit"),
        (F.col("rentals") - F.col("plan_limit")).cast("bigint").alias("over_limit"),
    )


def monthly_rentals_by_genre(rental: DataFrame, dvd: DataFrame, genre: DataFrame) -> DataFrame:
    """Rentals and renting members per genre and request month, for stock planning.

    Copies of a rental row count once; rentals of orphan DVDs or DVDs without a
    known genre are left out. Columns: genreid, genrename, monthid, rentals,
    members.
    """
    dvd_genre = dvd.select("dvdid", "genreid").join(checked_broadcast(genre.select("genreid", "genrename")), "genreid")
    rentals = rental.dropDuplicates(["rentalid"]).filter(F.col("rentalrequestdate").isNotNull())
    joined = rentals.select("memberid", "dvdid", "rentalrequestdate").join(checked_broadcast(dvd_genre), "dvdid")
    keyed = joined.withColumn(
        "monthid", (F.year("rentalrequestdate") * 100 + F.month("rentalrequestdate")).cast("bigint")
    )
    return keyed.groupBy("genreid", "genrename", "monthid").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("memberid").alias("members")
    )


def payment_coverage_gaps(payment: DataFrame) -> DataFrame:
    """Uncovered days between a member's paid-until date and their next payment.

    Copies of a payment row count once (rows equal in ``paymentid`` are copies).
    A member's payments with a paid date are taken in (paid date, payment id)
    order; for each payment and the next one, ``gap_days`` is the number of days
    from the paid-until date to the next paid date. Only positive gaps are
    returned; a payment with no paid-until date opens no gap. Days that an
    earlier, longer payment covers are no gap, so ``amountpaiduntildate`` is the
    latest one up to that payment. Columns: memberid,
    paymentid, amountpaiduntildate, next_paymentid, next_amountpaiddate,
    gap_days.
    """
    paid = payment.dropDuplicates(["paymentid"]).filter(F.col("amountpaiddate").isNotNull()).select(
        "memberid", "paymentid", "amountpaiddate", "amountpaiduntildate"
    )
    order = Window.partitionBy("memberid").orderBy("amountpaiddate", "paymentid")  # about one payment a month
    pairs = paid.select(
        "memberid",
        "paymentid",
        F.when(F.col("amountpaiduntildate").isNotNull(), F.max("amountpaiduntildate").over(order)).alias("amountpaiduntildate"),
        F.lead("paymentid").over(order).alias("next_paymentid"),
        F.lead("amountpaiddate").over(order).alias("next_amountpaiddate"),
    )
    gap = F.datediff(F.to_date("next_amountpaiddate"), F.to_date("amountpaiduntildate"))
    return pairs.select(
        "memberid",
        "paymentid",
        "amountpaiduntildate",
        "next_paymentid",
        "next_amountpaiddate",
        gap.cast("bigint").alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def member_cohort_payments(current_members: DataFrame, payment: DataFrame) -> DataFrame:
    """Payments of members who joined in the same month, by months since joining.

    ``cohort`` is the month of a member's ``membershipsincedate`` as year * 100 +
    month, ``cohort_members`` the number of its members, paying or not. Copies of a
    payment count once; payments without a paid date, or of members without a
    cohort, are left out. ``months_since_joining`` counts calendar months and is
    negative for a payment before joining. ``amount_paid`` is NULL if all amounts are.

    Payments are summed per member and month before the join, so a member with very
    many of them brings one row a month.
    """
    since, paid_on = F.col("membershipsincedate"), F.col("amountpaiddate")
    members = current_members.filter(since.isNotNull()).select(
        "memberid",
        (F.year(since) * 100 + F.month(since)).cast("bigint").alias("cohort"),
        (F.year(since) * 12 + F.month(since)).alias("_joined"),
    )
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_members"))
    paid = payment.dropDuplicates(["paymentid"]).filter(paid_on.isNotNull())
    monthly = paid.groupBy("memberid", (F.year(paid_on) * 12 + F.month(paid_on)).alias("_paid")).agg(F.sum("amountpaid").alias("_amount"))
    by_cohort = (
        monthly.join(members, "memberid")
        .groupBy("cohort", (F.col("_paid") - F.col("_joined")).cast("bigint").alias("months_since_joining"))
        .agg(F.count(F.lit(1)).alias("paying_members"), F.sum("_amount").cast("decimal(38,0)").alias("amount_paid"))
    )
    return by_cohort.join(sizes, "cohort").select("cohort", "months_since_joining", "cohort_members", "paying_members", "amount_paid")


def rental_wide_table(
    rental: DataFrame,
    history: DataFrame,
    dvdreview: DataFrame,
    dvd: DataFrame,
    genre: DataFrame,
    rating: DataFrame,
    membership: DataFrame,
    zipcode: DataFrame,
    city: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Every rental once, with what self-service reports ask about it.

    Adds the DVD's title, genre and rating, the plan, city and state of the member
    version valid at the request, and ``member_rating``: the mean of all stars the
    member gave the DVD, rounded half up to 2 places. A missing or orphan key
    leaves only the columns that depend on it NULL.
    """

    def code(table: DataFrame, key: str, *names: str) -> DataFrame:
        return checked_broadcast(table.select(key, *names).dropDuplicates([key]))

    titles = dvd.select("dvdid", "dvdtitle", "genreid", "ratingid").dropDuplicates(["dvdid"])
    titles = titles.join(code(genre, "genreid", "genrename"), "genreid", "left").join(code(rating, "ratingid", "ratingname"), "ratingid", "left")
    places = zipcode.select(F.col("zipcodeid").alias("memberaddressid"), "cityid", "stateid").dropDuplicates(["memberaddressid"])
    places = places.join(code(city, "cityid", "cityname"), "cityid", "left").join(code(states, "stateid", "statename"), "stateid", "left")
    plans = membership.withColumnRenamed("memmbershiptype", "membershiptype")
    stars = dvdreview.groupBy("memberid", "dvdid").agg(F.sum("starvalue").alias("_stars"), F.count("starvalue").alias("_reviews"))

    rentals = rental.dropDuplicates(["rentalid"])
    wide = (
        asof_version_join(rentals, history, "memberid", "rentalrequestdate", ["membershipid", "memberaddressid"])
        .join(stars, ["memberid", "dvdid"], "left")
        .join(checked_broadcast(titles), "dvdid", "left")
        .join(code(plans, "membershipid", "membershiptype"), "membershipid", "left")
        .join(checked_broadcast(places), "memberaddressid", "left")
    )
    return wide.select(
        "rentalid", "memberid", "dvdid", "rentalrequestdate", "rentalshippeddate", "rentalreturneddate",
        "dvdtitle", "genrename", "ratingname", "membershiptype", "cityname", "statename",
        decimal_ratio("_stars", "_reviews", 2).cast("decimal(38,2)").alias("member_rating"),
    )
