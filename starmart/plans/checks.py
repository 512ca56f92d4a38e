"""Data tests of the rental warehouse, built from ``starmart.operators.quality``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import is_blank, run_clock
from starmart.operators import quality as q
from starmart.operators.sets import union_all
from starmart.sources.schemas import SPECS

STOCK_COLUMNS = ["dvdquantityonhand", "dvdquantityonrent", "dvdquantitylost"]

# The two accepted membership fees.
MEMBERSHIP_FEES = (20, 25)

# Accepted values of the deliberately failing title test.
ACCEPTED_TITLES = ("test",)

# Declared single-column primary keys, by table.
PRIMARY_KEYS = {
    "dvd": "dvdid",
    "rental": "rentalid",
    "payment": "paymentid",
    "membership": "membershipid",
    "genre": "genreid",
    "rating": "ratingid",
    "states": "stateid",
    "zipcode": "zipcodeid",
}

# Foreign keys among the raw sources: (child table, column, parent table, column).
FOREIGN_KEYS = [
    ("dvd", "genreid", "genre", "genreid"),
    ("dvd", "ratingid", "rating", "ratingid"),
    ("rental", "memberid", "members", "memberid"),
    ("rental", "dvdid", "dvd", "dvdid"),
    ("payment", "memberid", "members", "memberid"),
    ("dvdreview", "memberid", "members", "memberid"),
    ("dvdreview", "dvdid", "dvd", "dvdid"),
    ("members", "membershipid", "membership", "membershipid"),
    ("members", "memberaddressid", "zipcode", "zipcodeid"),
    ("zipcode", "stateid", "states", "stateid"),
]

# Tables whose declared constraints are checked.
CONSTRAINED_TABLES = ["dvd", "rental", "payment", "dvdreview", "members", "membership", "genre", "rating", "states", "zipcode"]


def warehouse_tests(as_of) -> list:
    """The nine data tests on staged DVDs, members and payments."""
    now = run_clock(as_of)
    return [
        q.UniqueCheck("unique_stg_dvd_dvdid", "stg_dvd", "dvdid"),
        q.RowCheck("not_null_stg_dvd_dvdid", "stg_dvd", F.col("dvdid").isNull()),
        q.RowCheck("not_empty_stg_dvd_dvdtitle", "stg_dvd", is_blank("dvdtitle")),
        q.RowCheck("range_stg_dvd_dvdquantityonhand", "stg_dvd", F.col("dvdquantityonhand") <= 0),
        q.RowCheck("range_stg_dvd_theaterreleasedate", "stg_dvd", F.col("theaterreleasedate") > now),
        q.RowCheck("not_null_stg_member_memberid", "stg_member", F.col("memberid").isNull()),
        q.RowCheck("not_empty_stg_member_memberaddres", "stg_member", is_blank("memberaddres")),
        q.RowCheck(
            "membership_cost_stg_payment_amountpaid",
            "stg_payment",
            F.col("amountpaid").isNotNull() & ~F.col("amountpaid").isin(list(MEMBERSHIP_FEES)),
        ),
        q.RowCheck(
            "stock_non_negative_stg_dvd",
            "stg_dvd",
            F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in STOCK_COLUMNS]),
        ),
    ]


def quality_report(stg_dvd: DataFrame, stg_member: DataFrame, stg_payment: DataFrame, as_of) -> DataFrame:
    tables = {"stg_dvd": stg_dvd, "stg_member": stg_member, "stg_payment": stg_payment}
    return q.quality_report(tables, warehouse_tests(as_of))


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated values of each declared primary key, with their row counts."""
    parts = []
    for t, c in PRIMARY_KEYS.items():
        dup = q.check_unique(tables[t], [c])
        parts.append(
            dup.select(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(c).cast("bigint").alias("key_value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    return union_all(parts)


def blank_strings(dvd: DataFrame, members: DataFrame) -> DataFrame:
    """Source rows whose DVD title or member address is '' or spaces only."""
    titles = q.check_not_empty(dvd, "dvdtitle").select(
        F.lit("dvd").alias("table_name"),
        F.col("dvdid").alias("row_key"),
        F.lit("dvdtitle").alias("column_name"),
        F.col("dvdtitle").alias("value"),
    )
    addresses = q.check_not_empty(members, "memberaddres").select(
        F.lit("members").alias("table_name"),
        F.col("memberid").alias("row_key"),
        F.lit("memberaddres").alias("column_name"),
        F.col("memberaddres").alias("value"),
    )
    return titles.unionByName(addresses)


def out_of_range_values(dvd: DataFrame, as_of) -> DataFrame:
    """DVDs with on-hand not above 0, or a theater release after the as-of time."""
    onhand = q.check_range(dvd, "dvdquantityonhand", min_value=0, inclusive=False).select(
        "dvdid",
        F.lit("dvdquantityonhand_gt_0").alias("check_name"),
        F.col("dvdquantityonhand").cast("string").alias("value"),
    )
    future = q.check_range(dvd, "theaterreleasedate", max_value=run_clock(as_of)).select(
        "dvdid",
        F.lit("theaterreleasedate_not_future").alias("check_name"),
        F.date_format("theaterreleasedate", "yyyy-MM-dd HH:mm:ss").alias("value"),
    )
    return onhand.unionByName(future)


def accepted_title_values(dvd: DataFrame, accepted=ACCEPTED_TITLES) -> DataFrame:
    """Titles outside the accepted list, with the number of rows holding each."""
    bad = q.check_accepted_values(dvd, "dvdtitle", accepted)
    return bad.groupBy("dvdtitle").agg(F.count(F.lit(1)).alias("n_records"))


def orphan_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan foreign-key values per relationship, with their child row counts."""
    return q.orphan_values(tables, FOREIGN_KEYS)


def invalid_membership_payments(stg_payment: DataFrame) -> DataFrame:
    return q.check_membership_cost(stg_payment, "amountpaid", MEMBERSHIP_FEES).select(
        "paymentid", "memberid", "amount_paid"
    )


def negative_dvd_stock(stg_dvd: DataFrame) -> DataFrame:
    return q.check_stock_non_negative(stg_dvd, STOCK_COLUMNS).select("dvdid", *STOCK_COLUMNS)


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Breaches of the declared not-null, length, primary and foreign keys."""
    specs = {t: SPECS[t] for t in CONSTRAINED_TABLES}
    return q.check_constraints(tables, specs, PRIMARY_KEYS, FOREIGN_KEYS)


def profile_tables(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """Profile of every table: row count and per-column non-NULL and distinct counts."""
    return q.profile_tables(tables, exact)
