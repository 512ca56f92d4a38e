"""Dimensions of the rental warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import date_key, default_if_blank, initials

# Address shown for a member whose address is NULL or ''.
DEFAULT_ADDRESS = "1 Null Road"


def dim_date(stg_date: DataFrame) -> DataFrame:
    """Staged day calendar with ``dateid`` = yyyymmdd."""
    return stg_date.select(date_key("fulldate").alias("dateid"), *stg_date.columns)


def dim_members(stg_member: DataFrame, include_password: bool = False) -> DataFrame:
    """One row per member version for reporting.

    Adds initials, defaults a missing address and phone, and renames the flag
    and time columns. The password is left out unless asked for.
    """
    cols = [
        "memberid",
        "memberfirstname",
        "memberlastname",
        initials("memberfirstname", "memberlastname").alias("memberinitials"),
        default_if_blank("memberaddres", DEFAULT_ADDRESS).alias("memberaddress"),
        F.coalesce(F.col("memberphone"), F.lit(0).cast("bigint")).alias("memberphone"),
        "memberemail",
    ]
    if include_password:
        cols.append("memberpassword")
    cols += [
        "membershipsincedate",
        F.col("current_flag").alias("currentflag"),
        F.col("ingestion_timestamp").alias("effectivetimestamp"),
    ]
    return stg_member.select(*cols)


def dim_membership(stg_membership: DataFrame) -> DataFrame:
    """Plan id and plan type under its corrected name."""
    return stg_membership.select("membershipid", F.col("memmbershiptype").alias("membershiptype"))


def dim_copy(df: DataFrame) -> DataFrame:
    """Dimension that is a copy of its staging model (DVD, genre, payment, rating, state, month)."""
    return df.select(*df.columns)
