"""The dashboard's sheets, refreshed from the stored tables of one complete build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.sets import union_all
from starmart.plans import reports
from starmart.sources.tables import TableStore

COLUMNS = {
    "sheet": "string", "place": "int", "dvdtitle": "string", "year": "bigint", "month": "string", "genrename": "string",
    "statename": "string", "memberid": "bigint", "memberfirstname": "string", "memberlastname": "string",
    "measure": "decimal(38,2)",
}


def stored_member_grain(fact_member: DataFrame) -> DataFrame:
    """The stored member fact folded to one row per member, with its row count as ``fact_rows``."""
    return fact_member.groupBy("memberid", "stateid", "membervalue", "discount").agg(F.count(F.lit(1)).alias("fact_rows"))


def refresh_dashboard(store: TableStore, memberid: int, years: tuple[int, int]) -> DataFrame:
    """Write every sheet as a table ``sheet_<name>`` of ``store`` and return all their rows.

    All tables come from the latest complete build, also while the next one is
    being written. ``place`` is a sheet's rank and ``measure`` its sum; columns
    that a sheet lacks are NULL.
    """
    built = store.published()
    grain = stored_member_grain(built["fact_member"])
    sheets = {
        "top_dvd_titles_in_stock": (
            reports.top_dvd_titles_in_stock(built["fact_inventory"], built["dim_dvd"]), "title_rank", "stock_sum"
        ),
        "member_genre_ratings": (
            reports.member_genre_ratings(
                built["fact_review"], built["dim_month"], built["dim_genre"], memberid, years
            ), None, "rating_sum"
        ),
        "member_value_by_state": (reports.member_value_by_state(grain, built["dim_state"]), None, "member_value_sum"),
        "most_valuable_members": (
            reports.most_valuable_members(grain, built["dim_members"]), "value_rank", "discount_sum"
        ),
    }
    for name, (rows, place, measure) in sheets.items():
        held = {c: F.col(c) for c in rows.columns}
        held |= {"sheet": F.lit(name), "measure": F.col(measure), "place": F.col(place) if place else F.lit(None)}
        store.overwrite(f"sheet_{name}", rows.select(*(held.get(c, F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items())))
    return union_all([store.read(f"sheet_{name}") for name in sheets])
