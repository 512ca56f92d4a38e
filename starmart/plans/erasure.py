"""Erasure of members' personal data from the whole stored warehouse.

Requests are stored first, so any later build heeds them. Then the personal columns
become NULL wherever they are stored, and older copies of these tables are removed.
Ids, versions, dates, plans and zip codes stay, and so do all facts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import checked_broadcast
from starmart.operators.sets import union_all
from starmart.plans import dimensions
from starmart.sources.tables import TableStore

REQUESTS = "erasure_requests"

PERSONAL = [
    "memberfirstname", "memberlastname", "memberinitial", "memberaddres", "memberphone", "memberemail", "memberpassword",
]

# Stored tables with personal columns. ``dim_members`` is made anew from ``stg_member``.
ERASED_COLUMNS = {
    "members_snapshot": PERSONAL,
    "members_extracts": PERSONAL,
    "stg_member": PERSONAL,
    "stg_dvdreview": ["comment"],
    "sheet_most_valuable_members": ["memberfirstname", "memberlastname"],
}
REPORTED = ["members_snapshot", "stg_member", "stg_dvdreview", "dim_members"]


def _erased(df: DataFrame, requests: DataFrame, columns: list[str]) -> DataFrame:
    asked = checked_broadcast(requests.select(F.col("memberid").alias("_asked")))
    marked = df.join(asked, df["memberid"] == asked["_asked"], "left")
    blank = {c: F.when(F.col("_asked").isNull(), F.col(c)) for c in columns}
    return marked.select(*(blank.get(c, F.col(c)).alias(c) for c in df.columns))


def without_erased(sources: Mapping[str, DataFrame], requests: DataFrame | None) -> Mapping[str, DataFrame]:
    """Sources as a build may use them: erased members' versions stay as stored, and their new reviews lose the comment."""
    if requests is None:
        return sources
    members = sources["members"].join(checked_broadcast(requests), "memberid", "left_anti")
    return {**sources, "members": members, "dvdreview": _erased(sources["dvdreview"], requests, ["comment"])}


def erase_members(store: TableStore, requests: DataFrame) -> DataFrame:
    """Erase the personal data of the members in ``requests`` (``memberid``) from ``store``.

    Returns the ``row_count`` of each reported table, and ``rows_erased``, the rows of members who ever asked. Folders that
    earlier runs wrote are not removed here: the job fails and names them, after everything else is done.
    """
    earlier = store.read_or_none(REQUESTS)
    asked = requests.select("memberid") if earlier is None else earlier.unionAll(requests.select("memberid"))
    store.overwrite(REQUESTS, asked.distinct())
    asked, published = store.read(REQUESTS), list(store.published())

    held = [name for name in ERASED_COLUMNS if store.exists(name)]
    for name in held:
        store.rewrite(name, lambda df, name=name: _erased(df, asked, ERASED_COLUMNS[name]))
    store.overwrite("dim_members", dimensions.dim_members(store.read("stg_member")))
    store.publish(published)
    if left := [path for name in [*held, "dim_members"] for path in store.remove_older(name)]:
        raise RuntimeError(f"older copies with personal data were written by earlier runs; remove them: {', '.join(left)}")

    counts = []
    for name in REPORTED:
        rows = store.read(name).join(checked_broadcast(asked.withColumn("_asked", F.lit(1))), "memberid", "left")
        counts.append(rows.agg(F.count(F.lit(1)).alias("row_count"), F.count("_asked").alias("rows_erased")).select(F.lit(name).alias("table_name"), "*"))
    return union_all(counts)
