"""Jobs without fixed SQL answers, and plan properties of every job."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.sql import REFERENCE_SQL

from tests.conftest import data_dir


def test_member_grain_sums_equal_expanded_fact(spark):
    root = data_dir("sf0.001")
    fact = jobs.fact_member_rows(spark, root)
    grain = jobs.fact_member_grain(spark, root)
    assert grain.agg(F.sum("fact_rows")).first()[0] == fact.count()
    by_state_fact = {r.stateid: r.s for r in fact.groupBy("stateid").agg(F.sum("membervalue").alias("s")).collect()}
    by_state_grain = {
        r.stateid: r.s
        for r in grain.groupBy("stateid").agg(F.sum(F.col("membervalue") * F.col("fact_rows")).alias("s")).collect()
    }
    assert by_state_fact == by_state_grain


def test_profile_estimates_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = {(r.table_name, r.column_name): r.distinct_values for r in jobs.profile_tables(spark, root).collect()}
    for r in jobs.profile_tables_approx(spark, root).collect():
        want = exact[(r.table_name, r.column_name)]
        assert abs(r.distinct_estimate - want) <= 0.05 * want, (r.table_name, r.column_name)


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def test_recommendations_match_brute_force(spark):
    root = data_dir("odd")
    reviews, dvds, genres, rentals = (_table(root, t) for t in ["dvdreview", "dvd", "genre", "rental"])
    genre_ids = {g["genreid"] for g in genres}
    dvd_genre = {d["dvdid"]: d["genreid"] for d in dvds}
    stars = defaultdict(list)
    for r in reviews:
        g = dvd_genre.get(r["dvdid"])
        if g in genre_ids and r["starvalue"] is not None:
            stars[(r["memberid"], g)].append(r["starvalue"])
    seen = defaultdict(set)
    for r in rentals + reviews:
        seen[r["memberid"]].add(r["dvdid"])
    pop = Counter(r["dvdid"] for r in rentals)
    by_genre = defaultdict(list)
    for d in dvds:
        if d["genreid"] is not None:
            by_genre[d["genreid"]].append(d["dvdid"])
    for g in by_genre:
        by_genre[g].sort(key=lambda x: (-pop.get(x, 0), x))
    members = defaultdict(list)
    for (m, g), s in stars.items():
        members[m].append((-Decimal(sum(s)) / len(s), g))
    want = set()
    for m, gs in members.items():
        for rank, (_, g) in enumerate(sorted(gs)[:3], start=1):
            picks = [x for x in by_genre.get(g, []) if x not in seen[m]][:5]
            want.update((m, g, rank, x, i) for i, x in enumerate(picks, start=1))
    got = {
        (r.memberid, r.genreid, r.genre_rank, r.dvdid, r.recommendation_rank)
        for r in jobs.dvd_recommendations_by_genre(spark, root).collect()
    }
    assert got == want


# Physical operators that mean a row-at-a-time Python path or an all-pairs join.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL) + ["dvd_recommendations_by_genre", "warehouse_build"])
def test_plans_have_no_python_udf_or_cross_join(spark, name):
    if name == "warehouse_build":
        pytest.skip("the build is a sequence of writes; its models are covered one by one")
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_days_covered_by_an_earlier_long_payment_are_no_gap(spark):
    from starmart.plans.reports import payment_coverage_gaps

    day = lambda month, n: dt.datetime(2020, month, n)
    # Made-up payments for the test: the first one covers the two after it.
    rows = [(1, 1, day(1, 1), day(6, 1)), (1, 2, day(2, 1), day(2, 20)), (1, 3, day(3, 1), day(3, 20)), (1, 4, day(6, 11), day(7, 1))]
    paid = spark.createDataFrame(rows, "memberid bigint, paymentid bigint, amountpaiddate timestamp, amountpaiduntildate timestamp")
    assert [(r.paymentid, r.next_paymentid, r.gap_days) for r in payment_coverage_gaps(paid).collect()] == [(3, 4, 10)]


def test_dashboard_from_stored_tables_equals_the_sheets(spark):
    root = data_dir("sf0.001")
    shown = jobs.dashboard_refresh(spark, root)
    for name, measure in {
        "top_dvd_titles_in_stock": "stock_sum",
        "member_genre_ratings": "rating_sum",
        "member_value_by_state": "member_value_sum",
        "most_valuable_members": "discount_sum",
    }.items():
        sheet = getattr(jobs, name)(spark, root)
        shared = [c for c in sheet.columns if c in shown.columns]
        want = sheet.select(*shared, F.col(measure).cast("decimal(38,2)"))
        got = shown.where(F.col("sheet") == name).select(*shared, "measure")
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect())))


def test_one_members_ratings_read_that_members_reviews_only(spark):
    plan = jobs.member_genre_ratings(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    reviews = [line for line in plan.splitlines() if "dvdreview.parquet" in line]
    assert reviews and all("EqualTo(memberid,29)" in line for line in reviews)


@pytest.mark.parametrize(("name", "table", "scans"), [("orphan_foreign_keys", "rental", 1), ("orphan_foreign_keys", "members", 1), ("fact_member_rows", "rental", 1)])
def test_large_tables_are_read_once(spark, name, table, scans):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and f"/{table}.parquet" in line for line in plan.splitlines()) == scans
