"""Join, ranking, star and quality operators against brute-force answers on small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import quality as q
from starmart.operators.joins import anti_join_not_in, asof_version_join, checked_broadcast, skew_safe_join
from starmart.operators.star import Relationship, exclude_tuples, global_row_number, ranked_top, star_query
from starmart.sources.csv import load_csv_tolerant
from starmart.sources.schemas import RATING


def test_skew_safe_join_equals_plain_join(spark):
    rnd = random.Random(7)
    # Key 1 holds most rows: a hot member.
    big = [(1 if rnd.random() < 0.6 else rnd.randint(2, 40), i) for i in range(3000)] + [(1, 5), (1, 5)]
    small = [(k, p) for k in range(1, 45) for p in range(k % 4)] + [(1, 99)]
    b = spark.createDataFrame(big, "k bigint, r bigint")
    s = spark.createDataFrame(small, "k bigint, p bigint")
    got = Counter(tuple(r) for r in skew_safe_join(b, s, ["k"], salts=8).select("k", "r", "p").collect())
    want = Counter(tuple(r) for r in b.join(s, "k").select("k", "r", "p").collect())
    assert got == want
    left = Counter(tuple(r) for r in skew_safe_join(b, s, ["k"], "left", salts=8).select("k", "r", "p").collect())
    assert left == Counter(tuple(r) for r in b.join(s, "k", "left").select("k", "r", "p").collect())


def test_asof_join_matches_brute_force(spark):
    d = dt.datetime
    history = [
        (1, "v1", d(2020, 1, 1), d(2020, 3, 15)), (1, "v2", d(2020, 3, 15), d(2021, 1, 1)), (1, "v3", d(2021, 1, 1), None),
        (2, "w1", d(2019, 6, 1), None),
        (3, "x1", d(2022, 1, 1), None),
    ]
    events = [
        (10, 1, d(2019, 12, 31)), (11, 1, d(2020, 3, 15)), (12, 1, d(2020, 3, 14, 23)), (13, 1, d(2023, 5, 1)),
        (14, 2, d(2019, 6, 1)), (15, 3, d(2021, 12, 31)), (16, 4, d(2020, 1, 1)), (17, 1, None), (17, 1, None),
    ]
    h = spark.createDataFrame(history, "memberid bigint, v string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    e = spark.createDataFrame(events, "rid bigint, memberid bigint, at timestamp_ntz")
    got = Counter(tuple(r) for r in asof_version_join(e, h, "memberid", "at", ["v"]).collect())

    def version(m, t):
        for hm, v, f, to in history:
            if t is not None and hm == m and f <= t and (to is None or to > t):
                return v
        return None

    assert got == Counter((rid, m, t, version(m, t)) for rid, m, t in events)


def test_not_in_rejects_everything_when_right_has_null(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    right = spark.createDataFrame([(2,)], "k bigint")
    assert sorted(r.k for r in anti_join_not_in(left, right, "k").collect()) == [1]
    with_null = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert anti_join_not_in(left, with_null, "k").count() == 0
    assert anti_join_not_in(left, right.limit(0), "k").count() == 3


def test_global_row_number_equals_window_numbering(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.rank for r in global_row_number(df, order, "rank").collect()}
    want = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_ranked_top_and_exclusion(spark):
    df = spark.createDataFrame([("a", 1, 5), ("b", 2, 9), ("c", 3, 9), (None, 4, 1)], "n string, id bigint, s bigint")
    top = ranked_top(df, [F.col("s").desc(), F.col("id")], 3, "rank")
    assert [(r.rank, r.id) for r in top.orderBy("rank").collect()] == [(1, 2), (2, 3), (3, 1)]
    kept = exclude_tuples(top, ["n", "id"], [("c", 3), (None, 4)])
    assert sorted(r.id for r in kept.collect()) == [1, 2]


def test_star_query_does_not_multiply_measures(spark):
    fact = spark.createDataFrame([(1, 10, 5), (1, 10, 7), (2, 20, None), (3, 30, 1)], "dvd bigint, g bigint, m bigint")
    dim = spark.createDataFrame([(10, "x"), (20, "x"), (30, None)], "gid bigint, name string")
    out = star_query(fact, [Relationship(dim, "g", "gid", ("name",))], ["name"], {"m_sum": "m"})
    assert {r.name: r.m_sum for r in out.collect()} == {"x": 12, None: 1}


def test_checked_broadcast_respects_bound(spark):
    df = spark.range(10)
    assert "broadcast" in str(checked_broadcast(df, 100)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(checked_broadcast(df, 5)._jdf.queryExecution().logical()).lower()


def test_quality_checks_on_edge_values(spark):
    dvd = spark.createDataFrame(
        [(1, "   ", 0, 0, 0), (2, None, -1, 0, 0), (3, "ok", 5, 0, None), (4, "", None, None, 0)],
        "dvdid bigint, dvdtitle string, dvdquantityonhand bigint, dvdquantityonrent bigint, dvdquantitylost bigint",
    )
    assert sorted(r.dvdid for r in q.check_range(dvd, "dvdquantityonhand", min_value=0, inclusive=False).collect()) == [1, 2]
    stock = ["dvdquantityonhand", "dvdquantityonrent", "dvdquantitylost"]
    assert [r.dvdid for r in q.check_stock_non_negative(dvd, stock).collect()] == [2]
    assert sorted(r.dvdid for r in q.check_not_empty(dvd, "dvdtitle").collect()) == [1, 4]
    pay = spark.createDataFrame([(1, 20), (2, 30), (3, None), (4, 25), (5, 0)], "paymentid bigint, amountpaid int")
    assert sorted(r.paymentid for r in q.check_membership_cost(pay, "amountpaid").collect()) == [2, 5]


def test_profile_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "A"), (2, None), (None, "a ")], "x bigint, s string")
    exact = {r.column_name: (r.row_count, r.non_null, r.distinct_values) for r in q.profile_table(df, "t").collect()}
    assert exact == {"x": (4, 3, 2), "s": (4, 3, 3)}
    approx = {r.column_name: r.distinct_estimate for r in q.profile_table(df, "t", exact=False).collect()}
    assert approx == {"x": 2.0, "s": 3.0}


def test_tolerant_csv_lines(spark, scratch_dir):
    path = f"{scratch_dir}/rating.csv"
    # Made-up lines for the test, including a header and malformed records.
    lines = ["id,n,d", '1,G,"ok"', '2,PG,"a, b"', "3,R,", "x,Q,z", "5,S"]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows, rejects = load_csv_tolerant(spark, path, RATING)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "G", '"ok"'), (3, "R", None)]
    assert sorted(r.raw_line for r in rejects.collect()) == sorted(["id,n,d", '2,PG,"a, b"', "x,Q,z", "5,S"])


def test_export_csv_continues_past_a_failed_table(spark, scratch_dir):
    from starmart.sources.files import export_csv

    def broken():
        raise RuntimeError("made-up failure for the test")

    tables = {
        "a": lambda: spark.createDataFrame([(1, "x,y"), (2, None)], "id bigint, s string"),
        "missing": broken,
        "b": lambda: spark.createDataFrame([(3, "")], "id bigint, s string"),
    }
    status = {r.table_name: (r.status, r.row_count) for r in export_csv(spark, tables, f"{scratch_dir}/lake").collect()}
    assert status == {"a": ("ok", 2), "missing": ("failed", None), "b": ("ok", 1)}
    back = spark.read.option("header", "true").csv(f"{scratch_dir}/lake/a")
    assert sorted(r.s or "" for r in back.collect()) == ["", "x,y"]


def test_tolerant_csv_timestamps_must_be_complete(spark, scratch_dir):
    from starmart.sources.schemas import DVDREVIEW

    path = f"{scratch_dir}/reviews.csv"
    # Made-up review lines for the test.
    lines = [
        "1,2,3,2020-01-01 10:00:00,ok",
        "1,2,,2020-01-01 10:00:00.5,",
        "1,2,3,2019,short date",
        "1,2,3,,no date",
        "1,,3,,missing dvd",
    ]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows, rejects = load_csv_tolerant(spark, path, DVDREVIEW)
    assert sorted(r.comment or "" for r in rows.collect()) == ["", "no date", "ok"]
    assert sorted(r.raw_line for r in rejects.collect()) == sorted([lines[2], lines[4]])


def test_most_valuable_members_ranks_before_exclusion(spark):
    from decimal import Decimal

    from starmart.plans.reports import most_valuable_members

    grain = spark.createDataFrame(
        [(m, Decimal(m), 2 if m != 3 else 0) for m in range(1, 13)] + [(13, None, 5)],
        "memberid bigint, discount decimal(38,2), fact_rows bigint",
    )
    # Made-up member names for the test; member 12 has two versions with different surnames.
    dims = spark.createDataFrame(
        [(f"F{m}", m, f"L{m}") for m in range(1, 14)] + [("F12", 12, "Lnew")],
        "memberfirstname string, memberid bigint, memberlastname string",
    )
    top = most_valuable_members(grain, dims, 10).orderBy("value_rank").collect()
    assert [(r.value_rank, r.memberid, r.memberlastname) for r in top[:3]] == [(1, 12, "L12"), (2, 12, "Lnew"), (3, 11, "L11")]
    assert len(top) == 10 and all(r.memberid not in (3, 13) for r in top)
    kept = most_valuable_members(grain, dims, 10, exclude=[("F12", 12, "Lnew"), ("F11", 11, "L11")]).collect()
    assert len(kept) == 8
    assert sorted(r.value_rank for r in kept) == [1, 4, 5, 6, 7, 8, 9, 10]
    assert {r.memberid: r.discount_sum for r in kept}[12] == Decimal("24.00")


def test_union_all_keeps_every_row_of_every_frame(spark):
    from starmart.operators.sets import union_all

    for n in range(1, 8):
        frames = [spark.createDataFrame([(i, j) for j in range(i + 1)], "a int, b int") for i in range(n)]
        # Column order differs between frames; rows are matched by name.
        frames = [f.select("b", "a") if i % 2 else f for i, f in enumerate(frames)]
        got = sorted(tuple(r) for r in union_all(frames).select("a", "b").collect())
        assert got == sorted((i, j) for i in range(n) for j in range(i + 1))
    with pytest.raises(ValueError):
        union_all([])


def test_nearest_rank_percentiles_equal_sorted_lists(spark):
    from starmart.operators.star import nearest_rank_percentiles

    rnd = random.Random(5)
    # Key 0 holds most rows; key 3 has a single value; values repeat often.
    values = [(0 if rnd.random() < 0.6 else rnd.randint(1, 6), rnd.randint(0, 40)) for _ in range(4000)]
    values += [(3, 17)]
    hist = Counter(values)
    df = spark.createDataFrame([(k, v, n) for (k, v), n in hist.items()], "k int, v int, n bigint")
    got = {r["k"]: (r["p50"], r["p90"], r["p100"]) for r in nearest_rank_percentiles(
        df, "k", "v", "n", {"p50": 50, "p90": 90, "p100": 100}
    ).collect()}
    want = {}
    for k in {k for k, _ in values}:
        xs = sorted(v for kk, v in values if kk == k)
        n = len(xs)
        want[k] = tuple(xs[-(-p * n // 100) - 1] for p in (50, 90, 100))
    assert got == want


def test_plan_limit_breaches_on_edge_cases(spark):
    from starmart.plans.reports import plan_limit_breaches

    d = dt.datetime
    # Made-up plans: 1 allows 2 a month, 2 allows 4, 3 has no limit.
    membership = spark.createDataFrame([(1, 2), (2, 4), (3, None)], "membershipid bigint, membershiplimitpermonth bigint")
    history = spark.createDataFrame(
        [
            (10, 1, d(2020, 1, 1), d(2020, 3, 15)),  # upgrades mid-March
            (10, 2, d(2020, 3, 15), None),
            (20, 1, d(2020, 1, 1), None),
            (30, 3, d(2020, 1, 1), None),
            (40, 99, d(2020, 1, 1), None),  # unknown plan
        ],
        "memberid bigint, membershipid bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    rows = []
    rid = 0
    for m, days in [(10, [2, 3, 4]), (10, [40, 41, 69, 71, 79]), (20, [5, 6, 7]), (30, [1, 2, 3]), (40, [1, 2, 3])]:
        for day in days:
            rid += 1
            rows.append((rid, m, d(2020, 1, 1) + dt.timedelta(days=day)))
    rows.append(rows[0])  # an exact copy counts once
    rows.append((999, 20, None))  # undated
    rental = spark.createDataFrame(rows, "rentalid bigint, memberid bigint, rentalrequestdate timestamp_ntz")
    got = sorted(tuple(r) for r in plan_limit_breaches(rental, history, membership).collect())
    # Jan: member 10 rents 3 on plan 1 (limit 2); member 20 rents 3 on plan 1.
    # Feb: member 10 rents 2 (not over). Mar: 3 rentals, on the 10th and 12th before the
    # upgrade and on the 20th after it, judged against the higher limit 4, so not over.
    # Members 30 (no limit) and 40 (unknown plan) are not judged.
    assert got == [(10, 202001, 3, 2, 1), (20, 202001, 3, 2, 1)]


def test_hot_keys_get_salts_in_proportion(spark):
    from starmart.operators.joins import hot_keys

    # 1000 rows: key 1 holds 500, key 2 holds 230, key 3 holds 100 (exactly the unit), the
    # rest are spread thin.
    rows = [(1,)] * 500 + [(2,)] * 230 + [(3,)] * 100 + [(k,) for k in range(10, 180)]
    df = spark.createDataFrame(rows, "k bigint")
    got = {r["k"]: r["_salts"] for r in hot_keys(df, ["k"], 0.1).collect()}
    assert got == {1: 5, 2: 3}
    capped = {r["k"]: r["_salts"] for r in hot_keys(df, ["k"], 0.1, max_salts=4).collect()}
    assert capped == {1: 4, 2: 3}


def test_skew_safe_join_with_fixed_partitions(spark):
    rnd = random.Random(9)
    big = [(1 if rnd.random() < 0.4 else (2 if rnd.random() < 0.3 else rnd.randint(3, 60)), i) for i in range(4000)]
    small = [(k, p) for k in range(1, 70) for p in range(k % 3 + 1)]
    b = spark.createDataFrame(big, "k bigint, r bigint")
    s = spark.createDataFrame(small, "k bigint, p bigint")
    got = Counter(tuple(r) for r in skew_safe_join(b, s, ["k"], partitions=6).select("k", "r", "p").collect())
    assert got == Counter(tuple(r) for r in b.join(s, "k").select("k", "r", "p").collect())
