"""Column functions on small rows, including the worked examples of the warehouse rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.plans.facts import discount_offer, member_value


def test_surrogate_key_of_one_and_two(spark):
    row = spark.range(1).select(C.surrogate_key(F.lit(1), F.lit(2)).alias("k")).first()
    assert row.k == "98c6f2c2287f4c73cea3d40ae7ec3ff2"


def test_surrogate_key_null_differs_from_empty(spark):
    df = spark.createDataFrame([(None, 1), ("", 1)], "a string, b int")
    keys = [r.k for r in df.select(C.surrogate_key("a", "b").alias("k")).collect()]
    assert keys[0] != keys[1]


# (price, days, unrounded value, membervalue, discount)
MEMBER_VALUE_CASES = [
    (25, 120, "99.999960", 100, "0.00"),
    (25, 121, "100.833293", 101, None),
    (25, 240, "199.999920", 200, None),
    (25, 241, "200.833253", 201, "2.50"),
    (25, 359, "299.166547", 299, None),
    (25, 360, "299.999880", 300, None),
    (25, 361, "300.833213", 301, "6.25"),
    (20, 450, "300.000150", 300, "5.00"),
]


@pytest.mark.parametrize("price,days,value,rounded,discount", MEMBER_VALUE_CASES)
def test_member_value_and_discount_tiers(spark, price, days, value, rounded, discount):
    df = spark.createDataFrame([(price, days)], "price int, days int").select(
        F.col("price").cast("decimal(38,0)").alias("price"),
        F.date_sub(F.to_date(F.lit("2023-08-01")), F.col("days")).cast("timestamp_ntz").alias("since"),
    )
    v = member_value(F.col("price"), F.col("since"), "2023-08-01 00:00:00")
    out = df.select(
        v.alias("v"),
        F.round(v, 0).cast("decimal(38,0)").alias("r"),
        F.round(discount_offer(v, F.col("price")), 2).cast("decimal(38,2)").alias("d"),
    ).first()
    assert out.v == Decimal(value)
    assert out.r == rounded
    assert out.d == (None if discount is None else Decimal(discount))


@pytest.mark.parametrize(
    "onhand,onrent,pct",
    [(10, 2, 80), (8, 3, 63), (2, 5, -150), (0, 1, None), (None, 1, None), (3, None, None), (-1, 0, 100), (8, 1, 88)],
)
def test_percent_stock(spark, onhand, onrent, pct):
    df = spark.createDataFrame([(onhand, onrent)], "h bigint, r bigint")
    assert df.select(C.percent_stock("h", "r").alias("p")).first().p == pct


def test_month_labels_spell_out_june(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)], "m int").select(
        C.month_label(F.make_date(F.lit(2023), F.col("m"), F.lit(1))).alias("l")
    )
    assert [r.l for r in df.collect()] == C.MONTH_LABELS
    assert C.MONTH_LABELS[5] == "June"


def test_initials_and_defaults(spark):
    df = spark.createDataFrame(
        [("Ann", "Lee", None), ("", "Ortiz", ""), (None, "X", "  "), ("Élodie", "Ünal", "1 Main")],
        "f string, l string, a string",
    )
    out = df.select(C.initials("f", "l").alias("i"), C.default_if_blank("a", "1 Null Road").alias("a")).collect()
    assert [r.i for r in out] == ["AL", "O", None, "ÉÜ"]
    assert [r.a for r in out] == ["1 Null Road", "1 Null Road", "  ", "1 Main"]


def test_blank_is_spaces_only(spark):
    df = spark.createDataFrame([("",), ("   ",), ("\t",), (" ",), (None,), (" x ",), ("\n",), ("  \n",)], "s string")
    want = [True, True, False, False, None, False, False, False]
    assert [r.b for r in df.select(C.is_blank("s").alias("b")).collect()] == want


def test_decimal_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(13, 3), (-5, 2), (5, 2), (1, 0), (None, 2)], "n bigint, d bigint")
    out = [r.q for r in df.select(C.decimal_ratio("n", "d", 2).alias("q")).collect()]
    assert out == [Decimal("4.33"), Decimal("-2.50"), Decimal("2.50"), None, None]
    halves = spark.createDataFrame([(1, 8), (-1, 8)], "n bigint, d bigint")
    assert [r.q for r in halves.select(C.decimal_ratio("n", "d", 2).alias("q")).collect()] == [
        Decimal("0.13"), Decimal("-0.13"),
    ]


def test_tier_case_without_match_is_null(spark):
    df = spark.createDataFrame([(5,), (150,), (400,)], "v int")
    t = C.tier_case([(F.col("v") >= 300, "high"), (F.col("v") < 100, "low")])
    assert [r.t for r in df.select(t.alias("t")).collect()] == ["low", None, "high"]


def test_size_for_input_sets_partitions(spark):
    from starmart.session import size_for_input

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        n = size_for_input(spark, 10 * 1024**4)
        assert n == 10 * 1024**4 // (128 * 1024**2)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
