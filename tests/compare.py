"""Row comparison helpers: exact multiset equality after normalising numbers."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, Decimal, float)):
        d = Decimal(str(v)) if isinstance(v, float) else Decimal(v)
        if d == d.to_integral_value():
            return int(d)
        return round(float(d), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def assert_same_rows(spark_rows, duck_rows):
    only_spark, only_duck = diff(spark_rows, duck_rows)
    assert not only_spark and not only_duck, (
        f"{len(spark_rows)} spark rows vs {len(duck_rows)} reference rows; "
        f"only in spark: {only_spark}; only in reference: {only_duck}"
    )
