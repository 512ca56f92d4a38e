"""Scalar column expressions used across the warehouse.

Everything here returns a ``pyspark.sql.Column`` made only of built-in Spark
functions, so expressions stay inside whole-stage code generation and need no
Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Month labels used by the month calendar and the monthly facts. Month 6 is
# spelled out as 'June'; every other month uses its three-letter abbreviation.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "June", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Text that stands for NULL inside a surrogate key, so that (NULL, 1) and
# ('', 1) hash differently.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_clock(as_of: str | _dt.datetime) -> Column:
    """The run's single 'now' as a ``timestamp_ntz`` literal.

    Every clock read of a build (current timestamp, current date) uses this one
    value, so a rerun for the same as-of time gives the same rows.
    """
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def strip_pattern(c: ColumnOrName, regex: str) -> Column:
    """Remove every match of ``regex``."""
    return F.regexp_replace(_col(c), regex, "")


def strip_literal(c: ColumnOrName, text: str) -> Column:
    """Remove every occurrence of the literal ``text``."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def initials(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First character of each name, joined; NULL when either name is NULL.

    ``substring`` counts Unicode code points, and an empty name adds nothing.
    """
    return F.concat(F.substring(_col(first), 1, 1), F.substring(_col(last), 1, 1))


def default_if_blank(c: ColumnOrName, default) -> Column:
    """``default`` when the value is NULL or exactly ''; blanks are not trimmed."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def is_blank(c: ColumnOrName) -> Column:
    """True for '' or a string of U+0020 spaces only; NULL for NULL."""
    return F.trim(_col(c)) == F.lit("")


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-'; NULL has a marker."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def month_label(ts: ColumnOrName) -> Column:
    """'Jan'..'Dec' for a date or timestamp, with month 6 as 'June'."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.element_at(labels, F.month(_col(ts)))


def month_id(ts: ColumnOrName) -> Column:
    """year * 100 + month as a bigint."""
    c = _col(ts)
    return (F.year(c) * 100 + F.month(c)).cast("bigint")


def date_key(d: ColumnOrName) -> Column:
    """year * 10000 + month * 100 + day as a bigint."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def date_parts(ts: ColumnOrName) -> list[Column]:
    """Year, month and day numbers of a date or timestamp, as ``year``, ``month``, ``day``."""
    c = _col(ts)
    return [F.year(c).alias("year"), F.month(c).alias("month"), F.dayofmonth(c).alias("day")]


def cast_temporal(c: ColumnOrName, type_name: str) -> Column:
    """Cast to 'timestamp' (a zone-free ``timestamp_ntz``) or 'date'."""
    target = {"timestamp": "timestamp_ntz", "date": "date"}[type_name]
    return _col(c).cast(target)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end`` (dates of the timestamps)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def round_half_up(c: ColumnOrName, places: int = 0) -> Column:
    """Round halves away from zero (Spark's ``round``; ``bround`` is half-even)."""
    return F.round(_col(c), places)


def decimal_ratio(num: ColumnOrName, den: ColumnOrName, places: int | None = None) -> Column:
    """Exact ``num / den`` as a decimal, NULL when ``den`` is 0 or NULL.

    Both sides become ``decimal(20,0)``, so the quotient keeps 18 decimal places
    before the optional half-up rounding to ``places``. Integers then never go
    through floating point.
    """
    n = _col(num).cast("decimal(20,0)")
    d = _col(den).cast("decimal(20,0)")
    q = n / d
    if places is not None:
        q = F.round(q, places)
    return F.when(d != 0, q)


def percent_stock(onhand: ColumnOrName, onrent: ColumnOrName) -> Column:
    """round((1 - onrent / onhand) * 100) as a bigint, exact, may be negative.

    NULL when on-hand is 0 or either count is NULL.
    """
    h = _col(onhand)
    r = _col(onrent)
    return decimal_ratio((h - r) * 100, h, 0).cast("bigint")


def tier_case(branches: Iterable[tuple[Column, Column | object]]) -> Column:
    """Ordered CASE with no ELSE: the first true condition wins, otherwise NULL."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        raise ValueError("tier_case needs at least one branch")
    return expr


def current_flag(valid_to: ColumnOrName) -> Column:
    """'Y' for an open history version (no end time), else 'N'."""
    return F.when(_col(valid_to).isNull(), F.lit("Y")).otherwise(F.lit("N"))


def null_safe_equal_all(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """AND of ``l <=> r`` pairs: NULL equals NULL, NULL differs from a value."""
    out = F.lit(True)
    for a, b in zip(left, right, strict=True):
        out = out & a.eqNullSafe(b)
    return out
