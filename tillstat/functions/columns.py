"""Column expressions over receipt lines.

Every function returns a ``Column`` built from Spark SQL expressions, so it
runs inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstat.schema import BOM


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: str | Column = "location") -> Column:
    """Remove one leading U+FEFF, which some tills put before a store name."""
    c = _c(c)
    return F.when(c.startswith(BOM), c.substr(F.lit(2), F.length(c))).otherwise(c)


def store(c: str | Column = "location") -> Column:
    """The store name of a line: its location without a leading byte-order mark."""
    return strip_bom(c).alias("location")


def with_bom_variants(names: Iterable[str]) -> list[str]:
    """Store names plus their byte-order-mark spellings, for a pushable IN filter."""
    names = list(names)
    return names + [BOM + n for n in names]


def calendar_date(year: str | Column = "year", month: str | Column = "month",
                  day: str | Column = "day") -> Column:
    """The date of year, month and day; NULL when they form no calendar date.

    ``make_date`` raises on an impossible date under ANSI mode, so it is only
    evaluated inside the branch that has checked the day against the month.
    """
    y, m, d = _c(year), _c(month), _c(day)
    month_ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    last = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, F.when(d <= last, F.make_date(y, m, d)))


def sale_seconds() -> Column:
    """Seconds from 1970 to the line's date and time, read as UTC; NULL when they form no valid time."""
    valid = F.col("hour").between(0, 23) & F.col("minute").between(0, 59) & F.col("second").between(0, 59)
    time = F.col("hour") * 3600 + F.col("minute") * 60 + F.col("second")
    return F.when(valid, F.unix_date(calendar_date()).cast("long") * 86_400 + time)


def iso_weekday(date: str | Column) -> Column:
    """ISO day of week, 1 = Monday ... 7 = Sunday."""
    return (F.weekday(_c(date)) + 1).cast("int")


def is_holiday(c: str | Column = "holiday_flag") -> Column:
    """True exactly when the till's holiday flag is '1'; NULL counts as false."""
    return _c(c).eqNullSafe(F.lit("1"))


def amount(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Line revenue: unit price times quantity (64-bit, raises on overflow)."""
    return _c(price) * _c(quantity)


def in_categories(categories: Iterable[str], c: str | Column = "category_name") -> Column:
    """Exact membership in a category list: no trimming, case or width folding.

    A NULL category is not a member.
    """
    return F.coalesce(_c(c).isin(list(categories)), F.lit(False))


def target_sum(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds, 0 if none."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Floating-point ratio of two sums; NULL when the denominator is 0."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
