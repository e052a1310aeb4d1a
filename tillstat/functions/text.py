"""Text renderings of report lines: day names, dates, numbers, separators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstat.schema import WEEKDAY_NAMES


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(weekday: str | Column = "weekday") -> Column:
    """Japanese day name for a till weekday 1-7; NULL outside that range."""
    w = _c(weekday)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(w.between(1, 7), F.get(names, w - 1))


def date_label(date: str | Column = "sale_date", weekday: str | Column = "weekday") -> Column:
    """``2003/01/06 (月)``: the date and the till's day name."""
    return F.concat(F.date_format(_c(date), "yyyy/MM/dd"), F.lit(" ("), weekday_name(weekday), F.lit(")"))


def compact_date(date: str | Column = "sale_date") -> Column:
    """``20030106``."""
    return F.date_format(_c(date), "yyyyMMdd")


def two_decimals(x: str | Column) -> Column:
    """Two decimals, ties rounded half up (100.125 gives 100.13); NULL gives NaN."""
    x = _c(x)
    return F.when(x.isNull(), F.lit("NaN")).otherwise(F.format_string("%.2f", x))


def number_text(x: str | Column) -> Column:
    """Shortest round-trip text of a number in the Java layout: 1.0, 0.0,
    0.025043969285845204, 5.908190252750369E-4; NULL gives NaN."""
    return F.coalesce(_c(x).cast("string"), F.lit("NaN"))


def holiday_text(is_holiday: str | Column = "is_holiday") -> Column:
    """'1' for a holiday, empty text otherwise."""
    return F.when(_c(is_holiday), F.lit("1")).otherwise(F.lit(""))


def join_fields(sep: str, *cols: str | Column) -> Column:
    """Join fields with a separator.  Unlike ``concat_ws``, a NULL field is
    kept as an empty field rather than skipped."""
    return F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols])
