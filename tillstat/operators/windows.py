"""Window operators applied to already aggregated rows.

Windows here always run after a grouping has reduced the data to one row per
store and day (or coarser), so a window partition holds days, never lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import ratio


def attach_group_share(df: DataFrame, keys: Sequence[str], part: str, total: str, name: str) -> DataFrame:
    """Repeat, on every row, the ratio of the group's summed ``part`` to its
    summed ``total``: a whole-partition window, not a running one."""
    w = Window.partitionBy(*keys)
    return df.withColumn(name, ratio(F.sum(part).over(w), F.sum(total).over(w)))


def attach_group_total(df: DataFrame, keys: Sequence[str], x: str, name: str) -> DataFrame:
    return df.withColumn(name, F.sum(x).over(Window.partitionBy(*keys)))


def day_number(date: str | Column) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    d = F.col(date) if isinstance(date, str) else date
    return F.unix_date(d)


def running_total(df: DataFrame, keys: Sequence[str | Column], order: str, x: str, name: str) -> DataFrame:
    """Sum of ``x`` over rows of the group up to and including this ``order`` value."""
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(x).over(w))


def trailing_days(keys: Sequence[str], date: str, days: int) -> Window:
    """Frame of the ``days`` calendar days ending at this row's date."""
    return Window.partitionBy(*keys).orderBy(day_number(date)).rangeBetween(-(days - 1), 0)


def days_before(keys: Sequence[str], date: str, days: int) -> Window:
    """Frame holding only the row exactly ``days`` calendar days earlier."""
    return Window.partitionBy(*keys).orderBy(day_number(date)).rangeBetween(-days, -days)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank",
                dense: bool = False, max_rank: int | None = None) -> DataFrame:
    """Rank rows within a group; with ``max_rank`` keep rows ranked at most that.

    A rank filter right after the window lets Spark plan a per-partition
    group limit before the shuffle, so only candidates travel.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    out = df.withColumn(name, fn.over(w).cast("int"))
    if max_rank is not None:
        out = out.where(F.col(name) <= max_rank)
    return out
