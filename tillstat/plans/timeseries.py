"""Day-by-day views of target revenue per store: running totals, trailing
averages, week-over-week change, daily ranks, missing days and demand spikes.

All of them first reduce lines to one row per store and day (or per store,
barcode and day); the windows then partition by store (or store and
barcode), so a window partition holds at most the days of the period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import amount, calendar_date, in_categories, ratio, store, target_sum
from tillstat.operators.windows import day_number, days_before, rank_within, running_total, trailing_days
from tillstat.plans.sql_parts import LINES_SQL
from tillstat.sources.tables import PosTables


def daily_target_sales(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """(location, sale_date, target_amount) for every store-day with a line;
    target_amount is 0 on days without target lines."""
    return (
        lines.select(store(), calendar_date().alias("sale_date"), "unit_price", "quantity", "category_name")
        .where(F.col("sale_date").isNotNull())
        .groupBy("location", "sale_date")
        .agg(target_sum(in_categories(targets), amount()).alias("target_amount"))
    )


DAILY_TARGET_SQL = f"""(SELECT store AS location, sale_date,
  CAST(sum(CASE WHEN is_target THEN amount ELSE 0 END) AS BIGINT) AS target_amount
  FROM {LINES_SQL} WHERE sale_date IS NOT NULL GROUP BY 1, 2)"""


def cumulative_target_sales(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Year-to-date target revenue per store, day by day."""
    daily = daily_target_sales(lines, targets).withColumn("_year", F.year("sale_date"))
    return running_total(daily, ["location", "_year"], "sale_date", "target_amount", "running_amount").drop("_year")


def run_cumulative_target_sales(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return cumulative_target_sales(t.receipt_lines, t.targets())


CUMULATIVE_TARGET_SALES_SQL = f"""
SELECT location, sale_date, target_amount,
       CAST(sum(target_amount) OVER (PARTITION BY location, year(sale_date) ORDER BY sale_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM {DAILY_TARGET_SQL}
"""


def moving_avg_target_sales(lines: DataFrame, targets: Iterable[str], days: int = 7) -> DataFrame:
    """Trailing ``days``-day average of daily target revenue; missing days count as 0."""
    daily = daily_target_sales(lines, targets)
    w = trailing_days(["location"], "sale_date", days)
    return daily.select(
        "location", "sale_date", "target_amount",
        (F.sum("target_amount").over(w) / F.lit(float(days))).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_sales"),
    )


def run_moving_avg_target_sales(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return moving_avg_target_sales(t.receipt_lines, t.targets())


MOVING_AVG_TARGET_SALES_SQL = f"""
SELECT location, sale_date, target_amount,
       CAST(sum(target_amount) OVER w AS BIGINT) / 7.0 AS avg_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_with_sales
FROM {DAILY_TARGET_SQL}
WINDOW w AS (PARTITION BY location ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def week_over_week_target_sales(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Daily target revenue against the same store seven days earlier.

    The earlier day is read through a one-row range frame, not a self-join.
    """
    daily = daily_target_sales(lines, targets)
    prior = F.max("target_amount").over(days_before(["location"], "sale_date", 7))
    return daily.withColumn("prior_amount", prior).withColumn(
        "change", ratio(F.col("target_amount") - F.col("prior_amount"), "prior_amount"))


def run_week_over_week_target_sales(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return week_over_week_target_sales(t.receipt_lines, t.targets())


WEEK_OVER_WEEK_TARGET_SALES_SQL = f"""
SELECT d.location, d.sale_date, d.target_amount, p.target_amount AS prior_amount,
       (d.target_amount - p.target_amount) / NULLIF(p.target_amount, 0) AS change
FROM {DAILY_TARGET_SQL} d LEFT JOIN {DAILY_TARGET_SQL} p
  ON p.location = d.location AND p.sale_date = d.sale_date - INTERVAL 7 DAYS
"""


def store_rank_by_day(lines: DataFrame, targets: Iterable[str], top: int = 5) -> DataFrame:
    """The ``top`` stores by target revenue each day (ties share a rank)."""
    daily = (
        lines.where(F.col("category_name").isin(list(targets)))
        .select(store(), calendar_date().alias("sale_date"), "unit_price", "quantity")
        .where(F.col("sale_date").isNotNull())
        .groupBy("sale_date", "location")
        .agg(F.sum(amount()).alias("target_amount"))
    )
    return rank_within(daily, ["sale_date"], [F.col("target_amount").desc()], max_rank=top)


def run_store_rank_by_day(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return store_rank_by_day(t.receipt_lines, t.targets())


STORE_RANK_BY_DAY_SQL = f"""
SELECT * FROM (
  SELECT sale_date, location, target_amount,
         CAST(rank() OVER (PARTITION BY sale_date ORDER BY target_amount DESC) AS INTEGER) AS rank
  FROM (SELECT sale_date, store AS location, CAST(sum(amount) AS BIGINT) AS target_amount
        FROM {LINES_SQL} WHERE is_target AND sale_date IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


def store_day_gaps(lines: DataFrame, stores: DataFrame, first: dt.date = dt.date(2003, 1, 1),
                   last: dt.date = dt.date(2003, 12, 31)) -> DataFrame:
    """Days in [first, last] on which a listed store (open by then) had no line.

    The calendar of each store is generated from the store table (one row
    per store and day), the days with lines are removed by an anti-join, and
    runs of consecutive missing days are measured with the classic
    date-minus-row-number grouping.
    """
    calendar = stores.select(
        "location", "opened_on",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("missing_date"),
    ).where(F.col("opened_on").isNull() | (F.col("opened_on") <= F.col("missing_date")))
    present = (
        lines.select(store(), calendar_date().alias("missing_date"))
        .where(F.col("missing_date").between(F.lit(first), F.lit(last)))
        .distinct()
    )
    missing = calendar.join(present, ["location", "missing_date"], "left_anti")
    run_id = day_number("missing_date") - F.row_number().over(Window.partitionBy("location").orderBy("missing_date"))
    return (
        missing.withColumn("_run", run_id)
        .withColumn("gap_days", F.count(F.lit(1)).over(Window.partitionBy("location", "_run")).cast("int"))
        .select("location", "missing_date", "gap_days")
    )


def run_store_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return store_day_gaps(t.receipt_lines, t.stores)


STORE_DAY_GAPS_SQL = f"""
WITH cal AS (SELECT s.location, CAST(d AS DATE) AS missing_date
             FROM stores s, generate_series(DATE '2003-01-01', DATE '2003-12-31', INTERVAL 1 DAY) g(d)
             WHERE s.opened_on IS NULL OR s.opened_on <= CAST(d AS DATE)),
m AS (SELECT * FROM cal WHERE NOT EXISTS (
        SELECT 1 FROM {LINES_SQL} l WHERE l.store = cal.location AND l.sale_date = cal.missing_date)),
r AS (SELECT *, missing_date - CAST(row_number() OVER (PARTITION BY location ORDER BY missing_date) AS INTEGER) AS grp
      FROM m)
SELECT location, missing_date, CAST(count(*) OVER (PARTITION BY location, grp) AS INTEGER) AS gap_days FROM r
"""


def item_demand_spikes(lines: DataFrame, min_days: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Store-days on which a barcode sold more than ``sigmas`` population
    standard deviations above its mean daily units at that store, among
    (store, barcode) pairs with at least ``min_days`` selling days."""
    daily = (
        lines.select(store(), "jan_code", calendar_date().alias("sale_date"), "quantity")
        .where(F.col("sale_date").isNotNull())
        .groupBy("location", "jan_code", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )
    w = Window.partitionBy("location", "jan_code")
    stats = daily.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_days"),
        F.avg("units").over(w).alias("mean"),
        F.stddev_pop("units").over(w).alias("stddev"),
    )
    return (
        stats.where((F.col("_days") >= min_days) & (F.col("stddev") > 0)
                    & (F.col("units") > F.col("mean") + sigmas * F.col("stddev")))
        .select("location", "jan_code", "sale_date", "units", "mean", "stddev",
                ((F.col("units") - F.col("mean")) / F.col("stddev")).alias("z"))
    )


def run_item_demand_spikes(spark: SparkSession, root: str) -> DataFrame:
    return item_demand_spikes(PosTables(spark, root).receipt_lines)


ITEM_DEMAND_SPIKES_SQL = f"""
WITH d AS (SELECT store AS location, jan_code, sale_date, CAST(sum(quantity) AS BIGINT) AS units
           FROM {LINES_SQL} WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, count(*) OVER w AS n, avg(units) OVER w AS mean, stddev_pop(units) OVER w AS stddev
      FROM d WINDOW w AS (PARTITION BY location, jan_code))
SELECT location, jan_code, sale_date, units, mean, stddev, (units - mean) / stddev AS z
FROM s WHERE n >= 10 AND stddev > 0 AND units > mean + 3 * stddev
"""
