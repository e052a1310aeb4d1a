"""Sales of the rice-ball and nutrition-product categories per store and day.

These are the chain's standing sales analyses, each a single scan
with filters pushed into Parquet, one partial-plus-final aggregate, and - for
the weekday share - one window over the already aggregated store-days.
Categories and stores are parameters; the defaults come from the
``category_sets`` table (lists ``target`` and ``rice_ball``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.functions.columns import (
    amount,
    calendar_date,
    in_categories,
    is_holiday,
    iso_weekday,
    ratio,
    store,
    target_sum,
)
from tillstat.operators.aggregates import global_sum, weighted_average
from tillstat.operators.filters import filter_categories, filter_store_and_categories
from tillstat.operators.windows import attach_group_share
from tillstat.plans.sql_parts import DATE_SQL, STORE_SQL, TARGET_SQL
from tillstat.schema import DAILY_REPORT_STORES
from tillstat.sources.tables import PosTables

# ---------------------------------------------------------------- units


def category_units(lines: DataFrame, categories: Iterable[str], label: str) -> DataFrame:
    """Total units of a category list under a constant label; no row if none match."""
    return global_sum(filter_categories(lines, categories), label, "quantity")


def category_units_by_item(lines: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Units per exact item name within a category list."""
    return (
        filter_categories(lines, categories)
        .groupBy("item_name")
        .agg(F.sum("quantity").alias("units"))
    )


def run_category_units(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    cats, label = t.rice_ball()
    return category_units(t.receipt_lines, cats, label)


def run_category_units_by_item(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    cats, _ = t.rice_ball()
    return category_units_by_item(t.receipt_lines, cats)


CATEGORY_UNITS_SQL = """
SELECT (SELECT max(label) FROM category_sets WHERE set_name = 'rice_ball') AS label,
       CAST(sum(quantity) AS BIGINT) AS units
FROM receipt_lines
WHERE category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'rice_ball')
HAVING count(*) > 0
"""

CATEGORY_UNITS_BY_ITEM_SQL = """
SELECT item_name, CAST(sum(quantity) AS BIGINT) AS units
FROM receipt_lines
WHERE category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'rice_ball')
GROUP BY item_name
"""

# ---------------------------------------------------------------- prices


def average_price_by_store(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Quantity-weighted mean unit price of target lines per store."""
    return weighted_average(
        filter_categories(lines, targets), [store()], "unit_price", "quantity", "avg_price"
    )


def run_average_price_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return average_price_by_store(t.receipt_lines, t.targets())


AVERAGE_PRICE_BY_STORE_SQL = f"""
SELECT {STORE_SQL} AS location,
       CAST(sum(unit_price * quantity) AS BIGINT) / NULLIF(CAST(sum(quantity) AS BIGINT), 0) AS avg_price
FROM receipt_lines WHERE {TARGET_SQL}
GROUP BY 1
"""

# ---------------------------------------------------------------- daily sales


def daily_sales_by_store(lines: DataFrame, targets: Iterable[str], locations: Iterable[str]) -> DataFrame:
    """Target revenue per chosen store and day, keyed with the till's weekday and
    holiday flag.  One scan serves every store (an IN filter), not one per store."""
    return (
        filter_store_and_categories(lines, targets, locations)
        .withColumn("sale_date", calendar_date())
        .where(F.col("sale_date").isNotNull())
        .groupBy("location", "sale_date", "weekday", is_holiday().alias("is_holiday"))
        .agg(F.sum(amount()).alias("sales"))
    )


def run_daily_sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return daily_sales_by_store(t.receipt_lines, t.targets(), DAILY_REPORT_STORES)


DAILY_SALES_BY_STORE_SQL = f"""
SELECT location, sale_date, weekday, is_holiday, CAST(sum(a) AS BIGINT) AS sales FROM (
  SELECT {STORE_SQL} AS location, {DATE_SQL} AS sale_date, weekday,
         coalesce(holiday_flag = '1', false) AS is_holiday, unit_price * quantity AS a
  FROM receipt_lines WHERE {TARGET_SQL})
WHERE sale_date IS NOT NULL
  AND location IN ('オフィス街1', 'オフィス街4', '駅前3', 'ロードサイド1')
GROUP BY ALL
"""

# ---------------------------------------------------------------- store totals


def total_sales_by_store(lines: DataFrame) -> DataFrame:
    """Stored line totals per store over all categories."""
    return lines.groupBy(store()).agg(F.sum("total_price").alias("total_sales"))


def target_share_by_store(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Stored totals, their target part and its share, per store (not clamped)."""
    return (
        lines.groupBy(store())
        .agg(
            F.sum("total_price").alias("total_sales"),
            target_sum(in_categories(targets), F.col("total_price")).alias("target_sales"),
        )
        .withColumn("share", ratio("target_sales", "total_sales"))
    )


def run_total_sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    return total_sales_by_store(PosTables(spark, root).receipt_lines)


def run_target_share_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return target_share_by_store(t.receipt_lines, t.targets())


TOTAL_SALES_BY_STORE_SQL = f"""
SELECT {STORE_SQL} AS location, CAST(sum(total_price) AS BIGINT) AS total_sales
FROM receipt_lines GROUP BY 1
"""

TARGET_SHARE_BY_STORE_SQL = f"""
SELECT location, total_sales, target_sales, target_sales / NULLIF(total_sales, 0) AS share FROM (
  SELECT {STORE_SQL} AS location, CAST(sum(total_price) AS BIGINT) AS total_sales,
         CAST(sum(CASE WHEN {TARGET_SQL} THEN total_price ELSE 0 END) AS BIGINT) AS target_sales
  FROM receipt_lines GROUP BY 1)
"""

# ---------------------------------------------------------------- shares


def _store_day_sums(lines: DataFrame, targets: Iterable[str], weighted: bool,
                    location: Column | None = None) -> DataFrame:
    """Per store, day and till weekday: target and total revenue, and with
    ``weighted`` also the price-weighted (price squared times quantity) sums."""
    is_target = in_categories(targets)
    a = amount()
    aggs = [target_sum(is_target, a).alias("target_amount"), F.sum(a).alias("amount")]
    if weighted:
        pw = a * F.col("unit_price")
        aggs += [target_sum(is_target, pw).alias("target_pw"), F.sum(pw).alias("pw")]
    return (
        lines.select(store() if location is None else location, "year", "month", "day", "weekday", "unit_price", "quantity", "category_name")
        .withColumn("sale_date", calendar_date())
        .where(F.col("sale_date").isNotNull())
        .groupBy("location", "sale_date", "weekday")
        .agg(*aggs)
    )


def daily_and_weekday_share(lines: DataFrame, targets: Iterable[str], location: Column | None = None) -> DataFrame:
    """Target share of revenue per store and day, beside the store's share over
    all days with the same till weekday (sums divided, not a mean of ratios).
    ``location`` replaces the store name without its byte-order mark.

    Plan: one scan, a partial/final aggregate to store-days, then one window
    partitioned by (store, weekday) over those few rows.
    """
    days = _store_day_sums(lines, targets, False, location)
    return attach_group_share(days, ["location", "weekday"], "target_amount", "amount", "weekday_share").select(
        "location", "sale_date", "weekday",
        ratio("target_amount", "amount").alias("daily_share"), "weekday_share",
    )


def price_weighted_daily_share(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """The daily figure weighted by unit price squared times quantity, beside
    the revenue-based weekday share."""
    days = _store_day_sums(lines, targets, weighted=True)
    return attach_group_share(days, ["location", "weekday"], "target_amount", "amount", "weekday_share").select(
        "location", "sale_date", "weekday",
        ratio("target_pw", "pw").alias("price_weighted_share"), "weekday_share",
    )


def weekday_share(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Target revenue, all revenue and their ratio per store and till weekday,
    over every line (impossible dates included)."""
    a = amount()
    return (
        lines.groupBy(store(), "weekday")
        .agg(target_sum(in_categories(targets), a).alias("target_amount"), F.sum(a).alias("amount"))
        .withColumn("share", ratio("target_amount", "amount"))
    )


def run_daily_and_weekday_share(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return daily_and_weekday_share(t.receipt_lines, t.targets())


def run_price_weighted_daily_share(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return price_weighted_daily_share(t.receipt_lines, t.targets())


def run_weekday_share(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return weekday_share(t.receipt_lines, t.targets())


_STORE_DAY_SUMS_SQL = f"""
  SELECT location, sale_date, weekday,
         CAST(sum(CASE WHEN is_target THEN a ELSE 0 END) AS BIGINT) AS ta, CAST(sum(a) AS BIGINT) AS aa,
         CAST(sum(CASE WHEN is_target THEN a * unit_price ELSE 0 END) AS BIGINT) AS tpw,
         CAST(sum(a * unit_price) AS BIGINT) AS apw
  FROM (SELECT {STORE_SQL} AS location, {DATE_SQL} AS sale_date, weekday, unit_price,
               unit_price * quantity AS a, coalesce({TARGET_SQL}, false) AS is_target FROM receipt_lines)
  WHERE sale_date IS NOT NULL GROUP BY ALL
"""

DAILY_AND_WEEKDAY_SHARE_SQL = f"""
WITH d AS ({_STORE_DAY_SUMS_SQL})
SELECT location, sale_date, weekday, ta / NULLIF(aa, 0) AS daily_share,
       CAST(sum(ta) OVER w AS BIGINT) / NULLIF(CAST(sum(aa) OVER w AS BIGINT), 0) AS weekday_share
FROM d WINDOW w AS (PARTITION BY location, weekday)
"""

PRICE_WEIGHTED_DAILY_SHARE_SQL = f"""
WITH d AS ({_STORE_DAY_SUMS_SQL})
SELECT location, sale_date, weekday, tpw / NULLIF(apw, 0) AS price_weighted_share,
       CAST(sum(ta) OVER w AS BIGINT) / NULLIF(CAST(sum(aa) OVER w AS BIGINT), 0) AS weekday_share
FROM d WINDOW w AS (PARTITION BY location, weekday)
"""

WEEKDAY_SHARE_SQL = f"""
SELECT location, weekday, target_amount, amount, target_amount / NULLIF(amount, 0) AS share FROM (
  SELECT {STORE_SQL} AS location, weekday,
         CAST(sum(CASE WHEN {TARGET_SQL} THEN unit_price * quantity ELSE 0 END) AS BIGINT) AS target_amount,
         CAST(sum(unit_price * quantity) AS BIGINT) AS amount
  FROM receipt_lines GROUP BY ALL)
"""

# ---------------------------------------------------------------- weekday check


def weekday_column_check(lines: DataFrame) -> DataFrame:
    """Lines whose till weekday disagrees with their date's ISO weekday, or
    whose date is impossible, counted per store and written date."""
    return (
        lines.select(store(), "year", "month", "day", "weekday")
        .withColumn("true_weekday", iso_weekday(calendar_date()))
        .where(F.col("true_weekday").isNull() | (F.col("true_weekday") != F.col("weekday")))
        .groupBy("location", "year", "month", "day", "weekday", "true_weekday")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def run_weekday_column_check(spark: SparkSession, root: str) -> DataFrame:
    return weekday_column_check(PosTables(spark, root).receipt_lines)


WEEKDAY_COLUMN_CHECK_SQL = f"""
SELECT location, year, month, day, weekday, true_weekday, count(*) AS lines FROM (
  SELECT {STORE_SQL} AS location, year, month, day, weekday,
         CAST(isodow({DATE_SQL}) AS INTEGER) AS true_weekday FROM receipt_lines)
WHERE true_weekday IS NULL OR true_weekday <> weekday
GROUP BY ALL
"""

