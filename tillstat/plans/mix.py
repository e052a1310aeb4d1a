"""Revenue mix: by month, category, hour, site type, maker; returns and gaps
between stored and computed totals.

Every analysis is a scan with pruned columns, a map-side partial aggregate and
a final aggregate; windows (shares within a store or category) run on the
aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import amount, calendar_date, in_categories, is_holiday, ratio, store, target_sum
from tillstat.functions.lookups import with_site_type
from tillstat.operators.windows import attach_group_total, rank_within
from tillstat.plans.sql_parts import LINES_SQL, SITE_LINES_SQL, STORE_SQL
from tillstat.sources.tables import PosTables


def monthly_target_sales_by_store(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    a = amount()
    return (
        lines.groupBy(store(), "year", "month")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(a).alias("amount"),
             target_sum(in_categories(targets), a).alias("target_amount"))
        .withColumn("share", ratio("target_amount", "amount"))
    )


def run_monthly_target_sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return monthly_target_sales_by_store(t.receipt_lines, t.targets())


MONTHLY_TARGET_SALES_BY_STORE_SQL = f"""
SELECT store AS location, year, month, count(*) AS lines, CAST(sum(amount) AS BIGINT) AS amount,
       CAST(sum(CASE WHEN is_target THEN amount ELSE 0 END) AS BIGINT) AS target_amount,
       CAST(sum(CASE WHEN is_target THEN amount ELSE 0 END) AS BIGINT) / NULLIF(CAST(sum(amount) AS BIGINT), 0) AS share
FROM {LINES_SQL} GROUP BY 1, 2, 3
"""


def category_sales_by_store_day(lines: DataFrame) -> DataFrame:
    return (
        lines.select(store(), calendar_date().alias("sale_date"), "category_name", "quantity",
                     "unit_price", "total_price")
        .where(F.col("sale_date").isNotNull())
        .groupBy("location", "sale_date", "category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
             F.sum(amount()).alias("amount"), F.sum("total_price").alias("stored_total"))
    )


def run_category_sales_by_store_day(spark: SparkSession, root: str) -> DataFrame:
    return category_sales_by_store_day(PosTables(spark, root).receipt_lines)


CATEGORY_SALES_BY_STORE_DAY_SQL = f"""
SELECT store AS location, sale_date, category_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS BIGINT) AS amount, CAST(sum(total_price) AS BIGINT) AS stored_total
FROM {LINES_SQL} WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
"""


def sales_rollup_site_store_category(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue by category within store, store, site type and in total.

    The lines are first reduced to one row per (site type, store, category);
    the four-level rollup then runs on that small result, so the rollup's
    row expansion never touches the line table.
    """
    finest = (
        with_site_type(lines.select(store(), "category_name", "unit_price", "quantity"), stores)
        .groupBy("site_type", "location", "category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount()).alias("amount"))
    )
    return (
        finest.rollup("site_type", "location", "category_name")
        .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"),
             F.grouping_id().alias("_gid"))
        .select(F.bit_count("_gid").cast("int").alias("level"), "site_type", "location",
                "category_name", "lines", "amount")
    )


def run_sales_rollup_site_store_category(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return sales_rollup_site_store_category(t.receipt_lines, t.stores)


SALES_ROLLUP_SITE_STORE_CATEGORY_SQL = f"""
SELECT CAST(grouping(site_type) + grouping(store) + grouping(category_name) AS INTEGER) AS level,
       site_type, store AS location, category_name, count(*) AS lines, CAST(sum(amount) AS BIGINT) AS amount
FROM {SITE_LINES_SQL} GROUP BY ROLLUP (site_type, store, category_name)
"""


def hourly_sales_by_store(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    a = amount()
    return lines.groupBy(store(), "hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("receipt_id").alias("receipts"),
        F.sum(a).alias("amount"),
        target_sum(in_categories(targets), a).alias("target_amount"),
    )


def run_hourly_sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return hourly_sales_by_store(t.receipt_lines, t.targets())


HOURLY_SALES_BY_STORE_SQL = f"""
SELECT store AS location, hour, count(*) AS lines, count(DISTINCT receipt_id) AS receipts,
       CAST(sum(amount) AS BIGINT) AS amount,
       CAST(sum(CASE WHEN is_target THEN amount ELSE 0 END) AS BIGINT) AS target_amount
FROM {LINES_SQL} GROUP BY 1, 2
"""


def weekday_hour_profile(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Receipts and revenue per site type, till weekday and hour.

    Only a few hundred groups exist, so the distinct-receipt count is planned
    as an aggregate on (group, receipt) first: the shuffle is keyed by receipt
    as well and stays balanced even though every group is huge.
    """
    return (
        with_site_type(
            lines.where(F.col("hour").isNotNull())
            .select(store(), "weekday", "hour", "receipt_id", "unit_price", "quantity"),
            stores,
        )
        .groupBy("site_type", "weekday", "hour")
        .agg(F.countDistinct("receipt_id").alias("receipts"), F.count(F.lit(1)).alias("lines"),
             F.sum(amount()).alias("amount"))
        .withColumn("avg_receipt", ratio("amount", "receipts"))
    )


def run_weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return weekday_hour_profile(t.receipt_lines, t.stores)


WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT site_type, weekday, hour, count(DISTINCT receipt_id) AS receipts, count(*) AS lines,
       CAST(sum(amount) AS BIGINT) AS amount,
       CAST(sum(amount) AS BIGINT) / NULLIF(count(DISTINCT receipt_id), 0) AS avg_receipt
FROM {SITE_LINES_SQL} WHERE hour IS NOT NULL GROUP BY 1, 2, 3
"""


def holiday_lift_by_category(lines: DataFrame) -> DataFrame:
    """Units per category on holiday store-days against other store-days,
    each per store-day.

    A store-day is a holiday when any of its lines is flagged.  The lines are
    reduced to (store, day, category) first; the store-day flag is a window
    over those rows, and the two day counts are scalar subqueries.
    """
    cat_days = (
        lines.select(store(), calendar_date().alias("sale_date"), "category_name", "quantity",
                     is_holiday().alias("h"))
        .where(F.col("sale_date").isNotNull())
        .groupBy("location", "sale_date", "category_name")
        .agg(F.sum("quantity").alias("units"), F.max("h").alias("h"))
        .withColumn("holiday_day", F.max("h").over(Window.partitionBy("location", "sale_date")))
    )
    day_counts = (
        cat_days.select("location", "sale_date", "holiday_day").distinct()
        .agg(F.struct(F.count_if(F.col("holiday_day")).alias("hol"),
                      F.count_if(~F.col("holiday_day")).alias("other")).alias("days"))
    )
    days = day_counts.scalar()
    return (
        cat_days.groupBy("category_name")
        .agg(F.sum(F.when(F.col("holiday_day"), F.col("units")).otherwise(0)).alias("holiday_units"),
             F.sum(F.when(~F.col("holiday_day"), F.col("units")).otherwise(0)).alias("other_units"))
        .withColumn("holiday_days", days.getField("hol"))
        .withColumn("other_days", days.getField("other"))
        .withColumn("lift", F.try_divide(ratio("holiday_units", "holiday_days"),
                                         ratio("other_units", "other_days")))
    )


def run_holiday_lift_by_category(spark: SparkSession, root: str) -> DataFrame:
    return holiday_lift_by_category(PosTables(spark, root).receipt_lines)


HOLIDAY_LIFT_BY_CATEGORY_SQL = f"""
WITH l AS (SELECT store, sale_date, category_name, quantity, coalesce(holiday_flag = '1', false) AS h
           FROM {LINES_SQL} WHERE sale_date IS NOT NULL),
sd AS (SELECT store, sale_date, bool_or(h) AS hd FROM l GROUP BY 1, 2),
n AS (SELECT count(*) FILTER (WHERE hd) AS hol, count(*) FILTER (WHERE NOT hd) AS oth FROM sd),
c AS (SELECT category_name, CAST(sum(CASE WHEN hd THEN quantity ELSE 0 END) AS BIGINT) AS hu,
             CAST(sum(CASE WHEN NOT hd THEN quantity ELSE 0 END) AS BIGINT) AS ou
      FROM l JOIN sd USING (store, sale_date) GROUP BY 1)
SELECT category_name, hu AS holiday_units, ou AS other_units, hol AS holiday_days, oth AS other_days,
       (hu / NULLIF(hol, 0)) / NULLIF(ou / NULLIF(oth, 0), 0) AS lift
FROM c, n
"""


def target_share_by_site_type(lines: DataFrame, stores: DataFrame, targets: Iterable[str]) -> DataFrame:
    a = amount()
    return (
        with_site_type(lines.select(store(), "month", "unit_price", "quantity", "category_name"), stores)
        .groupBy("site_type", "month")
        .agg(F.countDistinct("location").alias("stores"), F.sum(a).alias("amount"),
             target_sum(in_categories(targets), a).alias("target_amount"))
        .withColumn("share", ratio("target_amount", "amount"))
    )


def run_target_share_by_site_type(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return target_share_by_site_type(t.receipt_lines, t.stores, t.targets())


TARGET_SHARE_BY_SITE_TYPE_SQL = f"""
SELECT site_type, month, count(DISTINCT store) AS stores, CAST(sum(amount) AS BIGINT) AS amount,
       CAST(sum(CASE WHEN is_target THEN amount ELSE 0 END) AS BIGINT) AS target_amount,
       CAST(sum(CASE WHEN is_target THEN amount ELSE 0 END) AS BIGINT) / NULLIF(CAST(sum(amount) AS BIGINT), 0) AS share
FROM {SITE_LINES_SQL} GROUP BY 1, 2
"""


def category_mix_by_store(lines: DataFrame) -> DataFrame:
    per_cat = lines.groupBy(store(), "category_name").agg(F.sum(amount()).alias("amount"))
    return attach_group_total(per_cat, ["location"], "amount", "store_amount").withColumn(
        "share", ratio("amount", "store_amount"))


def run_category_mix_by_store(spark: SparkSession, root: str) -> DataFrame:
    return category_mix_by_store(PosTables(spark, root).receipt_lines)


CATEGORY_MIX_BY_STORE_SQL = f"""
SELECT location, category_name, amount, store_amount, amount / NULLIF(store_amount, 0) AS share FROM (
  SELECT location, category_name, amount, CAST(sum(amount) OVER (PARTITION BY location) AS BIGINT) AS store_amount
  FROM (SELECT store AS location, category_name, CAST(sum(amount) AS BIGINT) AS amount FROM {LINES_SQL} GROUP BY 1, 2))
"""


def maker_share_of_target(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    per_maker = (
        lines.where(F.col("category_name").isin(list(targets)))
        .groupBy("category_name", "maker")
        .agg(F.sum("quantity").alias("units"), F.sum(amount()).alias("amount"))
    )
    out = attach_group_total(per_maker, ["category_name"], "amount", "category_amount").withColumn(
        "share", ratio("amount", "category_amount"))
    return rank_within(out, ["category_name"], [F.col("amount").desc()], dense=True)


def run_maker_share_of_target(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return maker_share_of_target(t.receipt_lines, t.targets())


MAKER_SHARE_OF_TARGET_SQL = f"""
SELECT category_name, maker, units, amount, category_amount, amount / NULLIF(category_amount, 0) AS share,
       CAST(dense_rank() OVER (PARTITION BY category_name ORDER BY amount DESC) AS INTEGER) AS rank FROM (
  SELECT category_name, maker, units, amount,
         CAST(sum(amount) OVER (PARTITION BY category_name) AS BIGINT) AS category_amount FROM (
    SELECT category_name, maker, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS BIGINT) AS amount
    FROM {LINES_SQL} WHERE is_target GROUP BY 1, 2))
"""


def returns_by_store(lines: DataFrame) -> DataFrame:
    """Returned lines, units and money per store and month, with the barcode
    returned most (ties to the least code).  Reduced to (store, month, code)
    first, then to (store, month)."""
    per_code = (
        lines.where(F.col("quantity") < 0)
        .groupBy(store(), "year", "month", "jan_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("total_price").alias("tp"))
    )
    return per_code.groupBy("location", "year", "month").agg(
        F.sum("n").alias("return_lines"),
        (-F.sum("q")).alias("returned_units"),
        (-F.sum("tp")).alias("returned_amount"),
        F.min_by("jan_code", F.struct("q", "jan_code")).alias("top_jan_code"),
    )


def run_returns_by_store(spark: SparkSession, root: str) -> DataFrame:
    return returns_by_store(PosTables(spark, root).receipt_lines)


RETURNS_BY_STORE_SQL = f"""
WITH c AS (SELECT store AS location, year, month, jan_code, count(*) AS n, CAST(sum(quantity) AS BIGINT) AS q,
                  CAST(sum(total_price) AS BIGINT) AS tp
           FROM {LINES_SQL} WHERE quantity < 0 GROUP BY 1, 2, 3, 4)
SELECT location, year, month, CAST(sum(n) AS BIGINT) AS return_lines, CAST(-sum(q) AS BIGINT) AS returned_units,
       CAST(-sum(tp) AS BIGINT) AS returned_amount, arg_min(jan_code, (q, jan_code)) AS top_jan_code
FROM c GROUP BY 1, 2, 3
"""


def total_price_mismatch(lines: DataFrame) -> DataFrame:
    a = amount()
    return (
        lines.groupBy(store().alias("store"), "year", "month")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count_if(F.col("total_price") != a).alias("mismatched"),
             F.sum(a - F.col("total_price")).alias("gap"),
             F.count_if(F.col("quantity") < 0).alias("returns"))
    )


def run_total_price_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return total_price_mismatch(PosTables(spark, root).receipt_lines)


TOTAL_PRICE_MISMATCH_SQL = f"""
SELECT {STORE_SQL} AS store, year, month, count(*) AS lines,
       count(*) FILTER (WHERE total_price <> unit_price * quantity) AS mismatched,
       CAST(sum(unit_price * quantity - total_price) AS BIGINT) AS gap,
       count(*) FILTER (WHERE quantity < 0) AS returns
FROM receipt_lines GROUP BY 1, 2, 3
"""
