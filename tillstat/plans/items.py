"""Barcode-level analyses: price history, first and last sale, drift from the
product master, name conflicts and best sellers per category.

Lines are reduced by barcode (and price or name variant) before any join
with ``products``; the product table is broadcast only behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import amount, calendar_date, store
from tillstat.operators.windows import rank_within
from tillstat.plans.sql_parts import LINES_SQL
from tillstat.sources.tables import PosTables


def item_price_history(lines: DataFrame, products: DataFrame) -> DataFrame:
    per_price = (
        lines.select("jan_code", "unit_price", store(), calendar_date().alias("sale_date"))
        .where(F.col("sale_date").isNotNull())
        .groupBy("jan_code", "unit_price")
        .agg(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
             F.count(F.lit(1)).alias("lines"), F.countDistinct("location").alias("stores"))
    )
    master = products.select("jan_code", "list_price")
    return per_price.join(master, "jan_code", "left").withColumn(
        "at_list", F.col("unit_price") == F.col("list_price"))


def run_item_price_history(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return item_price_history(t.receipt_lines, t.products)


ITEM_PRICE_HISTORY_SQL = f"""
SELECT h.*, p.list_price, h.unit_price = p.list_price AS at_list FROM (
  SELECT jan_code, unit_price, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS lines,
         count(DISTINCT store) AS stores
  FROM {LINES_SQL} WHERE sale_date IS NOT NULL GROUP BY 1, 2) h
LEFT JOIN products p USING (jan_code)
"""


def item_first_last_seen(lines: DataFrame, products: DataFrame) -> DataFrame:
    per_code = lines.groupBy("jan_code").agg(
        F.min(calendar_date()).alias("first_date"), F.max(calendar_date()).alias("last_date"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.countDistinct(store()).alias("stores"))
    known = products.select("jan_code", F.lit(True).alias("in_master")).distinct()
    return per_code.join(known, "jan_code", "left").withColumn(
        "in_master", F.coalesce(F.col("in_master"), F.lit(False)))


def run_item_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return item_first_last_seen(t.receipt_lines, t.products)


ITEM_FIRST_LAST_SEEN_SQL = f"""
SELECT jan_code, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT store) AS stores,
       jan_code IN (SELECT jan_code FROM products) AS in_master
FROM {LINES_SQL} GROUP BY jan_code
"""


def product_master_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold barcode, lines whose name, category or maker differ from the
    master (exact text, NULL equal only to NULL).  Lines are first counted
    per (barcode, name, category, maker) variant, so the join sees variants,
    not lines."""
    variants = lines.groupBy("jan_code", "item_name", "category_name", "maker").agg(
        F.count(F.lit(1)).alias("n"))
    master = products.select(
        "jan_code", F.col("item_name").alias("m_name"), F.col("category_name").alias("m_cat"),
        F.col("maker").alias("m_maker"), F.lit(True).alias("known"))
    j = variants.join(master, "jan_code", "left")

    def diff(a: str, b: str):
        return F.when(F.col("in_master"), F.sum(F.when(~F.col(a).eqNullSafe(F.col(b)), F.col("n")).otherwise(0)))

    return (
        j.withColumn("in_master", F.col("known").isNotNull())
        .groupBy("jan_code", "in_master")
        .agg(F.sum("n").alias("lines"), diff("item_name", "m_name").alias("name_diff"),
             diff("category_name", "m_cat").alias("category_diff"), diff("maker", "m_maker").alias("maker_diff"))
    )


def run_product_master_drift(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return product_master_drift(t.receipt_lines, t.products)


PRODUCT_MASTER_DRIFT_SQL = """
SELECT l.jan_code, p.jan_code IS NOT NULL AS in_master, count(*) AS lines,
       CASE WHEN p.jan_code IS NOT NULL THEN count(*) FILTER (WHERE l.item_name IS DISTINCT FROM p.item_name) END AS name_diff,
       CASE WHEN p.jan_code IS NOT NULL THEN count(*) FILTER (WHERE l.category_name IS DISTINCT FROM p.category_name) END AS category_diff,
       CASE WHEN p.jan_code IS NOT NULL THEN count(*) FILTER (WHERE l.maker IS DISTINCT FROM p.maker) END AS maker_diff
FROM receipt_lines l LEFT JOIN products p ON p.jan_code = l.jan_code
GROUP BY l.jan_code, p.jan_code
"""


def jan_code_conflicts(lines: DataFrame) -> DataFrame:
    per_variant = lines.groupBy("jan_code", "item_name", "category_name").agg(F.count(F.lit(1)).alias("lines"))
    return (
        per_variant.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("jan_code")))
        .where(F.col("variants") >= 2)
    )


def run_jan_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return jan_code_conflicts(PosTables(spark, root).receipt_lines)


JAN_CODE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT jan_code, item_name, category_name, count(*) AS lines, count(*) OVER (PARTITION BY jan_code) AS variants
  FROM receipt_lines GROUP BY 1, 2, 3)
WHERE variants >= 2
"""


def top_items_by_category(lines: DataFrame, top: int = 10) -> DataFrame:
    per_item = lines.groupBy("category_name", "jan_code").agg(
        F.sum("quantity").alias("units"), F.sum(amount()).alias("amount"), F.min("item_name").alias("item_name"))
    return rank_within(per_item, ["category_name"], [F.col("units").desc()], max_rank=top).select(
        "category_name", "jan_code", "item_name", "units", "amount", "rank")


def run_top_items_by_category(spark: SparkSession, root: str) -> DataFrame:
    return top_items_by_category(PosTables(spark, root).receipt_lines)


TOP_ITEMS_BY_CATEGORY_SQL = """
SELECT * FROM (
  SELECT category_name, jan_code, min(item_name) AS item_name, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(unit_price * quantity) AS BIGINT) AS amount,
         CAST(rank() OVER (PARTITION BY category_name ORDER BY sum(quantity) DESC) AS INTEGER) AS rank
  FROM receipt_lines GROUP BY 1, 2)
WHERE rank <= 10
"""
