"""Whether a category became dearer, told from products that were sold in both months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import amount, calendar_date
from tillstat.plans.sql_parts import DATE_SQL
from tillstat.sources.tables import PosTables


def category_price_index(lines: DataFrame) -> DataFrame:
    """Per category and month with sales: a chained Fisher index of prices, 100 in the category's first month.

    A month is compared with the category's month before it, however long ago, over the barcodes sold in both.
    ``change`` is the geometric mean of two price ratios, one weighted by the units of the earlier month and one by
    those of the later; NULL without common barcodes, which leaves the index as it was.  Lines with a positive price
    and quantity and a valid date count.

    Lines are summed by category, barcode and month first.  A barcode's month before is then its previous row, so
    months are compared without a join of the sums with themselves.
    """
    month = F.trunc(calendar_date(), "month").alias("month_start")
    sold = lines.where("unit_price > 0 AND quantity > 0").select("category_name", "jan_code", month, "quantity", amount().alias("amount"))
    items = sold.where("month_start IS NOT NULL").groupBy("category_name", "jan_code", "month_start").agg(
        F.sum("quantity").alias("q1"), F.sum("amount").alias("amount"))
    items = items.withColumn("p1", F.col("amount") / F.col("q1"))

    in_order = Window.partitionBy("category_name").orderBy("month_start")
    months = items.select("category_name", "month_start").distinct().withColumn("before", F.lag("month_start").over(in_order))
    of_item = Window.partitionBy("category_name", "jan_code").orderBy("month_start")
    last = F.lag(F.struct("month_start", F.col("q1").alias("q0"), F.col("p1").alias("p0"))).over(of_item)
    months = months.select(F.col("category_name").alias("_category"), F.col("month_start").alias("_month"), "before")
    pairs = items.withColumn("last", last).join(months, F.col("category_name").eqNullSafe(F.col("_category")) & (F.col("month_start") == F.col("_month")))

    both = F.col("last.month_start") == F.col("before")
    total = lambda price, units: F.sum(F.when(both & F.col("jan_code").isNotNull(), F.col(price) * F.col(units)))
    compared = pairs.groupBy("category_name", "month_start").agg(
        F.count_if(both & F.col("jan_code").isNotNull()).alias("matched_items"),
        F.sqrt(total("p1", "last.q0") / total("last.p0", "last.q0") * (total("p1", "q1") / total("last.p0", "q1"))).alias("change"))
    return compared.withColumn("price_index", 100 * F.exp(F.coalesce(F.sum(F.ln("change")).over(in_order), F.lit(0.0))))


def run_category_price_index(spark: SparkSession, root: str) -> DataFrame:
    return category_price_index(PosTables(spark, root).receipt_lines)


CATEGORY_PRICE_INDEX_SQL = f"""
WITH i AS (SELECT category_name AS c, jan_code AS j, date_trunc('month', {DATE_SQL})::DATE AS m, sum(quantity) AS q,
                  sum(unit_price * quantity) / sum(quantity) AS p
           FROM receipt_lines WHERE {DATE_SQL} IS NOT NULL AND unit_price > 0 AND quantity > 0 GROUP BY ALL),
s AS (SELECT c, m, lag(m) OVER (PARTITION BY c ORDER BY m) AS before FROM (SELECT DISTINCT c, m FROM i)),
r AS (SELECT s.c, s.m, count(b.j) AS n, sqrt(sum(a.p * b.q) / sum(b.p * b.q) * (sum(a.p * a.q) / sum(b.p * a.q))) AS change
      FROM s LEFT JOIN (i a JOIN i b ON a.c IS NOT DISTINCT FROM b.c AND a.j = b.j) ON a.c IS NOT DISTINCT FROM s.c AND a.m = s.m AND b.m = s.before
      GROUP BY s.c, s.m)
SELECT c AS category_name, m AS month_start, n AS matched_items, change,
       100 * coalesce(product(change) OVER (PARTITION BY c ORDER BY m), 1) AS price_index
FROM r
"""
