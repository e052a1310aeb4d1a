"""Returned lines traced to the sales they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import sale_seconds, store
from tillstat.plans.sql_parts import STORE_SQL
from tillstat.sources.tables import PosTables


def match_returns_to_sales(lines: DataFrame) -> DataFrame:
    """Per returned line the latest sale of its barcode in its store up to that time, if there is one.

    The sale's columns are NULL where none is earlier: a refund without a purchase.  Of
    sales in the same second the one with the greatest receipt number counts, then the dearest.

    Only sales of barcodes that a store took back are looked at.  They are searched day by day, and the
    last sale of each day is carried into the later ones, so a best-seller is shared by many tasks.
    """
    events = lines.where("quantity != 0").select(
        store(), "receipt_id", "jan_code", "quantity", "unit_price", sale_seconds().alias("at"))
    day = F.floor(F.col("at") / 86_400).alias("day")
    returned = events.where("quantity < 0").select("*", day)
    key = ["location", "jan_code"]
    sold = events.where("quantity > 0 AND at IS NOT NULL").join(returned.select(key).distinct(), key, "left_semi").select("*", day)
    sale = F.when(F.col("quantity") > 0, F.struct("at", "receipt_id", "unit_price"))
    both = sold.unionByName(returned).withColumn("sale", sale)

    days_before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*key, "day").agg(F.max("sale").alias("last")).select(*key, "day", F.max("last").over(days_before).alias("carried"))
    upto = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("same_day", F.max("sale").over(upto)).where("quantity < 0").join(carried, [*key, "day"], "left")
    found = F.coalesce("same_day", "carried")
    return matched.withColumn("found", F.when(F.col("at").isNotNull(), found)).select(
        "location", "receipt_id", "jan_code", "quantity", "unit_price", F.timestamp_seconds("at").alias("returned_at"),
        F.col("found.receipt_id").alias("sale_receipt_id"), F.timestamp_seconds("found.at").alias("sold_at"),
        F.col("found.unit_price").alias("sale_unit_price"))


def run_match_returns_to_sales(spark: SparkSession, root: str) -> DataFrame:
    return match_returns_to_sales(PosTables(spark, root).receipt_lines)


MATCH_RETURNS_TO_SALES_SQL = f"""
WITH l AS (SELECT {STORE_SQL} AS store, receipt_id, jan_code, quantity, unit_price,
                  TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', year, month, day, hour, minute, second) AS TIMESTAMP) AS t
           FROM receipt_lines),
s AS (SELECT store, jan_code, t, max((receipt_id, unit_price)) AS sale
      FROM l WHERE quantity > 0 AND t IS NOT NULL GROUP BY ALL),
r AS (SELECT * FROM l WHERE quantity < 0)
SELECT r.store AS location, r.receipt_id, r.jan_code, r.quantity, r.unit_price, r.t::TIMESTAMPTZ AS returned_at,
       s.sale[1] AS sale_receipt_id, s.t::TIMESTAMPTZ AS sold_at, s.sale[2] AS sale_unit_price
FROM r ASOF LEFT JOIN s ON r.store = s.store AND r.jan_code = s.jan_code AND r.t >= s.t
"""
