"""What a new price did to the units sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import calendar_date
from tillstat.plans.sql_parts import DATE_SQL
from tillstat.sources.tables import PosTables

DAYS = 28


def price_change_effect(lines: DataFrame, days: int = DAYS) -> DataFrame:
    """Per barcode and day on which its price changed: units sold in the ``days`` before and from that day on.

    A day's price is the one on most of its lines over all stores, the lowest of several.  ``complete`` tells whether
    the table covers both spans.  ``elasticity`` is the relative change of units over that of the price.

    Lines are summed by barcode, day and price first; windows run over those few rows.
    """
    dated = lines.select("jan_code", "unit_price", "quantity", calendar_date().alias("change_date")).where("change_date IS NOT NULL")
    priced = dated.groupBy("jan_code", "change_date", "unit_price").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"))
    most = F.max(F.struct("n", (-F.col("unit_price")).alias("low"), "unit_price"))
    daily = priced.groupBy("jan_code", "change_date").agg(most["unit_price"].alias("new_price"), F.sum("units").alias("units"))

    in_order = Window.partitionBy("jan_code").orderBy(F.unix_date("change_date"))
    before, after = in_order.rangeBetween(-days, -1), in_order.rangeBetween(0, days - 1)
    first, last = dated.agg(F.min("change_date"), F.max("change_date")).first()
    covered = (F.date_sub("change_date", days) >= F.lit(first)) & (F.date_add("change_date", days - 1) <= F.lit(last))
    changes = daily.select(
        "jan_code", "change_date", F.lag("new_price").over(in_order).alias("old_price"), "new_price",
        F.coalesce(F.sum("units").over(before), F.lit(0)).alias("units_before"), F.sum("units").over(after).alias("units_after"),
        covered.alias("complete")).where("old_price != new_price")
    change = lambda new, old: F.try_divide(F.col(new).cast("double"), F.col(old).cast("double")) - 1
    return changes.withColumn("elasticity", change("units_after", "units_before") / change("new_price", "old_price"))


def run_price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    return price_change_effect(PosTables(spark, root).receipt_lines)


PRICE_CHANGE_EFFECT_SQL = f"""
WITH l AS (SELECT jan_code, unit_price, quantity, {DATE_SQL} AS d FROM receipt_lines WHERE {DATE_SQL} IS NOT NULL),
p AS (SELECT jan_code, d, unit_price, count(*) AS n FROM l GROUP BY ALL),
day AS (SELECT jan_code, d, arg_max(unit_price, (n, -unit_price)) AS price FROM p GROUP BY ALL),
c AS (SELECT jan_code, d, price, lag(price) OVER (PARTITION BY jan_code ORDER BY d) AS old_price FROM day),
u AS (SELECT c.*, coalesce((SELECT sum(quantity) FROM l WHERE l.jan_code = c.jan_code AND l.d BETWEEN c.d - {DAYS} AND c.d - 1), 0) AS b,
             coalesce((SELECT sum(quantity) FROM l WHERE l.jan_code = c.jan_code AND l.d BETWEEN c.d AND c.d + {DAYS - 1}), 0) AS a
      FROM c WHERE price <> old_price)
SELECT jan_code, d AS change_date, old_price, price AS new_price, CAST(b AS BIGINT) AS units_before, CAST(a AS BIGINT) AS units_after,
       d - {DAYS} >= (SELECT min(d) FROM l) AND d + {DAYS - 1} <= (SELECT max(d) FROM l) AS complete,
       CASE WHEN b <> 0 AND old_price <> 0 THEN (a / b - 1) / (price / old_price - 1) END AS elasticity
FROM u
"""
