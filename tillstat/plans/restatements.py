"""Monthly sales as they stood at past moments, before late and corrected files came in."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import in_categories, target_sum
from tillstat.plans.feed_jobs import parsed_feed_sql
from tillstat.sources import feed as fd
from tillstat.sources.tables import PosTables

_DAY_MICROS = 86_400_000_000


def known_deliveries(feed: DataFrame) -> DataFrame:
    """Per delivery: known_from and known_until, the first days of the months at whose start (UTC) it begins and ceases to count.

    A delivery counts until the next one of its file.  Those replaced within the month never count and are left out.
    """
    each = fd.deliveries(feed)
    midnight = F.date_from_unix_date(F.ceil(F.unix_micros("arrived_at") / _DAY_MICROS).cast("int"))
    known = F.add_months(F.trunc(F.date_sub(midnight, 1), "month"), 1)
    file = Window.partitionBy("file_name").orderBy("arrived_at", "delivery_id")
    last = each.agg(F.max("arrived_at").alias("arrived_at")).select(F.add_months(known, 1)).first()[0]
    spans = each.select("file_name", "delivery_id", "arrived_at", known.alias("known_from"))
    spans = spans.withColumn("known_until", F.coalesce(F.lead("known_from").over(file), F.lit(last).cast("date")))
    return spans.where("known_from < known_until").select("delivery_id", "known_from", "known_until")


def monthly_sales_as_known(feed: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Per start of a month, store and sales month: the sales that the deliveries up to then add up to.

    restated_by is the change of total_sales since the month before, NULL if the store month was unknown then.

    Each line is read and added up once, by the span of time in which its delivery counts.  Only those sums are
    repeated for the months of the span, so more moments cost no more scans.
    """
    rows = fd.parse_good_lines(fd.classify(feed), keep=["delivery_id"]).join(known_deliveries(feed), "delivery_id")
    keys = ["location", "year", "month"]
    sums = rows.groupBy(*keys, "known_from", "known_until").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("total_sales"),
        target_sum(in_categories(targets), F.col("total_price")).alias("target_sales"))
    moments = F.sequence("known_from", F.add_months("known_until", -1), F.expr("INTERVAL 1 MONTH"))
    measures = ["lines", "total_sales", "target_sales"]
    known = sums.withColumn("known", F.explode(moments)).groupBy("known", *keys).agg(*[F.sum(m).alias(m) for m in measures])
    before = Window.partitionBy(keys).orderBy("known")
    previous = F.lag(F.struct("known", "total_sales")).over(before)
    known = known.withColumn("previous", previous)
    restated = F.when(F.col("previous.known") == F.add_months("known", -1), F.col("total_sales") - F.col("previous.total_sales"))
    return known.select(F.timestamp_seconds(F.unix_date("known").cast("long") * 86_400).alias("known_at"), *keys, *measures, restated.alias("restated_by"))


def run_monthly_sales_as_known(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return monthly_sales_as_known(t.pos_feed, t.targets())


MONTHLY_SALES_AS_KNOWN_SQL = f"""
WITH d AS (SELECT DISTINCT delivery_id, file_name, arrived_at::TIMESTAMP AS arrived_at FROM pos_feed),
b AS (SELECT date_trunc('month', min(arrived_at)) AS lo, date_trunc('month', max(arrived_at)) + INTERVAL 1 MONTH AS hi,
             min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival FROM d),
m AS (SELECT k FROM b, generate_series(lo, hi, INTERVAL 1 MONTH) t(k)
      WHERE k >= first_arrival AND k - INTERVAL 1 MONTH < last_arrival),
cur AS (SELECT k, arg_max(delivery_id, (arrived_at, delivery_id)) AS delivery_id
        FROM m JOIN d ON arrived_at <= k GROUP BY k, file_name),
s AS (SELECT k, location, year, month, count(*) AS lines, CAST(sum(total_price) AS BIGINT) AS total_sales,
             CAST(sum(CASE WHEN category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'target')
                           THEN total_price ELSE 0 END) AS BIGINT) AS target_sales
      FROM cur JOIN ({parsed_feed_sql(False)}) USING (delivery_id) GROUP BY ALL)
SELECT s.k::TIMESTAMPTZ AS known_at, s.location, s.year, s.month, s.lines, s.total_sales, s.target_sales,
       s.total_sales - p.total_sales AS restated_by
FROM s LEFT JOIN s p ON p.k = s.k - INTERVAL 1 MONTH AND p.location IS NOT DISTINCT FROM s.location
  AND p.year = s.year AND p.month = s.month
"""
