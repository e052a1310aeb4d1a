"""When stores opened and closed, worked out from their receipts as deliveries arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import sale_seconds
from tillstat.plans.incremental import state_path
from tillstat.plans.feed_jobs import INGEST_POS_FEED_SQL
from tillstat.streaming.feed_stream import FeedSource, stream_ingest

PAUSE = dt.timedelta(hours=3)


def opening_hours(lines: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Per opening of a store its first and last sale and its receipts: location, opened_at, closed_at, receipts.

    A store closes when more than ``pause`` passes without a line.  Lines without a valid time are skipped.

    No pause fits into a span of its own length, so lines are first summed up by such spans, and only
    those few rows per store are put in order.
    """
    length = int(pause.total_seconds())
    timed = lines.select("location", "receipt_id", sale_seconds().alias("at")).where("at IS NOT NULL").withColumn("span", F.floor(F.col("at") / length))
    spans = timed.groupBy("location", "span").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("location").orderBy("span")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > length, F.lit(True))
    spans = spans.withColumn("opens", F.when(opens, F.col("first"))).withColumn("opened", F.max("opens").over(in_order))

    opened = spans.select(F.col("location").alias("_l"), F.col("span").alias("_s"), "opened")
    placed = timed.select("location", "span", "receipt_id").distinct().join(opened, F.col("location").eqNullSafe(F.col("_l")) & (F.col("span") == F.col("_s")))
    receipts = placed.groupBy(F.col("location").alias("_l"), F.col("opened").alias("_o")).agg(F.count_distinct("receipt_id").alias("receipts"))
    hours = spans.groupBy("location", "opened").agg(F.max("last").alias("closed"))
    return hours.join(receipts, F.col("location").eqNullSafe(F.col("_l")) & (F.col("opened") == F.col("_o"))).select(
        "location", F.timestamp_seconds("opened").alias("opened_at"), F.timestamp_seconds("closed").alias("closed_at"), "receipts")


def stream_opening_hours(spark: SparkSession, source: FeedSource, state: str, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Stream the feed into a line table below ``state`` and return the hours by the latest delivery of each file."""
    return opening_hours(stream_ingest(spark, source, state).read(), pause)


def run_stream_opening_hours(spark: SparkSession, root: str) -> DataFrame:
    return stream_opening_hours(spark, FeedSource.of_tables(spark, root), state_path(spark, "stream_opening_hours", root))


OPENING_HOURS_SQL = f"""
WITH t AS (SELECT location, receipt_id,
                  TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', year, month, day, hour, minute, second) AS TIMESTAMP) AS sold
           FROM ({INGEST_POS_FEED_SQL})),
o AS (SELECT *, coalesce(sold - lag(sold) OVER w > INTERVAL 3 HOUR, true) AS opens FROM t WHERE sold IS NOT NULL
      WINDOW w AS (PARTITION BY location ORDER BY sold)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY location ORDER BY sold) AS number FROM o)
SELECT location, min(sold)::TIMESTAMPTZ AS opened_at, max(sold)::TIMESTAMPTZ AS closed_at, count(DISTINCT receipt_id) AS receipts
FROM n GROUP BY location, number
"""
