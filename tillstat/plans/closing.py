"""Store months that are closed once every till has delivered, and the sales of closed months."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstat.plans.deliveries import FIRST_MONTH, LAST_MONTH, owed_files
from tillstat.plans.feed_jobs import CLASSIFIED_FEED_SQL, INGEST_POS_FEED_SQL, INGEST_SCHEMA, write_quarantine
from tillstat.plans.incremental import read_batches, state_path
from tillstat.session import work_root
from tillstat.sources import feed as fd
from tillstat.sources.sinks import write_table
from tillstat.sources.tables import PosTables

STORE_MONTH = ["store", "month_start"]
ROW_SCHEMA = T.StructType([T.StructField("store", T.StringType()), T.StructField("month_start", T.DateType()), *INGEST_SCHEMA.fields])
LEDGER_SCHEMA = "store string, month_start date, version bigint"


class ClosedMonths:
    """The published lines of closed store months.

    Each run adds one folder to ``rows/`` and then one to ``ledger/``, which lists the store months in it.  Readers
    see what the ledger lists, in its last version, so a run that stops between the two adds nothing
    and the next run writes the same folder again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def folder(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def published(self) -> DataFrame:
        """(store, month_start, version, batch_id) of each published store month."""
        ledger = read_batches(self.spark, self.folder("ledger"), LEDGER_SCHEMA)
        return ledger.groupBy(*STORE_MONTH).agg(F.max(F.struct("batch_id", "version")).alias("last")).select(*STORE_MONTH, "last.*")

    def read(self) -> DataFrame:
        rows = read_batches(self.spark, self.folder("rows"), ROW_SCHEMA)
        return rows.join(self.published().drop("version"), [*STORE_MONTH, "batch_id"], "left_semi").select(*ROW_SCHEMA.names)

    def publish(self, closed: DataFrame, lines: DataFrame) -> None:
        """Add the store months in ``closed`` (store, month_start, version) that are not published in that version."""
        known = self.published()
        news = closed.join(known, [*STORE_MONTH, "version"], "left_anti").persist()
        try:
            if news.isEmpty():
                return
            number = (known.agg(F.max("batch_id")).first()[0] or 0) + 1
            write_table(lines.join(news, STORE_MONTH, "left_semi").select(*ROW_SCHEMA.names), f"{self.folder('rows')}/batch_id={number}")
            write_table(news.select(*STORE_MONTH, "version"), f"{self.folder('ledger')}/batch_id={number}")
        finally:
            news.unpersist()


def close_store_months(table: ClosedMonths, tills: DataFrame, feed: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Publish the months of stores whose tills have all delivered; returns the state of every store month.

    A month is closed when each file that the register says its store owes has arrived.  Rejected lines go to
    ``quarantine`` and files still owed to ``missing``, below the table's folder.  If a file of a closed month is
    delivered again, the next run publishes the month anew in place of the old lines.
    """
    work_root(feed.sparkSession)
    owed = owed_files(tills, first, last).select(F.col("location").alias("store"), "month_start", "file_name").distinct()
    arrived = fd.deliveries(feed).groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrival"), F.max(F.struct("arrived_at", "delivery_id"))["delivery_id"].alias("delivery_id"))
    files = owed.join(arrived, "file_name", "left").checkpoint()
    lines = fd.classify(feed.join(files.select("delivery_id"), "delivery_id", "left_semi")).checkpoint()

    write_quarantine(fd.bad_lines(lines), table.folder("quarantine"))
    write_table(files.where("delivery_id IS NULL").select(*STORE_MONTH, "file_name"), table.folder("missing"))
    good = fd.parse_good_lines(lines)
    months = files.groupBy(*STORE_MONTH).agg(
        F.count(F.lit(1)).alias("owed_files"), F.count("delivery_id").alias("delivered_files"),
        F.max("first_arrival").alias("last_first"), F.xxhash64(F.array_sort(F.collect_list("delivery_id"))).alias("version"))
    months = months.withColumn("closed", F.col("owed_files") == F.col("delivered_files"))
    table.publish(months.where("closed"), good.join(files.select(*STORE_MONTH, "file_name"), "file_name"))

    checked = lines.groupBy("file_name").agg(F.count_if(F.col("reason").isNull()).alias("good_lines"), F.count("reason").alias("bad_lines"))
    sales = good.groupBy("file_name").agg(F.sum("total_price").alias("total_sales"))
    measures = ["good_lines", "bad_lines", "total_sales"]
    sums = files.join(checked, "file_name").join(sales, "file_name", "left").groupBy(*STORE_MONTH).agg(*[F.sum(m).alias(m) for m in measures])
    return months.join(sums, STORE_MONTH, "left").select(
        F.col("store").alias("location"), "month_start", "owed_files", "delivered_files", "closed",
        F.when(F.col("closed"), F.col("last_first")).alias("complete_at"), *[F.coalesce(m, F.lit(0)).alias(m) for m in measures])


def run_close_store_months(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return close_store_months(ClosedMonths(spark, state_path(spark, "close_store_months", root)), t.table("tills"), t.pos_feed)


CLOSE_STORE_MONTHS_SQL = f"""
WITH months AS (SELECT CAST(m AS DATE) AS month_start
                FROM generate_series(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-01', INTERVAL 1 MONTH) t(m)),
owed AS (SELECT DISTINCT location, month_start, strftime(month_start, '%Y-%m') || '/' || till_file AS file_name
         FROM tills CROSS JOIN months
         WHERE coalesce(installed_on <= last_day(month_start), true) AND coalesce(retired_on >= month_start, true)
           AND coalesce(installed_on <= retired_on, true)),
d AS (SELECT file_name, min(arrived_at) AS first_arrival FROM pos_feed GROUP BY 1),
c AS (SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS good, count(reason) AS bad FROM {CLASSIFIED_FEED_SQL} GROUP BY 1),
s AS (SELECT file_name, sum(total_price) AS total FROM ({INGEST_POS_FEED_SQL}) GROUP BY 1)
SELECT location, month_start, count(*) AS owed_files, count(first_arrival) AS delivered_files, count(*) = count(first_arrival) AS closed,
       CASE WHEN count(*) = count(first_arrival) THEN max(first_arrival) END AS complete_at,
       CAST(coalesce(sum(good), 0) AS BIGINT) AS good_lines, CAST(coalesce(sum(bad), 0) AS BIGINT) AS bad_lines,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS total_sales
FROM owed LEFT JOIN d USING (file_name) LEFT JOIN c USING (file_name) LEFT JOIN s USING (file_name) GROUP BY ALL
"""
