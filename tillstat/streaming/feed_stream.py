"""Streaming ingest of the till feed and the running aggregates built on it."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import amount, in_categories, ratio
from tillstat.plans.feed_jobs import delivery_lateness
from tillstat.plans.incremental import MEASURES, LineTable, path_exists, state_path
from tillstat.sources import feed as fd
from tillstat.sources.tables import PosTables, table_path

FEED_DDL = "delivery_id bigint, file_name string, arrived_at timestamp, line_no bigint, line string"


class FeedSource:
    """Where feed files appear: a folder, optionally narrowed to file names
    matching a glob, read at most ``max_files`` new files per micro-batch."""

    def __init__(self, folder: str, glob: str | None = None, max_files: int | None = None):
        self.folder = folder
        self.glob = glob
        self.max_files = max_files

    @classmethod
    def of_tables(cls, spark: SparkSession, root: str) -> FeedSource:
        """The ``pos_feed`` table of a table folder, be it one file or a folder of files."""
        path = table_path(root, "pos_feed")
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        status = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath)
        return cls(path) if status.isDirectory() else cls(posixpath.dirname(path), posixpath.basename(path))


def feed_stream(spark: SparkSession, source: FeedSource) -> DataFrame:
    """Feed rows as a stream of new Parquet files, oldest file first."""
    reader = spark.readStream.schema(FEED_DDL).option("latestFirst", "false")
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files:
        reader = reader.option("maxFilesPerTrigger", source.max_files)
    return reader.parquet(source.folder)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop.

    The checkpoint records committed batches: rerunning continues after the
    last one, and a batch interrupted before its commit is handed to
    ``handle`` again with the same id.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- ingest


def stream_ingest(spark: SparkSession, source: FeedSource, state: str, targets: Iterable[str] = ()) -> LineTable:
    """Stream the feed into a ``LineTable`` below ``state``.  A micro-batch that is repeated adds nothing."""
    table = LineTable(spark, posixpath.join(state, "lines"), targets)
    run_until_caught_up(feed_stream(spark, source), lambda batch, _: table.apply(batch),
                        posixpath.join(state, "_checkpoint_ingest"))
    return table


def run_stream_ingest_pos_feed(spark: SparkSession, root: str) -> DataFrame:
    return stream_ingest(spark, FeedSource.of_tables(spark, root), state_path(spark, "stream_ingest_pos_feed", root)).read()


# ---------------------------------------------------------------- store totals


def stream_store_totals(spark: SparkSession, source: FeedSource, targets: list[str], state: str) -> DataFrame:
    """Totals per store of the lines that the stream has brought so far.

    Each micro-batch appends its sums per delivery; the totals add up those of the latest deliveries.
    """
    return stream_ingest(spark, source, state, targets).sums("location").select("location", *MEASURES)


def run_stream_store_totals(spark: SparkSession, root: str) -> DataFrame:
    return stream_store_totals(spark, FeedSource.of_tables(spark, root), PosTables(spark, root).targets(),
                               state_path(spark, "stream_store_totals", root))


# ---------------------------------------------------------------- hourly target sales

LATENESS = dt.timedelta(days=35)
_PENDING_DDL = ("file_name string, delivery_id bigint, location string, window_start timestamp, "
                "amount bigint, window_date date, batch_id bigint")
_DELIVERY_DDL = "delivery_id bigint, file_name string, arrived_at timestamp, lines bigint, batch_id bigint"
_HOURLY_DDL = ("location string, window_start timestamp, window_end timestamp, target_sales bigint, "
               "lines bigint, batch_id bigint")


class HourlyTargetSales:
    """Event-time hourly target revenue per store, final 35 days after each hour.

    A delivery counts for an hour only if it arrived by the hour's end plus
    the lateness bound, and per file the latest such delivery wins.  Each
    micro-batch records its deliveries, parks its target lines by sale day,
    advances the arrival clock, and emits - once - every hour whose bound
    the clock has passed since the previous batch.
    """

    def __init__(self, spark: SparkSession, state: str, targets: Iterable[str], lateness: dt.timedelta = LATENESS):
        self.spark = spark
        self.state = state
        self.targets = list(targets)
        self.lateness = lateness
        self.deliveries_path = posixpath.join(state, "deliveries")
        self.pending_path = posixpath.join(state, "pending")
        self.out_path = posixpath.join(state, "hourly")
        self.marks_path = posixpath.join(state, "marks")

    def _read(self, path: str, ddl: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).option("basePath", path).parquet(path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._handle(batch, batch_id)
        finally:
            batch.unpersist()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        fd.deliveries(batch).write.mode("overwrite").parquet(
            posixpath.join(self.deliveries_path, f"batch_id={batch_id}"))
        good = fd.parse_good_lines(fd.classify(batch), keep=["delivery_id"])
        lines = (
            good.where(F.col("hour").isNotNull() & in_categories(self.targets))
            .select("file_name", "delivery_id", "location",
                    F.timestamp_seconds(F.unix_date("sale_date").cast("long") * 86400
                                        + F.col("hour").cast("long") * 3600).alias("window_start"),
                    amount().alias("amount"), F.col("sale_date").alias("window_date"))
        )
        lines.write.mode("overwrite").partitionBy("window_date").parquet(
            posixpath.join(self.pending_path, f"batch_id={batch_id}"))
        marks = self._read(self.marks_path, "clock timestamp, batch_id bigint")
        prev = marks.where(F.col("batch_id") < batch_id).agg(F.max("clock")).collect()[0][0]
        clock = self._read(self.deliveries_path, _DELIVERY_DDL).where(F.col("batch_id") <= batch_id).agg(
            F.max("arrived_at")).collect()[0][0]
        if clock is not None and (prev is None or clock > prev):
            self._emit(batch_id, prev, clock)
        self.spark.createDataFrame([(clock,)], "clock timestamp").write.mode("overwrite").parquet(
            posixpath.join(self.marks_path, f"batch_id={batch_id}"))

    def _emit(self, batch_id: int, prev: dt.datetime | None, clock: dt.datetime) -> None:
        hour = dt.timedelta(hours=1)
        hi = clock - self.lateness - hour
        lo = None if prev is None else prev - self.lateness - hour
        seen = self._read(self.deliveries_path, _DELIVERY_DDL).where(F.col("batch_id") <= batch_id)
        w = Window.partitionBy("file_name").orderBy("arrived_at", "delivery_id")
        sequence = seen.select("delivery_id", "arrived_at", F.lead("arrived_at").over(w).alias("next_arrival"))
        pending = self._read(self.pending_path, _PENDING_DDL).where(F.col("batch_id") <= batch_id)
        # Days begin at midnight UTC, whatever the session's time zone.
        day_start = F.unix_date("window_date").cast("long") * 86_400
        pending = pending.where(day_start <= F.unix_seconds(F.lit(hi)))
        if lo is not None:
            pending = pending.where(day_start > F.unix_seconds(F.lit(lo)) - 86_400)
            pending = pending.where(F.col("window_start") > F.lit(lo))
        pending = pending.where(F.col("window_start") <= F.lit(hi))
        cutoff = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.lit(self.lateness)
        counted = pending.join(sequence, "delivery_id").where(
            (F.col("arrived_at") <= cutoff) & (F.col("next_arrival").isNull() | (F.col("next_arrival") > cutoff)))
        hourly = counted.groupBy("location", "window_start").agg(
            F.sum("amount").alias("target_sales"), F.count(F.lit(1)).alias("lines"))
        hourly.select("location", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias(
            "window_end"), "target_sales", "lines").write.mode("overwrite").parquet(
            posixpath.join(self.out_path, f"batch_id={batch_id}"))

    def read(self) -> DataFrame:
        return self._read(self.out_path, _HOURLY_DDL).drop("batch_id")


def stream_hourly_target_sales(spark: SparkSession, source: FeedSource, targets: list[str],
                               state: str) -> DataFrame:
    job = HourlyTargetSales(spark, state, targets)
    run_until_caught_up(feed_stream(spark, source), job.handle, posixpath.join(state, "_checkpoint"))
    return job.read()


def run_stream_hourly_target_sales(spark: SparkSession, root: str) -> DataFrame:
    return stream_hourly_target_sales(spark, FeedSource.of_tables(spark, root), PosTables(spark, root).targets(),
                                      state_path(spark, "stream_hourly_target_sales", root))


def hourly_target_sales(feed: DataFrame, targets: Iterable[str], lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The same hours computed over a whole feed at once (batch form)."""
    good = fd.parse_good_lines(fd.classify(feed), keep=["delivery_id"])
    w = Window.partitionBy("file_name").orderBy("arrived_at", "delivery_id")
    sequence = fd.deliveries(feed).select("delivery_id", "arrived_at",
                                          F.lead("arrived_at").over(w).alias("next_arrival"))
    lines = good.where(F.col("hour").isNotNull() & in_categories(list(targets))).select(
        "delivery_id", "location",
        F.timestamp_seconds(F.unix_date("sale_date").cast("long") * 86400
                            + F.col("hour").cast("long") * 3600).alias("window_start"),
        amount().alias("amount"))
    cutoff = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.lit(lateness)
    return (
        lines.join(sequence, "delivery_id")
        .where((F.col("arrived_at") <= cutoff) & (F.col("next_arrival").isNull() | (F.col("next_arrival") > cutoff)))
        .groupBy("location", "window_start")
        .agg(F.sum("amount").alias("target_sales"), F.count(F.lit(1)).alias("lines"))
        .select("location", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "target_sales", "lines")
    )


# ---------------------------------------------------------------- late deliveries


_AUDIT_DDL = ("delivery_id bigint, file_name string, arrived_at timestamp, month_start date, "
              "lateness_hours double, is_late boolean, is_redelivery boolean, lines bigint, batch_id bigint")


class LateDeliveryAudit:
    """Flags each delivery as it arrives: hours after its file's month closed,
    late beyond 72 hours, and whether an earlier delivery of the file exists."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.deliveries_path = posixpath.join(state, "deliveries")
        self.out_path = posixpath.join(state, "audit")

    def _read(self, path: str, ddl: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).option("basePath", path).parquet(path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        fd.deliveries(batch).write.mode("overwrite").parquet(
            posixpath.join(self.deliveries_path, f"batch_id={batch_id}"))
        seen = self._read(self.deliveries_path, _DELIVERY_DDL).where(F.col("batch_id") <= batch_id)
        new = seen.where(F.col("batch_id") == batch_id).drop("batch_id")
        earlier = seen.select(F.col("file_name").alias("_f"), F.col("arrived_at").alias("_a"),
                              F.col("delivery_id").alias("_d"))
        has_earlier = new.join(
            earlier, (F.col("_f") == F.col("file_name"))
            & (F.struct(F.col("_a"), F.col("_d")) < F.struct(F.col("arrived_at"), F.col("delivery_id"))),
            "left_semi").select("delivery_id", F.lit(True).alias("is_redelivery"))
        audit = delivery_lateness(new).join(has_earlier, "delivery_id", "left").withColumn(
            "is_redelivery", F.coalesce("is_redelivery", F.lit(False)))
        audit.select("delivery_id", "file_name", "arrived_at", "month_start", "lateness_hours", "is_late",
                     "is_redelivery", "lines").write.mode("overwrite").parquet(
            posixpath.join(self.out_path, f"batch_id={batch_id}"))

    def read(self) -> DataFrame:
        rows = self._read(self.out_path, _AUDIT_DDL)
        # A delivery split over micro-batches is summed back into one row.
        return rows.groupBy("delivery_id", "file_name", "arrived_at", "month_start", "lateness_hours",
                            "is_late").agg(F.bool_or("is_redelivery").alias("is_redelivery"),
                                           F.sum("lines").alias("lines"))


def stream_late_delivery_audit(spark: SparkSession, source: FeedSource, state: str) -> DataFrame:
    job = LateDeliveryAudit(spark, state)
    run_until_caught_up(feed_stream(spark, source), job.handle, posixpath.join(state, "_checkpoint"))
    return job.read()


def run_stream_late_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return stream_late_delivery_audit(spark, FeedSource.of_tables(spark, root),
                                      state_path(spark, "stream_late_delivery_audit", root))


# ---------------------------------------------------------------- share alerts


def share_alerts(rows: DataFrame, targets: Iterable[str], history_days: int = 28, min_history: int = 7,
                 sigmas: float = 3.0, min_band: float = 0.01) -> DataFrame:
    """Store-days whose target share of revenue lies outside the store's
    recent range: the mean plus or minus ``sigmas`` standard deviations (but
    at least ``min_band``) of its daily shares over the previous
    ``history_days`` calendar days, of which at least ``min_history`` had sales."""
    a = amount()
    daily = rows.groupBy("location", "sale_date").agg(
        F.sum(F.when(in_categories(list(targets)), a).otherwise(0)).alias("target_amount"), F.sum(a).alias("amount"))
    return daily_share_alerts(daily, history_days, min_history, sigmas, min_band)


def daily_share_alerts(daily: DataFrame, history_days: int = 28, min_history: int = 7, sigmas: float = 3.0,
                       min_band: float = 0.01) -> DataFrame:
    """The alerts of ``share_alerts`` from sums per store and day."""
    daily = daily.select("location", "sale_date", "target_amount", "amount",
                         ratio("target_amount", "amount").alias("daily_share"))
    w = Window.partitionBy("location").orderBy(F.unix_date("sale_date")).rangeBetween(-history_days, -1)
    stats = daily.select(
        "*", F.count("daily_share").over(w).alias("history_days"),
        F.avg("daily_share").over(w).alias("mean_share"), F.stddev_pop("daily_share").over(w).alias("sd_share"))
    band = F.greatest(sigmas * F.col("sd_share"), F.lit(min_band))
    low = F.col("mean_share") - band
    high = F.col("mean_share") + band
    return stats.where((F.col("history_days") >= min_history) & F.col("daily_share").isNotNull()
                       & ((F.col("daily_share") < low) | (F.col("daily_share") > high))).select(
        "location", "sale_date", "target_amount", "amount", "daily_share", "history_days",
        low.alias("low"), high.alias("high"),
        F.when(F.col("daily_share") > high, F.lit("high")).otherwise(F.lit("low")).alias("direction"))


def stream_target_share_alerts(spark: SparkSession, source: FeedSource, targets: list[str],
                               state: str) -> DataFrame:
    """Stream the feed into a line table and publish the alerts of all store-days after every
    micro-batch; returns the latest.  A repeated micro-batch publishes the same again."""
    table = LineTable(spark, posixpath.join(state, "lines"), targets)
    out = posixpath.join(state, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch)
        daily_share_alerts(table.sums("location", "sale_date")).write.mode("overwrite").parquet(
            posixpath.join(out, f"batch_id={batch_id}"))

    run_until_caught_up(feed_stream(spark, source), handle, posixpath.join(state, "_checkpoint"))
    return daily_share_alerts(table.sums("location", "sale_date"))


def run_stream_target_share_alerts(spark: SparkSession, root: str) -> DataFrame:
    return stream_target_share_alerts(spark, FeedSource.of_tables(spark, root), PosTables(spark, root).targets(),
                                      state_path(spark, "stream_target_share_alerts", root))


def _hourly_sql() -> str:
    from tillstat.plans.feed_jobs import parsed_feed_sql

    return f"""
WITH d AS (SELECT DISTINCT delivery_id, file_name, arrived_at FROM pos_feed),
s AS (SELECT delivery_id, arrived_at,
             lead(arrived_at) OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) AS nxt FROM d),
g AS (SELECT location, CAST(sale_date AS TIMESTAMP) + to_hours(hour) AS window_start,
             unit_price * quantity AS amount, s.arrived_at, s.nxt
      FROM ({parsed_feed_sql(False)}) JOIN s USING (delivery_id)
      WHERE hour IS NOT NULL
        AND category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'target'))
SELECT location, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS BIGINT) AS target_sales, count(*) AS lines
FROM g
WHERE arrived_at <= window_start + INTERVAL 1 HOUR + INTERVAL 35 DAY
  AND (nxt IS NULL OR nxt > window_start + INTERVAL 1 HOUR + INTERVAL 35 DAY)
GROUP BY 1, 2
"""


# Reference SQL (DuckDB) of the final hourly result over a whole feed.
HOURLY_TARGET_SALES_SQL = _hourly_sql()
