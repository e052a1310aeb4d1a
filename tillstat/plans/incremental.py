"""Tables kept current as feed deliveries arrive.

``LineTable`` only appends: applying a batch of feed lines adds the lines it
does not hold yet as one new folder in each of

* ``rows/``       - the good lines, typed
* ``quarantine/`` - the rejected lines with their reason
* ``sums/``       - per delivery, store and day: lines, revenue, target revenue, stored total
* ``ledger/``     - per delivery: its file, when it arrived, and its lines in this batch

The ledger is written last and is the commit point: a batch that stopped
before it leaves folders that nobody reads and that the next batch replaces.
Batches are numbered after the last one in the ledger, so no number is used
twice.  A delivery may arrive in parts, and a batch may be applied again or
overlap earlier ones: lines are told apart by delivery and line number.

``compacted/N/`` holds the same four tables for all batches up to N, rewritten
by ``plans.compaction``; once its ledger is complete, it stands for those batches.

Readers see, per file, the lines of its latest delivery.  Sums over current
lines are sums over the few rows of ``sums/`` that belong to such deliveries.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstat.functions.columns import amount, in_categories
from tillstat.plans.feed_jobs import INGEST_SCHEMA, QUARANTINE_SCHEMA
from tillstat.session import work_path
from tillstat.sources import feed as fd
from tillstat.sources.sinks import overwrite_partitions
from tillstat.sources.tables import PosTables

ROW_SCHEMA = T.StructType([*INGEST_SCHEMA.fields, T.StructField("delivery_id", T.LongType())])
LEDGER_SCHEMA = "file_name string, delivery_id bigint, arrived_at timestamp, lines bigint"
TABLES = ("rows", "quarantine", "sums", "ledger")
MEASURES = ["lines", "amount", "target_amount", "stored_total"]
SUMS_SCHEMA = ("delivery_id bigint, location string, year int, month int, sale_date date, "
               + ", ".join(f"{m} bigint" for m in MEASURES))


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(jpath) if s.isDirectory()] if files.exists(jpath) else []


def read_batches(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The folders ``batch_id=N`` below ``path`` as one table; empty before the first."""
    schema = spark.createDataFrame([], schema).schema
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


class LineTable:
    """The typed line table with its ledger; ``targets`` are the categories of the target sums."""

    def __init__(self, spark: SparkSession, path: str, targets: Iterable[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.targets = list(targets)
        self.made: set[str] = set()

    def new_folder(self, *parts: str) -> str:
        """A folder to write to, remembered in ``made`` unless an earlier run left one there."""
        folder = posixpath.join(self.path, *parts)
        if not path_exists(self.spark, folder):
            self.made.add(folder)
        return folder

    def version(self) -> int:
        """The last batch that a finished compaction covers; 0 before the first."""
        done = [int(n) for n in folder_names(self.spark, posixpath.join(self.path, "compacted"))
                if path_exists(self.spark, posixpath.join(self.path, "compacted", n, "ledger", f"batch_id={n}", "_SUCCESS"))]
        return max(done, default=0)

    def _table(self, name: str, schema: str | T.StructType, version: int | None = None) -> DataFrame:
        """Tables that are read together must be given the same ``version``."""
        version = self.version() if version is None else version
        later = read_batches(self.spark, posixpath.join(self.path, name), schema)
        if not version:
            return later
        return read_batches(self.spark, posixpath.join(self.path, "compacted", str(version), name), schema).unionByName(
            later.where(F.col("batch_id") > version))

    def ledger(self, version: int | None = None) -> DataFrame:
        return self._table("ledger", LEDGER_SCHEMA, version)

    def current(self, name: str, schema: str | T.StructType, ledger: DataFrame, version: int) -> DataFrame:
        """The rows of a table that belong to the latest delivery of each file in ``ledger``."""
        latest = ledger.groupBy("file_name").agg(F.max(F.struct("arrived_at", "delivery_id")).alias("k"))
        held = ledger.join(latest.select("k.delivery_id"), "delivery_id", "left_semi")
        return self._table(name, schema, version).join(held.select("delivery_id", "batch_id"), ["delivery_id", "batch_id"], "left_semi")

    def _current(self, name: str, schema: str | T.StructType) -> DataFrame:
        # The ledger is listed first: whatever it names is complete by then.
        version = self.version()
        return self.current(name, schema, self.ledger(version), version)

    def read(self) -> DataFrame:
        return self._current("rows", ROW_SCHEMA).select(*fd.INGEST_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._current("quarantine", QUARANTINE_SCHEMA).select(
            "file_name", "delivery_id", "line_no", "line", "reason")

    def sums(self, *keys: str) -> DataFrame:
        """Sums of the current lines by ``keys`` out of location, year, month and sale_date."""
        return self._current("sums", SUMS_SCHEMA).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])

    def _unseen(self, batch: DataFrame) -> DataFrame:
        version = self.version()
        ledger = self.ledger(version)
        known = ledger.select("delivery_id").distinct()
        stored = [self._table(name, schema, version).join(ledger, ["delivery_id", "batch_id"], "left_semi").select("delivery_id", "line_no")
                  for name, schema in (("rows", ROW_SCHEMA), ("quarantine", QUARANTINE_SCHEMA))]
        repeated = batch.select("delivery_id").distinct().join(known, "delivery_id", "left_semi")
        # Only the stored lines of deliveries that this batch brings again are looked at.
        held = stored[0].union(stored[1]).join(repeated, "delivery_id", "left_semi")
        return batch.join(held, ["delivery_id", "line_no"], "left_anti")

    def apply(self, batch: DataFrame) -> int | None:
        """Add the lines of ``batch`` that are new; returns the batch's number, or None without any."""
        lines = fd.classify(self._unseen(batch)).persist()
        try:
            if lines.isEmpty():
                return None
            number = (self.ledger().agg(F.max("batch_id")).first()[0] or 0) + 1
            folders = {name: self.new_folder(name, f"batch_id={number}") for name in TABLES}
            fd.parse_good_lines(lines, keep=["delivery_id"]).write.mode("overwrite").parquet(folders["rows"])
            fd.bad_lines(lines).write.mode("overwrite").parquet(folders["quarantine"])
            good = self.spark.read.schema(ROW_SCHEMA).parquet(folders["rows"])
            target = F.when(in_categories(self.targets), amount()).otherwise(0) if self.targets else F.lit(0).cast("long")
            good.groupBy("delivery_id", "location", "year", "month", "sale_date").agg(
                F.count(F.lit(1)).alias("lines"), F.sum(amount()).alias("amount"), F.sum(target).alias("target_amount"),
                F.sum("total_price").alias("stored_total")).write.mode("overwrite").parquet(folders["sums"])
            fd.deliveries(lines).select("file_name", "delivery_id", "arrived_at", "lines").write.mode(
                "overwrite").parquet(folders["ledger"])
            return number
        finally:
            lines.unpersist()


def merge_deliveries(table: LineTable, feed: DataFrame) -> DataFrame:
    """Apply what a whole feed has beyond the table's ledger; returns the current rows."""
    known = table.ledger().groupBy("delivery_id").agg(F.sum("lines").alias("held"))
    news = fd.deliveries(feed).join(known, "delivery_id", "left").where("held IS NULL OR held < lines")
    table.apply(feed.join(news.select("delivery_id"), "delivery_id", "left_semi"))
    return table.read()


# ---------------------------------------------------------------- monthly sums


class MonthlyStoreSales:
    """Per (location, year, month) the sums of a ``LineTable``, stored by year and month.

    ``refreshed/`` records up to which batch the months are current, so
    months left over by a run that stopped are made good by the next.
    """

    def __init__(self, table: LineTable, path: str):
        self.table = table
        self.spark = table.spark
        self.months_path = posixpath.join(path, "months")
        self.refreshed_path = posixpath.join(path, "refreshed")

    def read(self) -> DataFrame:
        schema = "location string, " + ", ".join(f"{m} bigint" for m in MEASURES) + ", year int, month int"
        if not path_exists(self.spark, self.months_path):
            rows = self.spark.createDataFrame([], schema)
        else:
            rows = self.spark.read.schema(schema).parquet(self.months_path)
        return rows.where("lines > 0").select("location", "year", "month", *MEASURES)

    def refresh(self) -> None:
        """Recompute the months in which a delivery since the last refresh, or one that it replaces, has lines."""
        done = read_batches(self.spark, self.refreshed_path, "months bigint").agg(F.max("batch_id")).first()[0] or 0
        ledger = self.table.ledger()
        last = ledger.agg(F.max("batch_id")).first()[0] or 0
        if last <= done:
            return
        files = ledger.where(F.col("batch_id") > done).select("file_name").distinct()
        touched = ledger.join(files, "file_name", "left_semi").select("delivery_id").distinct()
        sums = self.table._table("sums", SUMS_SCHEMA)
        keys = sums.join(touched, "delivery_id", "left_semi").select("location", "year", "month").distinct()
        months = keys.select("year", "month").distinct()
        # A store-month that lost its lines stays as a row of zeros, so that its month is overwritten as well.
        fresh = self.table.sums("location", "year", "month").join(months, ["year", "month"], "left_semi")
        gone = keys.join(fresh, ["location", "year", "month"], "left_anti").select(
            "year", "month", "location", *[F.lit(0).cast("long").alias(m) for m in MEASURES])
        out = fresh.unionByName(gone).select("location", *MEASURES, "year", "month")
        overwrite_partitions(out.repartition("year", "month"), self.months_path, ["year", "month"])
        months.agg(F.count(F.lit(1)).alias("months")).write.mode("overwrite").parquet(
            posixpath.join(self.refreshed_path, f"batch_id={last}"))


def incremental_monthly_sales(monthly: MonthlyStoreSales, feed: DataFrame) -> DataFrame:
    """Apply what is new in a feed and recompute the months it touches."""
    merge_deliveries(monthly.table, feed)
    monthly.refresh()
    return monthly.read()


# ---------------------------------------------------------------- jobs

# Version of the on-disk layout of job state; a new layout starts from new folders.
STATE_LAYOUT = "v3"


def state_path(spark: SparkSession, job: str, root: str) -> str:
    """The state folder of one job for one feed, below the work folder.

    A feed is known by its folder and its first delivery, which stay the same while it grows.
    """
    first = PosTables(spark, root).pos_feed.agg(F.min(F.struct("arrived_at", "delivery_id", "file_name")).cast("string")).first()[0]
    key = hashlib.sha256(f"{root}|{first}".encode()).hexdigest()[:16]
    return work_path(spark, "state", STATE_LAYOUT, job, key)


def run_merge_redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    table = LineTable(spark, state_path(spark, "merge_redelivered_files", root))
    return merge_deliveries(table, PosTables(spark, root).pos_feed)


def run_incremental_monthly_store_sales(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    base = state_path(spark, "incremental_monthly_store_sales", root)
    table = LineTable(spark, posixpath.join(base, "lines"), t.targets())
    return incremental_monthly_sales(MonthlyStoreSales(table, posixpath.join(base, "monthly")), t.pos_feed)
