"""Writers of text reports and Parquet tables.

Every writer replaces its target in full (``mode("overwrite")`` with static
partition overwrite), so a rerun never mixes old and new output.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_report(report: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write the column ``line``, no header and no quoting, replacing the
    previous output.  ``order_by`` sorts lines by their keys (byte order)."""
    df = report.orderBy(*order_by) if order_by else report
    df.select("line").write.mode("overwrite").text(path)


def write_text_folders(report: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write the column ``line`` to one text folder per value of ``folder``, named
    exactly so, replacing everything below ``path``.  Rows without a folder are left out.

    Spark names such folders ``folder=value``, with special characters escaped; they are renamed.
    """
    df = report.where("folder IS NOT NULL AND folder <> ''")
    if order_by:
        # One task per folder, its lines sorted: each folder's file is in order.
        df = df.repartition("folder").sortWithinPartitions("folder", *order_by)
    df.select("line", "folder").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("folder").text(path)
    hadoop = report.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(report.sparkSession.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("folder="):
            files.rename(status.getPath(), hadoop.Path(root, unquote(name.removeprefix("folder="))))


def read_text_folders(spark: SparkSession, path: str) -> DataFrame:
    """Columns ``folder`` (its name on disk) and ``line`` of text folders below ``path``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    name = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
    return lines.select(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("folder"), F.col("value").alias("line"))


def read_text_tree(spark: SparkSession, path: str) -> DataFrame:
    """Lines, ended by line feeds, of the file ``path`` or of all files below it.

    Spark lists folders with up to 10,000 tasks, one a folder; a few per core list thousands of small folders much sooner.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    finally:
        spark.conf.set(setting, usual)


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written report as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, replacing the whole previous table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
