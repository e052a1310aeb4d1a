"""The line table rewritten into few files, without the lines of replaced deliveries.

Every batch of deliveries adds files, and lines of replaced deliveries stay in them, hidden.  ``compact`` copies
what readers see into a folder of its own and leaves the old files alone, so readers and new deliveries go on
meanwhile.  Its ledger is written last: a run that stops earlier changes nothing, and the next one starts anew.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstat.plans.feed_jobs import QUARANTINE_SCHEMA
from tillstat.plans.incremental import ROW_SCHEMA, SUMS_SCHEMA, TABLES, LineTable, folder_names, path_exists
from tillstat.sources.sinks import write_table

#: A month with more lines than this is spread over several files.
LINES_PER_FILE = 5_000_000
MONTH = ["year", "month"]


def stored_months(table: LineTable) -> DataFrame:
    """Per month, the lines and data files in the table's storage, whether readers see them or not."""
    copies = [posixpath.join("compacted", n) for n in folder_names(table.spark, posixpath.join(table.path, "compacted"))]
    paths = [posixpath.join(table.path, part, "rows") for part in ("", *copies)]
    paths = [path for path in paths if path_exists(table.spark, path)]
    if not paths:
        return table.spark.createDataFrame([], "year int, month int, stored_lines bigint, files bigint")
    lines = table.spark.read.schema("year int, month int").option("recursiveFileLookup", "true").parquet(*paths)
    per_file = lines.groupBy(*MONTH, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("lines"))
    return per_file.groupBy(*MONTH).agg(F.sum("lines").alias("stored_lines"), F.count(F.lit(1)).alias("files"))


def _few_files(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Deals each month to as many tasks as it needs files, and never to more than it has files now."""
    pieces = F.least(F.ceil(F.col("stored_lines") / LINES_PER_FILE), F.col("files"))
    months = months.select(F.col("year").alias("__year"), F.col("month").alias("__month"), pieces.alias("__pieces"))
    same = F.col("year").eqNullSafe(F.col("__year")) & F.col("month").eqNullSafe(F.col("__month"))
    piece = F.pmod(F.xxhash64("delivery_id", "line_no"), F.col("__pieces"))
    return rows.join(months, same).withColumn("__piece", piece).repartition(*MONTH, "__piece").drop("__year", "__month", "__pieces", "__piece")


def compact(table: LineTable) -> int | None:
    """Rewrite all batches so far; returns the last one covered, or None if nothing came since the last rewrite.

    Deliveries applied meanwhile have later batch numbers and stay as they are.  The sums of replaced deliveries are
    kept, since monthly tables need them to find the months that a replacement touches.
    """
    version = table.version()
    ledger = table.ledger(version)
    last = ledger.agg(F.max("batch_id")).first()[0] or 0
    if last <= version:
        return None
    listed = ledger.select("delivery_id", "batch_id")
    parts = {
        "rows": _few_files(table.current("rows", ROW_SCHEMA, ledger, version), stored_months(table)).select(*ROW_SCHEMA.names),
        "quarantine": table.current("quarantine", QUARANTINE_SCHEMA, ledger, version).drop("batch_id").repartition("file_name"),
        "sums": table._table("sums", SUMS_SCHEMA, version).join(listed, ["delivery_id", "batch_id"], "left_semi").drop("batch_id").repartition("delivery_id"),
        "ledger": ledger.groupBy("file_name", "delivery_id", "arrived_at").agg(F.sum("lines").alias("lines")),
    }
    table.new_folder("compacted", str(last))
    for name in TABLES:
        write_table(parts[name], posixpath.join(table.path, "compacted", str(last), name, f"batch_id={last}"))
    return last


def remove_replaced(table: LineTable) -> list[str]:
    """Remove the folders that the last rewrite stands for, if this ``table`` object made them; returns the others.

    Call it once no reader that started before the rewrite is left.  Folders of earlier runs are never removed
    here: whoever owns the storage can expire the ones returned.
    """
    version, spark = table.version(), table.spark
    batches = [posixpath.join(table.path, name, n) for name in TABLES for n in folder_names(spark, posixpath.join(table.path, name))
               if int(n.removeprefix("batch_id=")) <= version]
    copies = [posixpath.join(table.path, "compacted", n) for n in folder_names(spark, posixpath.join(table.path, "compacted")) if int(n) < version]
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for folder in table.made.intersection(batches + copies):
        path = hadoop.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return [folder for folder in batches + copies if folder not in table.made]


def compact_line_table(table: LineTable) -> DataFrame:
    """Rewrite the table and remove what it replaces; per month its lines and sales, and its storage before and after."""
    before = stored_months(table).select(*MONTH, F.col("files").alias("files_before")).checkpoint()
    compact(table)
    remove_replaced(table)
    after = stored_months(table).withColumnRenamed("files", "files_after")
    seen = table.read().groupBy(*MONTH).agg(F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("total_sales"))
    return seen.join(after, MONTH).join(before, MONTH).select(*MONTH, "lines", "total_sales", "stored_lines", "files_before", "files_after")
