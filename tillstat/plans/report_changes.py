"""What differs between two runs of the text reports, to accept a migration or explain a restatement."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.plans.reports import READERS, REPORT_FOLDERS


def report_entries(spark: SparkSession, run: str) -> DataFrame:
    """(report, entry, value) of every line in the reports below the folder ``run``, as ``write_all_reports`` lays them out.

    The value is the text after a line's last tab, the entry what stands before it; a line without a tab has the value ''.
    """
    def lines(report: str) -> DataFrame:
        per_store = report == "daily_target_sales_store_reports"
        path = posixpath.join(run, REPORT_FOLDERS[report] + ("_root" if per_store else ""))
        text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
        return text.select(F.lit(report).alias("report"), F.col("value").alias("line"))

    value, tab = F.substring_index("line", "\t", -1), F.contains(F.col("line"), F.lit("\t"))
    entry = F.when(tab, F.substring("line", F.lit(1), F.length("line") - F.length(value) - 1)).otherwise(F.col("line"))
    return reduce(DataFrame.unionAll, map(lines, READERS)).select("report", entry.alias("entry"), F.when(tab, value).otherwise("").alias("value"))


def compare_saved_reports(spark: SparkSession, saved: str, fresh: str) -> DataFrame:
    """One row per report and entry whose values differ between the runs in the folders ``saved`` and ``fresh``.

    The values of an entry are compared as sorted lists, so neither the order of lines nor their files matter.
    """
    both = report_entries(spark, saved).withColumn("fresh", F.lit(False)).unionAll(report_entries(spark, fresh).withColumn("fresh", F.lit(True)))
    values = lambda of_run: F.sort_array(F.collect_list(F.when(of_run, F.col("value"))))
    return both.groupBy("report", "entry").agg(values(~F.col("fresh")).alias("saved_values"), values(F.col("fresh")).alias("fresh_values")).where("saved_values != fresh_values")
