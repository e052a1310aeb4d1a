"""Feed files that the till register says are owed, checked against those delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.sources.tables import PosTables

FIRST_MONTH, LAST_MONTH = "2003-01", "2003-12"


def owed_files(tills: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """``tills`` with one row per month from ``first`` to ``last`` (yyyy-MM) for which a till owes its file.

    A till owes the file ``yyyy-MM/<till_file>`` for every month in which it was in
    service on any day.  An unknown first or last day in service sets no bound.
    """
    months = F.sequence(F.to_date(F.lit(f"{first}-01")), F.to_date(F.lit(f"{last}-01")), F.expr("INTERVAL 1 MONTH"))
    in_service = F.greatest("installed_on", "month_start") <= F.least("retired_on", F.last_day("month_start"))
    owed = tills.withColumn("month_start", F.explode(months)).where(in_service)
    return owed.withColumn("file_name", F.concat(F.date_format("month_start", "yyyy-MM"), F.lit("/"), "till_file"))


def missing_deliveries(tills: DataFrame, feed: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """One row per till and month (``first`` to ``last``, as yyyy-MM) whose file never arrived.

    ``last_delivered`` is the latest earlier month whose file of that till arrived.
    The feed is reduced to one list of months per till file before the join.
    """
    month_start = F.col("month_start")
    month = F.expr("try_cast(concat(substr(file_name, 1, 7), '-01') AS date)")
    arrived = (
        feed.select("file_name").distinct()
        .where(F.col("file_name").rlike("^[0-9]{4}-[0-9]{2}/"))
        .groupBy(F.expr("substr(file_name, 9)").alias("till_file"))
        .agg(F.collect_set(month).alias("months"))
    )
    months_of_till = F.coalesce("months", F.array().cast("array<date>"))
    return (
        owed_files(tills, first, last).join(arrived, "till_file", "left")
        .where(~F.array_contains(months_of_till, month_start))
        .select("till_id", "month_start", "location", "file_name",
                F.array_max(F.filter(months_of_till, lambda m: m < month_start)).alias("last_delivered"))
    )


def run_missing_deliveries(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return missing_deliveries(t.table("tills"), t.pos_feed)


MISSING_DELIVERIES_SQL = f"""
WITH months AS (SELECT CAST(m AS DATE) AS month_start
                FROM generate_series(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-01', INTERVAL 1 MONTH) t(m)),
files AS (SELECT DISTINCT file_name FROM pos_feed)
SELECT t.till_id, m.month_start, t.location, strftime(m.month_start, '%Y-%m') || '/' || t.till_file AS file_name,
       (SELECT max(TRY_CAST(substr(f.file_name, 1, 7) || '-01' AS DATE)) FROM files f
        WHERE substr(f.file_name, 8) = '/' || t.till_file
          AND TRY_CAST(substr(f.file_name, 1, 7) || '-01' AS DATE) < m.month_start) AS last_delivered
FROM tills t CROSS JOIN months m
WHERE (t.installed_on IS NULL OR t.installed_on <= last_day(m.month_start))
  AND (t.retired_on IS NULL OR t.retired_on >= m.month_start)
  AND coalesce(t.installed_on <= t.retired_on, true)
  AND strftime(m.month_start, '%Y-%m') || '/' || t.till_file NOT IN (SELECT file_name FROM files)
"""
