"""Whether a store's customers buy target products more on some weekdays, or only seem to."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import in_categories, store
from tillstat.plans.receipts import RECEIPTS_SQL
from tillstat.sources.tables import PosTables

LEVEL = 0.05


def chi_square_tail(x: float, degrees: int) -> float:
    """Probability that a chi-square variable with ``degrees`` degrees of freedom is at least ``x``."""
    half = x / 2
    if degrees % 2:
        tail, term, first = math.erfc(math.sqrt(half)), math.exp(-half) * math.sqrt(half) / math.gamma(1.5), 1.5
    else:
        tail, term, first = 0.0, math.exp(-half), 1.0
    for i in range(degrees // 2):
        tail += term
        term *= half / (first + i)
    return min(tail, 1.0)


def weekday_effect_on_target(lines: DataFrame, targets: Iterable[str], level: float = LEVEL) -> DataFrame:
    """Per store: a chi-square test that a receipt's weekday says nothing about whether it holds a target product.

    ``significant`` allows for the number of stores tested (Bonferroni), so that with many stores one does not stand
    out by chance alone.  The test needs receipts on several weekdays, with and without target products; else its
    columns are NULL.  Expected counts below 5 (``least_expected``) make ``p_value`` unreliable.

    Receipts are reduced to counts by store and weekday; the test runs on those few rows.
    """
    receipts = lines.groupBy("receipt_id").agg(
        F.min(store()).alias("location"), F.min("weekday").alias("weekday"), F.bool_or(in_categories(targets)).alias("has_target"))
    days = receipts.groupBy("location", "weekday").agg(F.count(F.lit(1)).alias("n"), F.count_if("has_target").alias("hits"))
    of_store = Window.partitionBy("location")
    days = days.withColumns({"all": F.sum("n").over(of_store), "all_hits": F.sum("hits").over(of_store)})
    hits = F.col("n") * F.col("all_hits") / F.col("all")
    others = F.col("n") - hits
    off = F.pow(F.col("hits") - hits, F.lit(2))
    tests = days.groupBy("location").agg(
        F.sum("n").alias("receipts"), F.sum("hits").alias("target_receipts"),
        F.sum(F.try_divide(off, hits) + F.try_divide(off, others)).alias("chi_square"),
        (F.count(F.lit(1)) - 1).cast("int").alias("degrees"), F.min(F.least(hits, others)).alias("least_expected"))
    possible = (F.col("degrees") > 0) & F.col("target_receipts").between(1, F.col("receipts") - 1)

    @F.pandas_udf("double")
    def tail(x: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series([None if math.isnan(v) else chi_square_tail(v, int(d)) for v, d in zip(x, degrees)], dtype="float64")

    tests = tests.withColumns({c: F.when(possible, F.col(c)) for c in ("chi_square", "least_expected")})
    tests = tests.withColumn("p", tail(F.col("chi_square").cast("double"), "degrees"))
    tests = tests.withColumn("p_value", F.when(F.col("p") < 1e-9, 0.0).otherwise(F.col("p")))
    tested = tests.agg(F.count("p_value")).scalar()
    return tests.select(
        "location", "receipts", "target_receipts", "chi_square", "degrees", "p_value", "least_expected",
        F.coalesce(F.col("p_value") * tested < level, F.lit(False)).alias("significant"))


def run_weekday_effect_on_target(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return weekday_effect_on_target(t.receipt_lines, t.targets())


# The statistic as DuckDB SQL, which has no chi-square distribution.
WEEKDAY_EFFECT_SQL = f"""
WITH r AS (SELECT r.*, d.weekday FROM {RECEIPTS_SQL} r JOIN (SELECT receipt_id, min(weekday) AS weekday FROM receipt_lines GROUP BY 1) d
           ON r.receipt_id IS NOT DISTINCT FROM d.receipt_id),
s AS (SELECT location, count(*) AS n, count(*) FILTER (WHERE has_target) AS hits, count(DISTINCT coalesce(weekday, -1)) AS days FROM r GROUP BY 1),
cell AS (SELECT s.*, d.seen, d.n_day * o.share AS expected FROM s
         JOIN (SELECT location, weekday, has_target, n_day, seen FROM
                 (SELECT location, weekday, count(*) AS n_day, count(*) FILTER (WHERE has_target) AS yes FROM r GROUP BY 1, 2),
                 LATERAL (SELECT true AS has_target, yes AS seen UNION ALL SELECT false, n_day - yes)) d ON s.location IS NOT DISTINCT FROM d.location
         JOIN (SELECT location, has_target, CASE WHEN has_target THEN hits / n ELSE 1 - hits / n END AS share
               FROM s, (VALUES (true), (false)) v(has_target)) o ON s.location IS NOT DISTINCT FROM o.location AND d.has_target = o.has_target)
SELECT location, n AS receipts, hits AS target_receipts, CAST(days - 1 AS INTEGER) AS degrees,
       CASE WHEN days > 1 AND hits BETWEEN 1 AND n - 1 THEN sum((seen - expected) ** 2 / nullif(expected, 0)) END AS chi_square,
       CASE WHEN days > 1 AND hits BETWEEN 1 AND n - 1 THEN min(expected) END AS least_expected
FROM cell GROUP BY location, n, hits, days
"""
