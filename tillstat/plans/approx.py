"""Approximate answers in bounded memory: distinct receipts and barcodes,
receipt-revenue percentiles, and the barcodes that carry the most units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.functions.columns import calendar_date, store
from tillstat.operators.sketches import approx_distinct, heavy_hitter_summaries
from tillstat.plans.receipts import receipt_amounts
from tillstat.sources.tables import PosTables


def approx_distinct_receipts_by_store_day(lines: DataFrame) -> DataFrame:
    return (
        lines.select(store(), calendar_date().alias("sale_date"), "receipt_id")
        .where(F.col("sale_date").isNotNull())
        .groupBy("location", "sale_date")
        .agg(approx_distinct("receipt_id").alias("receipts_estimate"))
    )


def run_approx_distinct_receipts_by_store_day(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_receipts_by_store_day(PosTables(spark, root).receipt_lines)


def approx_distinct_items_by_store(lines: DataFrame) -> DataFrame:
    return lines.groupBy(store()).agg(approx_distinct("jan_code").alias("items_estimate"))


def run_approx_distinct_items_by_store(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_items_by_store(PosTables(spark, root).receipt_lines)


def approx_receipt_amount_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of receipt revenue per store from a
    mergeable quantile summary (rank error about 1/accuracy of the count);
    each returned value is the amount of an actual receipt."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        receipt_amounts(lines)
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("receipts"), q.alias("_q"))
        .select("location", "receipts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def run_approx_receipt_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_receipt_amount_quantiles(PosTables(spark, root).receipt_lines)


def approx_top_items(lines: DataFrame, min_share: float = 0.005, error: float = 0.0005) -> DataFrame:
    """Barcodes whose share of all units sold (positive quantities) is at
    least ``min_share``, with estimated units, in one pass over the lines.

    Per-task Misra-Gries summaries with 1/error counters are summed per
    barcode; an estimate is low by at most error*U, U the total units.  A
    barcode is reported when its estimate reaches (min_share - error)*U, so
    every barcode at or above min_share is found and none below
    min_share - 2*error is.  U comes from the same summaries as a scalar
    subquery.  Call it with the session's checkpoint folder set.
    """
    counters = int(round(1.0 / error))
    # The summaries (at most counters + 1 rows per task) are written to the
    # checkpoint folder once and read twice: for the total and for the keys.
    summaries = heavy_hitter_summaries(
        lines.where(F.col("quantity") > 0), "jan_code", "quantity", counters).checkpoint(eager=True)
    total = summaries.where(F.col("k").isNull()).agg(F.sum("w")).scalar()
    merged = summaries.where(F.col("k").isNotNull()).groupBy("k").agg(F.sum("w").alias("units_estimate"))
    return merged.where(F.col("units_estimate") >= F.lit(min_share - error) * total).select(
        F.col("k").alias("jan_code"), "units_estimate")


def run_approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_items(PosTables(spark, root).receipt_lines)
