"""Receipt-level analyses: one row per receipt, basket sizes, receipt revenue
percentiles, buyer segments and a reproducible receipt sample.

A receipt is a distinct ``receipt_id``.  Reducing lines to receipts is one
grouped aggregate with a map-side partial step, so even a receipt id that
holds a large part of all lines is summed in pieces before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.functions.columns import amount, calendar_date, in_categories, ratio, store
from tillstat.plans.sql_parts import LINES_SQL
from tillstat.sources.tables import PosTables


def receipt_summary(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Store, first valid date, first hour, lines, units, revenue, stored total
    and target presence of every receipt."""
    return lines.groupBy("receipt_id").agg(
        F.min(store()).alias("location"),
        F.min(calendar_date()).alias("sale_date"),
        F.min("hour").alias("hour"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(amount()).alias("amount"),
        F.sum("total_price").alias("stored_total"),
        F.bool_or(in_categories(targets)).alias("has_target"),
    )


def run_receipt_summary(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return receipt_summary(t.receipt_lines, t.targets())


RECEIPTS_SQL = f"""(SELECT receipt_id, min(store) AS location, min(sale_date) AS sale_date, min(hour) AS hour,
  count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS BIGINT) AS amount,
  CAST(sum(total_price) AS BIGINT) AS stored_total, bool_or(is_target) AS has_target
  FROM {LINES_SQL} GROUP BY receipt_id)"""

RECEIPT_SUMMARY_SQL = f"SELECT * FROM {RECEIPTS_SQL}"


def receipt_amounts(lines: DataFrame) -> DataFrame:
    """(receipt_id, location, sale_date, lines, amount): the receipt columns the
    basket and percentile analyses need, without the target flag."""
    return lines.groupBy("receipt_id").agg(
        F.min(store()).alias("location"),
        F.min(calendar_date()).alias("sale_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(amount()).alias("amount"),
    )


def basket_size_by_store_day(lines: DataFrame) -> DataFrame:
    return (
        receipt_amounts(lines)
        .where(F.col("sale_date").isNotNull())
        .groupBy("location", "sale_date")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("lines").alias("lines"),
             F.sum("amount").alias("amount"), F.max("lines").alias("max_lines"))
        .withColumn("lines_per_receipt", ratio("lines", "receipts"))
        .withColumn("amount_per_receipt", ratio("amount", "receipts"))
    )


def run_basket_size_by_store_day(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_by_store_day(PosTables(spark, root).receipt_lines)


BASKET_SIZE_BY_STORE_DAY_SQL = f"""
SELECT location, sale_date, count(*) AS receipts, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(amount) AS BIGINT) AS amount, sum(lines) / count(*) AS lines_per_receipt,
       sum(amount) / count(*) AS amount_per_receipt, max(lines) AS max_lines
FROM {RECEIPTS_SQL} WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""


def median_receipt_amount_by_store(lines: DataFrame) -> DataFrame:
    """Exact quartiles of receipt revenue per store, interpolated between
    closest ranks.  ``percentile`` keeps one counter per distinct amount and
    merges partial results, so a store's receipts are never gathered as a list."""
    q = F.percentile("amount", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        receipt_amounts(lines)
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("receipts"), q.alias("_q"),
             F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
        .select("location", "receipts", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("p75"), "min_amount", "max_amount")
    )


def run_median_receipt_amount_by_store(spark: SparkSession, root: str) -> DataFrame:
    return median_receipt_amount_by_store(PosTables(spark, root).receipt_lines)


MEDIAN_RECEIPT_AMOUNT_BY_STORE_SQL = f"""
SELECT location, count(*) AS receipts, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS median,
       quantile_cont(amount, 0.75) AS p75, min(amount) AS min_amount, max(amount) AS max_amount
FROM {RECEIPTS_SQL} GROUP BY 1
"""


def buyer_segment_target_share(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Per buyer sex and age code (NULL as its own code): receipts with a line
    in the segment, and those among them with a target line in the segment."""
    per_receipt = lines.groupBy("buyer_sex", "buyer_age", "receipt_id").agg(
        F.bool_or(in_categories(targets)).alias("t"))
    return (
        per_receipt.groupBy("buyer_sex", "buyer_age")
        .agg(F.count(F.lit(1)).alias("receipts"), F.count_if("t").alias("target_receipts"))
        .withColumn("share", ratio("target_receipts", "receipts"))
    )


def run_buyer_segment_target_share(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return buyer_segment_target_share(t.receipt_lines, t.targets())


BUYER_SEGMENT_TARGET_SHARE_SQL = f"""
SELECT buyer_sex, buyer_age, count(*) AS receipts, count(*) FILTER (WHERE t) AS target_receipts,
       count(*) FILTER (WHERE t) / count(*) AS share
FROM (SELECT buyer_sex, buyer_age, receipt_id, bool_or(is_target) AS t FROM {LINES_SQL} GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""


def uniform_by_key(key: str | Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the key and the seed."""
    k = F.col(key) if isinstance(key, str) else key
    bits = F.xxhash64(F.lit(seed), k).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def receipt_sample_by_store(lines: DataFrame, fraction: float = 0.01, seed: int = 2003) -> DataFrame:
    """Each receipt kept or dropped as a whole with probability ``fraction``.

    The draw is a hash of the receipt id and the seed, so it is reproducible
    and is taken on the lines *before* grouping: only the sampled receipts
    are aggregated and shuffled.
    """
    return (
        lines.where(uniform_by_key("receipt_id", seed) < fraction)
        .groupBy("receipt_id")
        .agg(F.min(store()).alias("location"), F.count(F.lit(1)).alias("lines"),
             F.sum(amount()).alias("amount"))
    )


def run_receipt_sample_by_store(spark: SparkSession, root: str) -> DataFrame:
    return receipt_sample_by_store(PosTables(spark, root).receipt_lines)
