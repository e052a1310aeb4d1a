"""Market-basket analysis over product categories: pair co-occurrence with
support, confidence and lift; frequent category sets of any size; and
association rules between them.

A receipt's basket is its set of distinct exact category names, built by one
grouped aggregate on ``receipt_id`` (deduplicated map-side, so a basket holds
at most one entry per category however many lines the receipt has).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.operators.cooccurrence import cooccurrence_counts
from tillstat.sources.tables import PosTables


def category_baskets(lines: DataFrame) -> DataFrame:
    """(receipt_id, items): the distinct categories of each receipt."""
    return lines.groupBy("receipt_id").agg(F.collect_set("category_name").alias("items"))


def category_pair_cooccurrence(lines: DataFrame) -> DataFrame:
    counts = cooccurrence_counts(category_baskets(lines))
    n = counts.where(F.col("item_a").isNull()).agg(F.sum("both")).scalar()
    singles = counts.where(F.col("item_a").isNotNull() & (F.col("item_a") == F.col("item_b")))
    single_a = singles.select(F.col("item_a").alias("category_a"), F.col("both").alias("receipts_a"))
    single_b = singles.select(F.col("item_a").alias("category_b"), F.col("both").alias("receipts_b"))
    pairs = counts.where(F.col("item_a") < F.col("item_b")).select(
        F.col("item_a").alias("category_a"), F.col("item_b").alias("category_b"), "both")
    return (
        pairs.join(single_a, "category_a").join(single_b, "category_b")
        .select("category_a", "category_b", "both", "receipts_a", "receipts_b",
                (F.col("both") / n).alias("support"),
                (F.col("both") / F.col("receipts_a")).alias("confidence_ab"),
                (F.col("both") / F.col("receipts_b")).alias("confidence_ba"),
                ((F.col("both") * n) / (F.col("receipts_a") * F.col("receipts_b"))).alias("lift"))
    )


def run_category_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return category_pair_cooccurrence(PosTables(spark, root).receipt_lines)


CATEGORY_PAIR_COOCCURRENCE_SQL = """
WITH b AS (SELECT DISTINCT receipt_id, category_name FROM receipt_lines),
n AS (SELECT count(DISTINCT receipt_id) AS n FROM b),
c AS (SELECT category_name, count(*) AS r FROM b GROUP BY 1),
p AS (SELECT x.category_name AS category_a, y.category_name AS category_b, count(*) AS k
      FROM b x JOIN b y ON x.receipt_id = y.receipt_id AND x.category_name < y.category_name GROUP BY 1, 2)
SELECT category_a, category_b, k AS "both", ca.r AS receipts_a, cb.r AS receipts_b, k / n AS support,
       k / ca.r AS confidence_ab, k / cb.r AS confidence_ba, k * n / (ca.r * cb.r) AS lift
FROM p JOIN c ca ON ca.category_name = category_a JOIN c cb ON cb.category_name = category_b, n
"""


def _fp_model(baskets: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)


def frequent_category_sets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every category set held by at least ``min_support`` of all receipts
    (parallel FP-growth), with its receipts and support."""
    baskets = category_baskets(lines)
    n = baskets.agg(F.count(F.lit(1))).scalar()
    sets = _fp_model(baskets, min_support, 0.0).freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"),
        F.col("freq").alias("receipts"), (F.col("freq") / n).alias("support"))


def run_frequent_category_sets(spark: SparkSession, root: str) -> DataFrame:
    return frequent_category_sets(PosTables(spark, root).receipt_lines)


def association_rules_categories(lines: DataFrame, min_support: float = 0.01,
                                 min_confidence: float = 0.3) -> DataFrame:
    """Rules 'receipts holding the antecedent categories also hold the
    consequent', from the frequent sets, with support, confidence and lift."""
    rules = _fp_model(category_baskets(lines), min_support, min_confidence).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        "support", "confidence", "lift")


def run_association_rules_categories(spark: SparkSession, root: str) -> DataFrame:
    return association_rules_categories(PosTables(spark, root).receipt_lines)
