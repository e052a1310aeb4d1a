"""Barcodes that a store lacks and would probably sell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import store
from tillstat.session import work_root
from tillstat.sources.tables import PosTables


def _best_of_task(stores: np.ndarray, k: int):
    """From items with their factors and sellers: for each store the k best of the task's items that it does not sell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, items = np.full((len(stores), 0), -np.inf), np.empty((len(stores), 0), np.int64)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                new = stores @ np.stack(part.column("features").to_numpy(zero_copy_only=False)).T.astype(float)
                for i, sellers in enumerate(part.column("sellers").to_pylist()):
                    new[sellers, i] = -np.inf
                scores = np.hstack([scores, new])
                items = np.hstack([items, np.broadcast_to(part.column("item").to_numpy(), new.shape)])
                best = np.lexsort((items, -scores))[:, :k]
                scores, items = np.take_along_axis(scores, best, 1), np.take_along_axis(items, best, 1)
        row, place = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(items[row, place]), pa.array(scores[row, place])], names=["store", "item", "score"])

    return run


def items_for_store(lines: DataFrame, k: int = 20, factors: int = 16, seed: int = 2003) -> DataFrame:
    """Per store the ``k`` barcodes that suit it best among those it does not sell: location, rank, jan_code, score.

    Stores and barcodes get factors from a factorisation of who sells what, weighted by units; the score is their
    product.  The factors of all stores, a few numbers each, go to every task, and each task
    keeps only its best ``k`` per store, so the table of all pairs is never built.
    """
    work_root(lines.sparkSession)
    sold = lines.where("quantity > 0").groupBy(store(), "jan_code").agg(F.log1p(F.sum("quantity")).alias("weight")).checkpoint()
    if sold.isEmpty():
        return sold.select("location", F.lit(0).alias("rank"), "jan_code", F.col("weight").alias("score"))
    names = StringIndexer(inputCols=["location", "jan_code"], outputCols=["store", "item"], stringOrderType="alphabetAsc", handleInvalid="keep").fit(sold)
    numbered = names.transform(sold).select("location", "jan_code", F.col("store").cast("int").alias("store"), F.col("item").cast("int").alias("item"), "weight").checkpoint()
    model = ALS(rank=factors, maxIter=10, regParam=0.1, alpha=10.0, implicitPrefs=True, userCol="store", itemCol="item", ratingCol="weight", seed=seed).fit(numbered)

    of_stores = {r["id"]: r["features"] for r in model.userFactors.collect()}
    stores = np.array([of_stores.get(i, [0.0] * factors) for i in range(max(of_stores) + 1)], dtype=float)
    sellers = numbered.groupBy("item").agg(F.collect_list("store").alias("sellers"))
    items = model.itemFactors.select(F.col("id").alias("item"), "features").join(sellers, "item").select(F.col("item").cast("long").alias("item"), "features", "sellers")
    scored = items.mapInArrow(_best_of_task(stores, k), "store long, item long, score double")
    best = Window.partitionBy("store").orderBy(F.desc("score"), "item")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(numbered.select("store", "location").distinct(), "store").join(numbered.select("item", "jan_code").distinct(), "item").select("location", "rank", "jan_code", "score")


def run_items_for_store(spark: SparkSession, root: str) -> DataFrame:
    return items_for_store(PosTables(spark, root).receipt_lines)
