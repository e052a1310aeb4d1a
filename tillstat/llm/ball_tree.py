"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards of bounded size, each with a ball tree.  No vector in a ball has a higher
inner product with q than q times the centre plus the length of q times the radius, so a ball whose
bound is below the k-th best score so far is skipped.  Queries travel in blocks.  A block first
searches one shard, and the k-th scores found there go with it to all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.llm.components import saved

SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048
LEAF = 256
NO_SCORE = -(1 << 62)


def balls(vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]], np.ndarray, np.ndarray]:
    """Order of the rows, nodes (first row, end, left child, right child; -1 for none), centres and radii."""
    order, nodes, centres, radii = np.arange(len(vectors)), [], [], []

    def build(first: int, end: int) -> int:
        own = vectors[order[first:end]]
        centre = own.mean(axis=0)
        off = np.sqrt(((own - centre) ** 2).sum(axis=1))
        at = len(nodes)
        nodes.append((first, end, -1, -1))
        centres.append(centre)
        radii.append(off.max())
        if end - first > LEAF:
            far = own[np.argmax(off)]
            other = own[np.argmax(((own - far) ** 2).sum(axis=1))]
            middle = (end - first) // 2
            order[first:end] = order[first:end][np.argpartition(own @ (other - far), middle)]
            nodes[at] = (first, end, build(first, first + middle), build(first + middle, end))
        return at

    build(0, len(vectors))
    return order, nodes, np.array(centres), np.array(radii)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query position, id and score of all that can be among the k best, and the k-th scores after the search, given k-th scores `known` from elsewhere.

    `ids` are ascending.  A query does not find its own id.
    """
    order, nodes, centres, radii = balls(vectors)
    # Rounding must not cut off a vector on the very edge of its ball.
    long = np.sqrt((queries**2).sum(axis=1))[:, None]
    spare = 1e-6 * (1 + np.abs(queries).sum(axis=1))[:, None] + 1e-12 * long * np.sqrt((centres**2).sum(axis=1))
    bounds = queries @ centres.T + long * radii * (1 + 1e-9) + spare
    # Floating point sums products exactly up to 2**53; beyond that integers do, but slower.
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] < 2**53
    whole = (queries, vectors) if exact else (queries.astype(np.int64), vectors.astype(np.int64))
    best_score = np.full((len(queries), k), NO_SCORE)
    best_row = np.full((len(queries), k), len(ids))
    waiting = [0]
    while waiting:
        node = waiting.pop()
        first, end, left, right = nodes[node]
        some = np.flatnonzero(bounds[:, node] >= np.maximum(known, best_score[:, -1]))
        if not len(some):
            continue
        if left >= 0:
            waiting += sorted((left, right), key=lambda n: bounds[some, n].sum())
            continue
        rows = np.sort(order[first:end])
        scores = (whole[0][some] @ whole[1][rows].T).astype(np.int64)
        scores[ids[rows] == query_ids[some][:, None]] = NO_SCORE
        scores = np.hstack([best_score[some], scores])
        rows = np.hstack([best_row[some], np.broadcast_to(rows, (len(some), len(rows)))])
        top = np.lexsort((rows, -scores), axis=1)[:, :k]
        best_score[some] = np.take_along_axis(scores, top, axis=1)
        best_row[some] = np.take_along_axis(rows, top, axis=1)
    query, place = np.nonzero((best_score > NO_SCORE) & (best_score >= known[:, None]))
    return query, ids[best_row[query, place]], best_score[query, place], np.maximum(known, best_score[:, -1])


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    data = row["vectors"]
    return ids, np.frombuffer(data, f"i{data[0]}", offset=1).reshape(len(ids), -1).astype(np.float64)


def _packed(numbered: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: its ids in ascending order and its vectors, as the bytes of integers after one byte with their size."""

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = vectors.astype(np.int32 if np.abs(vectors).max(initial=0) < 2**31 else np.int64)
        first = {key: rows[key][0].as_py() for key in keys}
        return pa.Table.from_pylist([first | {"ids": rows["id"].to_numpy().tobytes(), "vectors": bytes([vectors.itemsize]) + vectors.tobytes()}])

    return numbered.groupBy(*keys).applyInArrow(pack, ", ".join(f"{key} long" for key in keys) + ", ids binary, vectors binary")


def _searched(pairs: DataFrame, k: int) -> DataFrame:
    """Per block and shard: what was found, as lists, and the k-th scores so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            ids, vectors = _unpacked(row)
            query_ids, queries = _unpacked({"ids": row["query_ids"], "vectors": row["query_vectors"]})
            known = np.frombuffer(row["known"], np.int64) if row["known"] else np.full(len(queries), NO_SCORE)
            query, found, score, known = search(ids, vectors, query_ids, queries, known, k)
            keys = {key: row[key] for key in ("width", "block", "known")} | {"known": known.tobytes()}
            yield pa.RecordBatch.from_pylist([keys | {"query_id": query_ids[query], "vec_id": found, "score": score}])

    return pairs.mapInArrow(run, "width long, block long, known binary, query_id array<long>, vec_id array<long>, score array<long>")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query its k highest inner products: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    `vectors` has vec_id and vector (array<int> or array<long>, components below 2**53 and scores below 2**62 in size).  Rows with nulls or without
    components take no part, vectors are only compared with those of their length, and of rows with
    one vec_id the one with the greatest vector counts.  Fewer than k others give fewer rows.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull))
    usable = saved(usable.groupBy(F.col("vec_id").alias("id")).agg(F.max("vector").alias("vector"), F.max(is_query).alias("is_query")).withColumn("width", F.size("vector").cast("long")))
    counts = usable.groupBy("width").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"), F.ceil(F.count_if("is_query") / BLOCK_ROWS).alias("blocks"))
    dealt = usable.join(counts, "width")
    shards = saved(_packed(dealt.select("width", F.pmod(F.xxhash64("id"), "shards").alias("shard"), "id", "vector"), ["width", "shard"]))
    blocks = _packed(dealt.where("is_query").select("width", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "id", "vector"), ["width", "block"])
    blocks = saved(blocks.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"}).join(counts, "width").withColumn("home", F.pmod("block", "shards")))

    at_home = blocks.withColumns({"shard": F.col("home"), "known": F.lit(None).cast("binary")})
    first = saved(_searched(at_home.join(shards, ["width", "shard"]).repartition("width", "block"), k))
    elsewhere = blocks.join(first.select("width", "block", "known"), ["width", "block"]).withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    rest = _searched(elsewhere.where("shard != home").repartition("width", "shard", "block").join(shards, ["width", "shard"]), k)

    found = first.union(rest).select(F.inline(F.arrays_zip("query_id", "vec_id", "score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by components scaled to whole 256ths."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) != float("inf")))
    scaled = F.when(finite, F.transform("embedding", lambda x: F.floor(value(x) * 256).cast("long")))
    return top_inner_products(table.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0)
