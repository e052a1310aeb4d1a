"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and their first four and five letters, which also catch inflected
forms; each is hashed to a bucket.  Beside a weight, every term has a small vector, and the product
of two terms' vectors is the weight of both occurring together: an insult may count for more beside
the name of a group.  Only terms whose occurrence depends on the label enter the model.
"""

from __future__ import annotations

import re
import warnings
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.llm.components import saved
from tillstat.llm.words import LONGEST_REMEMBERED, by_bytes, worker_cache

BUCKETS = 1 << 24
#: Labelled documents that the model is fitted to at most, and terms that it has at most.
TRAINING_DOCS = 20_000
TERMS = 4_096
#: Chi-square of a term's dependence on the label from which on it is used.
LEAST_DEPENDENCE = 20.0
FACTORS = 8
EPOCHS = 40
REMEMBERED_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def buckets(word: str) -> tuple[int, ...]:
    terms = {word, f"{word[:4]}*", f"{word[:5]}*"} if len(word) > 4 else {word}
    return tuple(zlib.crc32(t.encode()) % BUCKETS for t in terms)


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # buckets in ascending order
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, places: list[int]) -> float:
        """Probability of label 1 for a text with the terms at these places."""
        v = self.factors[places]
        margin = self.bias + self.weights[places].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v**2).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit to texts given as distinct buckets.

    Without any terms the score is about the share of label 1.  Without any texts, or with as many of
    either label, it is below one half: nothing then tells that a text is toxic.
    """
    rng = np.random.default_rng(seed)
    n, positive = len(texts), float(labels.sum())
    terms = np.unique(np.concatenate([*texts, np.empty(0, np.int64)])).astype(np.int64)
    own = [np.searchsorted(terms, t) for t in texts]
    share = (positive + 0.25) / (n + 1)
    model = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), FACTORS)))
    slopes = [1e-6, np.full(len(terms), 1e-6), np.full((len(terms), FACTORS), 1e-6)]
    if not len(terms):
        return model
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(n), max(1, n // 128)):
            places = np.concatenate([own[i] for i in batch])
            rows = np.repeat(np.arange(len(batch)), [len(own[i]) for i in batch])
            v = model.factors[places]
            sums = np.zeros((len(batch), FACTORS))
            np.add.at(sums, rows, v)
            linear = np.bincount(rows, model.weights[places], len(batch)) - 0.5 * np.bincount(rows, (v**2).sum(axis=1), len(batch))
            margin = model.bias + linear + 0.5 * (sums**2).sum(axis=1)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]
            steps = [error.mean(), np.zeros(len(terms)), np.zeros((len(terms), FACTORS))]
            np.add.at(steps[1], places, error[rows] / len(batch))
            np.add.at(steps[2], places, error[rows, None] * (sums[rows] - v) / len(batch))
            steps[1] += 1e-5 * model.weights
            steps[2] += 1e-4 * model.factors
            for k, step in enumerate(steps):
                slopes[k] = slopes[k] + step**2
            model.bias -= 0.2 * steps[0] / np.sqrt(slopes[0])
            model.weights -= 0.2 * steps[1] / np.sqrt(slopes[1])
            model.factors -= 0.05 * steps[2] / np.sqrt(slopes[2])
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_terms: int = TERMS) -> FactorizationMachine:
    """Fit to the labelled documents, or to TRAINING_DOCS of them chosen by a hash of their id.

    The model has at most `most_terms` terms, those that tell most; a warning says when there were more.

    Documents without an id and labels other than 0 and 1 are left out.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCS)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({b for word in words_of(text or "") for b in buckets(word)}) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label").cast(pa.int32()), pa.array(found, pa.list_(pa.int32()))], names=["id", "label", "terms"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select(F.col("id").cast("long").alias("id"), "label", "text")
    rows = saved(texts.mapInArrow(terms, "id long, label int, terms array<int>"))
    used = F.split(F.lit(",".join(map(str, telling_terms(rows, most_terms)))), ",").try_cast("array<int>")
    found = rows.select("label", F.array_intersect("terms", used).alias("terms")).orderBy("id").collect()
    return fit([np.array(sorted(r["terms"]), dtype=np.int64) for r in found], np.array([r["label"] for r in found], dtype=float))


def telling_terms(rows: DataFrame, most: int = TERMS) -> list[int]:
    """The terms, at most `most`, that depend most on the label, by chi-square over all `rows`."""
    n, positive = rows.agg(F.count("*").cast("double"), F.coalesce(F.sum("label"), F.lit(0)).cast("double")).first()
    counts = rows.select(F.explode("terms").alias("term"), "label").groupBy("term").agg(F.count("*").cast("double").alias("seen"), F.sum("label").alias("toxic"))
    spread = F.col("seen") * (n - F.col("seen")) * positive * (n - positive)
    dependence = F.try_divide(n * (F.col("toxic") * n - F.col("seen") * positive) ** 2, spread)
    telling = counts.where("seen >= 3").withColumn("dependence", dependence).where(F.col("dependence") >= LEAST_DEPENDENCE)
    found = [r["term"] for r in telling.orderBy(F.desc("dependence"), "term").limit(most + 1).collect()]
    if len(found) > most:
        warnings.warn(f"more than {most} terms depend on the label; the model leaves out those that tell least", stacklevel=2)
    return found[:most]


def score_texts(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with the probability of toxicity; a column of that name is replaced.  Null texts score as empty ones."""
    place = {int(b): i for i, b in enumerate(model.terms)}
    version = str(zlib.crc32(model.terms.tobytes()))

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept = worker_cache("toxicity", version)
        for batch in batches:
            found = []
            for texts in by_bytes(batch.to_pylist()):
                if len(kept) > REMEMBERED_WORDS:
                    kept.clear()
                for words in map(words_of, texts):
                    for word in words.difference(kept):
                        kept[word] = tuple(place[b] for b in buckets(word) if b in place)
                    found.append(model.score(sorted({p for word in words for p in kept[word]})))
                    for word in words:
                        if len(word) > LONGEST_REMEMBERED:
                            del kept[word]
            yield pa.array(found, pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(scores, "double")(F.col(text_col)))


def in_training_fold(doc_id):
    """One document in five is held out, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A score for every document from a model that has not seen the labels of one in five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(in_training_fold(F.col("doc_id"))))
    scored = score_texts(docs, model)
    return scored.select("doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without those that are more likely toxic than not."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_texts(docs.select(F.struct("*").alias("doc"), F.col("text")), model).where("score < 0.5").select("doc.*")
