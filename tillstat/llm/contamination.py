"""Documents that contain passages of benchmark texts.

A benchmark text is cut into windows of ten words.  A document word is hit if it lies in an
occurrence of a window.  Any window of ten words holds a run of five words that starts at a
multiple of six, so only every sixth run of a document is looked up in the hash set of all
benchmark runs; where one is known, the words around it are compared with the windows.
Everything runs in SQL expressions, and the documents are read once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.llm.components import measured

WINDOW = 10
#: Benchmark runs that are sent to every executor at most (8 bytes each); more are joined by a shuffle.
MOST_BROADCAST_RUNS = 2_000_000
#: Between words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _run_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.lower(F.array_join(F.slice(words, start + 1, length), " ")))


def _exact(words: Column) -> Column:
    """Words joined by spaces, with only A-Z lower-cased."""
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def _run_and_step(length: int) -> tuple[int, int]:
    """Lengths r and s such that any window of `length` words holds a run of r words that starts at a multiple of s."""
    run = (length + 1) // 2
    return run, length - run + 1


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the benchmark texts: words (joined), length, runs (hashes) and items (ids as strings).

    A text of fewer words than `window` is one window; one without words has none.
    """
    words = benchmark.select(F.col(id_col).cast("string").alias("item"), _words(F.col(text_col)).alias("w")).where("size(w) > 0")
    cut = words.select("item", F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0))), lambda i: F.slice("w", i + 1, window))).alias("w"))
    lengths = cut.select("item", "w", _exact(F.col("w")).alias("words"), F.size("w").alias("length"))
    runs = F.lit(None).cast("array<bigint>")
    for length in range(1, window + 1):
        run, step = _run_and_step(length)
        runs = F.when(F.col("length") == length, F.array(*(_run_hash(F.col("w"), F.lit(i), run) for i in range(step)))).otherwise(runs)
    return lengths.groupBy("words", "length").agg(F.first(runs).alias("runs"), F.collect_set("item").alias("items"))


def _looked_up(words: Column, length: int) -> Column:
    """One entry per run to look up: its hash, where it starts, and the words that a window around it can span."""
    run, step = _run_and_step(length)

    def entry(p: Column) -> Column:
        start = F.greatest(p - (step - 1), F.lit(0))
        return F.struct(_run_hash(words, p, run).alias("run"), F.lit(length).alias("length"), start.alias("start"), F.slice(words, start + 1, p - start + length).alias("around"))

    return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(0), F.size(words) - run, F.lit(step)), entry)).otherwise(F.array())


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, text_hash, n_words, n_hit, items (ids of texts with occurring windows, sorted as strings).

    Null and wordless texts have no words and no hits; an empty benchmark hits nothing.
    Repeated rows stay repeated.
    """
    windows = benchmark_windows(benchmark, window)
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # at most `window` values
    known = windows.select(F.explode("runs").alias("run")).distinct()
    known = F.broadcast(known) if known.count() <= MOST_BROADCAST_RUNS else known

    row = F.struct(F.lit(None).cast("bigint").alias("run"), F.lit(0).alias("length"), F.lit(-1).alias("start"), F.lit(None).cast("array<string>").alias("around"))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("text_hash"), F.coalesce(_words(F.col(text_col)), F.array().cast("array<string>")).alias("w"))
    entries = words.select("id", "text_hash", F.size("w").alias("n_words"), F.explode(F.concat(F.array(row), *(_looked_up(F.col("w"), n) for n in sorted(lengths)))).alias("e"))
    near = entries.select("id", "text_hash", "n_words", "e.*").join(known.withColumn("known", F.lit(True)), "run", "left").where("known or start < 0")

    spans = F.transform(
        F.sequence(F.lit(0), F.size("around") - F.col("length")),
        lambda i: F.struct((F.col("start") + i).alias("start"), _exact(F.slice("around", i + 1, F.col("length"))).alias("words")),
    )
    spans = F.when((F.col("start") >= 0) & (F.size("around") >= F.col("length")), spans).when(F.col("start") < 0, F.array(F.struct(F.col("start"), F.lit(None).cast("string").alias("words"))))
    found = near.select("id", "text_hash", "n_words", "length", F.explode(spans).alias("s")).select("id", "text_hash", "n_words", "length", "s.*")
    found = found.join(windows.select("words", "length", "items"), ["words", "length"], "left").where("items is not null or start < 0")

    hits = F.array_sort(F.collect_set(F.when(F.col("start") >= 0, F.struct("start", "length"))))
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["upto"], h["start"] + h["length"]).alias("upto"),
            (a["n"] + F.greatest(h["start"] + h["length"] - F.greatest(a["upto"], h["start"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )
    per_text = found.groupBy("id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(F.col("start") < 0, True)).alias("rows"),
        hits.alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return per_text.select(
        F.col("id").alias(id_col), "text_hash", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"), "items",
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy"),
    ).drop("copy")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in how many of its texts."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without those that contain a benchmark window."""
    found = measured(contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0").select("text_hash").distinct())
    return docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("text_hash")).join(found, "text_hash", "left_anti").select("doc.*")
