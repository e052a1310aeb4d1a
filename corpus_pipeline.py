"""Prepares a corpus of documents for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents that contain benchmark
texts go, sources are mixed to their target weights, and every document gets its shard.  Each stage's result
is written as a table in the shared folder and read by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstat.llm.contamination import without_benchmark_texts
from tillstat.llm.jaccard_join import keep_one_of_each_group
from tillstat.llm.mixing import mix_sources
from tillstat.llm.sharding import place_in_shards
from tillstat.llm.toxicity import without_toxic_texts
from tillstat.session import work_path

STAGES = [
    ("toxicity", without_toxic_texts),
    ("near_copies", keep_one_of_each_group),
    ("benchmark_texts", without_benchmark_texts),
    ("source_mix", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of `sf_dir` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
