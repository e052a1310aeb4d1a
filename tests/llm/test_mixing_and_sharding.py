"""Sources reach their targets; shards are even and stable."""

from __future__ import annotations

from collections import Counter

import pytest
from corpus_rows import docs, row
from pyspark.sql import functions as F

from tillstat.llm.mixing import mix, mix_sources
from tillstat.llm.sharding import assign_shards, fill_table


def test_targets_and_words_taken(spark):
    # Source a is small and stops at twice its size; the rest of its share goes to the others.
    rows = [row(i, "w " * (1 + i % 7), source) for source, n, first in (("a", 40, 0), ("b", 400, 1000), ("c", 800, 2000), (None, 200, 5000)) for i in range(first, first + n)]
    table = docs(spark, rows)
    taken, size, target = Counter(), Counter(), {}
    for r in mix(table).collect():
        words = len((r["doc"]["text"] or "").split())
        size[r["doc"]["source"]] += words
        taken[r["doc"]["source"]] += words * r["copies"]
        target[r["doc"]["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    full = {s for s in size if abs(target[s] - 2 * size[s]) < 1e-6}
    assert "a" in full
    assert len({round(target[s] / weights[s], 6) for s in size if s not in full}) == 1
    assert all(abs(taken[s] - target[s]) <= 7 for s in size)
    assert sorted(map(str, mix(table).collect())) == sorted(map(str, mix(table.repartition(5)).collect()))


def test_chances_follow_the_weights_of_documents(spark):
    """One source, 1.5 times its size: a copy each, and half of the words again by chance."""
    weights = [1, 2, 4, 16]
    rows = [row(i, "w " * (1 + i // 4 % 5)) for i in range(4000)]
    table = docs(spark, rows).withColumn("size", F.element_at(F.array(*map(F.lit, weights)), (F.col("doc_id") % 4 + 1).cast("int")))
    low, high = 0.0, 1.0
    for _ in range(60):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(1, level * w) for w in weights) < 2 else (low, level)
    more, seeds = Counter(), 3
    for seed in range(seeds):
        found = mix(table, seed=seed, doc_weight=F.col("size")).select("doc.doc_id", F.length("doc.text").alias("n"), "copies").collect()
        assert abs(sum(r["n"] // 2 * r["copies"] for r in found) - 1.5 * 12_000) <= 5
        more.update({i: sum(r["copies"] - 1 for r in found if r["doc_id"] % 4 == i) for i in range(4)})
    assert all(abs(more[i] / (1000 * seeds) - min(1, level * w)) < 0.04 for i, w in enumerate(weights))


def test_unusable_weights_count_as_the_least(spark):
    table = docs(spark, [row(i, "a b") for i in range(200)])
    odd = F.when(F.col("doc_id") < 50, F.lit(None)).when(F.col("doc_id") < 100, F.lit(float("nan"))).when(F.col("doc_id") < 150, -1.0).otherwise(0.0)
    assert abs(sum(2 * r["copies"] for r in mix(table, doc_weight=odd).collect()) - 600) <= 2


def test_mix_of_odd_rows(spark):
    table = docs(spark, [row(1, None), row(None, "a b"), row(2, ""), row(3, "a"), row(3, "a")])
    out = mix_sources(spark, table, "")
    assert out.columns == table.columns
    assert mix(docs(spark, [])).count() == 0


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    table = docs(spark, [row(None, f"t{i} word", source) for source in "abc" for i in range(300)])
    taken, target = Counter(), {}
    for r in mix(table).collect():
        taken[r["doc"]["source"]] += 2 * r["copies"]
        target[r["doc"]["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)


def test_table_is_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    full, less = fill_table(names, 10_007), fill_table(names[:-1], 10_007)
    counts = Counter(full)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != 19)
    assert moved < 0.1 * len(full)
    with pytest.raises(ValueError, match="prime"):
        fill_table(names, 100)


def test_every_row_gets_a_shard(spark):
    table = docs(spark, [row(i, "x") for i in range(2000)] + [row(None, f"t{i}") for i in range(100)] + [row(5, "x")])
    placed = assign_shards(table, ["a", "b", "c"]).collect()
    assert len(placed) == 2101
    assert min(Counter(r["shard"] for r in placed).values()) > 500
    assert len({r["shard"] for r in placed if r["doc_id"] == 5}) == 1
    assert assign_shards(docs(spark, [])).count() == 0
