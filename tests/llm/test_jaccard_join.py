"""The near-copy join finds what comparing all pairs finds."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from corpus_rows import docs, lower_ascii, made_up_texts, row
from pyspark.sql import functions as F

from tillstat.llm import jaccard_join
from tillstat.llm.components import components


def all_pairs(texts, width, similarity):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= {least[a], least[b]} != {low}
            least[a] = least[b] = low
    return sorted((i, len(sets[i]), least[i]) for i in sets), links


@pytest.mark.parametrize(("width", "similarity"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
@pytest.mark.parametrize(("tile", "searched"), [(2_000_000, 2_000), (300, 3)])
def test_equals_all_pairs(spark, monkeypatch, width, similarity, tile, searched):
    monkeypatch.setattr(jaccard_join, "TILE_GRAMS", tile)
    monkeypatch.setattr(jaccard_join, "SEARCHED_SETS", searched)
    texts = list(enumerate([*made_up_texts(3, 50), None, "", " \n", "É a", "é A"]))
    want, links = all_pairs(texts, width, similarity)
    found = jaccard_join.similar_groups(docs(spark, [row(*t) for t in texts]), width, similarity)
    assert len(links) > 50
    assert sorted(map(tuple, found.drop("class").collect())) == want


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "one two three four five six"
    found = jaccard_join.similar_groups(docs(spark, [row(7, text), row(7, text), row(None, text), row(8, "other words"), row(7, "more words here")]))
    assert sorted(map(str, found.select("doc_id", "component_id").toArrow().to_pylist())) == sorted(
        str({"doc_id": a, "component_id": b}) for a, b in [(7, 7), (7, 7), (None, 7), (8, 8), (7, 7)]
    )
    assert jaccard_join.similar_groups(docs(spark, [])).count() == 0


def test_one_of_each_group_stays(spark, tmp_path):
    base = " ".join(f"w{i}" for i in range(100))
    kept = jaccard_join.keep_one_of_each_group(spark, docs(spark, [row(3, base), row(5, base + " end"), row(9, "clean text"), row(None, None)]), str(tmp_path))
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["3", "9", "None"]
    assert kept.columns == docs(spark, []).columns


def test_repeated_and_missing_ids_are_decided_by_row(spark, tmp_path):
    base = " ".join(f"w{i}" for i in range(100))
    rows = [row(3, base), row(5, base + " end"), row(5, "a text of its own"), row(None, base), row(6, "said twice"), row(6, "said twice", "t"), row(6, "said twice")]
    rows += [row(None, "no id"), row(None, "no id"), row(None, ""), row(None, "")]
    kept = jaccard_join.keep_one_of_each_group(spark, docs(spark, rows), str(tmp_path)).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted(
        [(3, base), (5, "a text of its own"), (6, "said twice"), (None, "no id"), (None, ""), (None, "")], key=str
    )


def test_slices_of_many_sets_are_not_searched(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SEARCHED_SETS", 3)
    rows = [(1, c) for c in range(10, 20)] + [(2, 10), (2, 30), (3, 40), (4, 10), (4, 30), (5, 11), (5, 12), (5, 13)]
    for batch in ("1", "4", "100"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        links, few = jaccard_join.shared_slices(spark.createDataFrame(rows, "slice long, class long"))
        assert sorted(map(tuple, links.collect())) == [(10, c) for c in range(11, 20)]
        groups = {}
        for r in few.collect():
            groups.setdefault(r["slice"], set()).add(r["class"])
        assert sorted(map(sorted, groups.values())) == [[10, 30], [11, 12, 13]]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_similar_sets_emit_a_common_slice():
    rng = np.random.default_rng(5)
    similarity = Fraction(9, 10)
    for size in (9, 17, 31, 64, 100, 700):
        for _ in range(50):
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            b = np.delete(a, rng.choice(len(a), len(a) // 10, replace=False))
            lists = [jaccard_join.slice_hashes(x, similarity) for x in (a, b)]
            every = np.unique(np.concatenate([k for some in lists for k in some]))
            for common in (every[:0], rng.choice(every, len(every) // 3), every):
                emitted = [set(jaccard_join.chosen_slices(k, len(x), similarity, common)) for k, x in zip(lists, (a, b))]
                assert emitted[0] & emitted[1]


def test_a_line_that_many_texts_share_makes_no_large_neighbourhood(spark, monkeypatch):
    r = random.Random(14)
    words = [f"w{i}" for i in range(5000)]
    notice = " ".join(f"notice{i}" for i in range(13))
    texts = [" ".join([notice, *(r.choice(words) for _ in range(r.randint(30, 200)))]) for _ in range(6000)]
    texts += [t + " end" for t in texts[:50]]
    areas = []
    search = jaccard_join._tiled
    monkeypatch.setattr(jaccard_join, "SEARCHED_SETS", 300)
    monkeypatch.setattr(jaccard_join, "_tiled", lambda members: areas.append(members.groupBy("area").count().agg(F.max("count")).first()[0]) or search(members))
    found = jaccard_join.similar_groups(docs(spark, [row(i, t) for i, t in enumerate(texts)])).where("component_id != doc_id").select("component_id", "doc_id").collect()
    assert sorted(map(tuple, found)) == [(i, 6000 + i) for i in range(50)]
    assert areas[0] < 10


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id AS x", "id - 1 AS y")
    assert {r["component"] for r in components(edges).collect()} == {0}
    assert components(edges).count() == 199
