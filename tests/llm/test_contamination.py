"""Benchmark windows are found where a plain scan finds them."""

from __future__ import annotations

import random
import re

from corpus_rows import docs, lower_ascii, row

from tillstat.llm.contamination import contamination, without_benchmark_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def scan(texts, items):
    windows = {}
    for i, text in items:
        words = WORD.findall(lower_ascii(text))
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(i))
    out = []
    for i, text in texts:
        words, hit, found = WORD.findall(lower_ascii(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= owners
        out.append((i, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_equals_plain_scan(spark):
    r = random.Random(1)
    words = ["a", "b", "É", "é", "K", "k", "x1", "Zz"]  # the Kelvin sign lower-cases to k, but only A-Z count
    texts = [(i, r.choice([" ", ", "]).join(r.choice(words) for _ in range(r.choice([0, 3, 9, 10, 11, 30, 80])))) for i in range(200)] + [(999, None), (None, "a b"), (5, "a b")]
    items = [(1, "a b"), (2, "É"), (4, None), (5, ""), (6, "a b x1 zz")] + [(8 + i, texts[i][1]) for i in range(0, 60, 5)]
    found = contamination(docs(spark, [row(*t) for t in texts]), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((x["doc_id"], x["n_words"], x["n_hit"], x["items"]) for x in found.collect()), key=str) == scan(texts, items)


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = docs(spark, [row(1, f"so {item}"), row(1, f"so {item}"), row(2, "clean"), row(2, "clean"), row(3, None)])
    kept = without_benchmark_texts(spark, table, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 2, 3]
    assert kept.columns == table.columns
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in contamination(table, none).collect()] == [0] * 5
    assert contamination(docs(spark, []), none).count() == 0
