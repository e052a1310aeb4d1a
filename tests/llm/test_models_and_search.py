"""Toxicity, main text, inner-product search and revisits on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import time

import numpy as np
import pytest
from corpus_rows import docs, row
from pyspark.sql import functions as F

from tillstat.llm import ball_tree, main_text, toxicity
from tillstat.llm.page_tree import parse
from tillstat.llm.revisits import _asked_for, resolve_revisits


def test_toxicity_learns_pairs_of_terms(spark):
    # Made up: "grubby" and "tribe" are harmless alone and toxic together; "scoundrel" always is.
    r = random.Random(4)
    rows, labels = [], []
    for i in range(1500):
        words = [f"n{r.choice('abcdefgh')}{r.choice('abcdefgh')}" for _ in range(20)]
        extra = [w for w, p in (("grubby", 0.4), ("tribe", 0.4), ("scoundrel", 0.1)) if r.random() < p]
        rows.append(row(i, " ".join(words + extra).upper() if i % 5 == 0 else " ".join(extra + words)))
        labels.append((i, int("scoundrel" in extra or {"grubby", "tribe"} <= set(extra))))
    table = docs(spark, rows)
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(table, truth.where("doc_id % 3 > 0"))
    scored = toxicity.score_texts(table, model).join(truth, "doc_id").where("doc_id % 3 = 0").collect()
    assert np.mean([(x["score"] >= 0.5) == x["toxic"] for x in scored]) > 0.97
    odd = toxicity.score_texts(docs(spark, [row(1, None), row(2, ""), row(None, "x" * 100_000)]), model).collect()
    assert odd[0]["score"] == odd[1]["score"] < 0.5
    assert toxicity.score_texts(docs(spark, []), toxicity.train(docs(spark, []), truth)).count() == 0


def test_without_matching_labels_all_documents_stay(spark, tmp_path):
    table = docs(spark, [row(i, f"text {i}") for i in range(5)])
    for name, labels in (("none", []), ("others", [(70, 1), (71, 0)]), ("even", [(1, 1), (2, 0)])):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert toxicity.without_toxic_texts(spark, table, f"{tmp_path}/{name}").count() == 5, name


def test_main_text(spark):
    part = lambda name, tag, kind, inner: f'<{tag} class="{kind}" data-part="{name}">{inner}</{tag}>'
    r = random.Random(5)
    words = lambda n: " ".join(r.choice(["so", "text", "goes", "on"]) for _ in range(n))

    def page():
        menu = part("menu", r.choice(["nav", "div"]), "menu", f'<a href="/">{words(2)}</a>')
        article = part("content", r.choice(["article", "div"]), "post", f"<h1>{words(5)}</h1><p>{words(40)}</p>" + part("comments", "div", "comments", f"<p>{words(20)}</p>"))
        return f"<body>{menu}{article}{part('footer', 'footer', 'bottom', words(5))}</body>"

    model = main_text.train([page() for _ in range(60)])
    long = words(40)
    html = (
        '<!-- x --><title>no</title><body><div class=menu><a href="/">so on</a></div><div class="post"><h1>so text &amp; goes on</h1><script>"</p>"</script>'
        f"<p>One<br>two  <b>{long}</b><p>{long} &lt;<div class='comments'><p>{words(20)}</p></div></div><footer class=bottom>(c)</footer>"
    )
    table = spark.createDataFrame([(1, html, "x"), (2, None, "x"), (3, "", "x"), (4, "<<a <p", "x")], "page_id long, html string, text string")
    found = {x["page_id"]: x["text"] for x in main_text.extract_main_text(table, model).collect()}
    assert found[1] == f"so text & goes on\n\nOne two {long}\n\n{long} <"
    assert found[2] == found[3] == ""
    assert [t for b in parse("<ul><li>a<li>b</ul>c") for _, t in b.texts] == ["c", "a", "b"]


def test_formulas_are_text_inside_the_line():
    formula = '<math><semantics><mrow><mi>x</mi><mo>=</mo><mspace width="1em"/><mn>2</mn></mrow><annotation encoding="tex">x=2</annotation></semantics></math>'
    assert [t for b in parse(f"<p>If {formula} then</p><p>so</p>") for _, t in b.texts] == ["If x=2 then", "so"]


def test_beliefs_equal_enumeration():
    blocks = [parse("<div><p>a</p><ul><li>b</li></ul></div>")]
    rng = np.random.default_rng(1)
    places = {f: i for i, f in enumerate(sorted({f for b in blocks[0] for f in main_text.features(b, blocks[0][b.parent] if b.parent >= 0 else None)}))}
    model = main_text.TreeModel(places, rng.normal(size=len(places)), rng.normal(size=(2, 2)))
    forest = main_text.Forest.of(blocks, places)
    n = len(blocks[0])
    own = np.bincount(forest.node, model.weights[forest.feature], n)
    total, sums = 0.0, np.zeros(n)
    for labels in np.ndindex(*[2] * n):
        weight = np.exp(own @ labels + sum(model.ties[labels[b.parent], labels[i]] for i, b in enumerate(blocks[0]) if b.parent >= 0))
        total, sums = total + weight, sums + weight * np.array(labels)
    assert np.allclose(model.beliefs(forest)[0], sums / total)


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 200)
    monkeypatch.setattr(ball_tree, "BLOCK_ROWS", 10)
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, (700, 6))  # few values, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [1, None]), (None, [1] * 6), (9002, [5, 5]), (9003, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    found = ball_tree.top_inner_products(table, F.col("vec_id") % 9 == 0, 5)
    want = []
    for q in range(0, 700, 9):
        scores = vectors @ vectors[q]
        best = [j for j in np.lexsort((np.arange(700), -scores)) if j != q][:5]
        want += [(q, k + 1, int(j), int(scores[j])) for k, j in enumerate(best)]
    assert sorted(map(tuple, found.where("query_id < 700").collect())) == want
    assert ball_tree.top_inner_products(table.where("vec_id IS NULL"), F.lit(True)).count() == 0


def test_revisits(spark):
    # Made-up captures of one page under several spellings of its address.
    at = lambda day, hour=0: dt.datetime(2020, 1, day, hour)
    rows = [
        ("a", "response", "http://Ex.com/p?b=1&a=2", at(1), {"ETag": '"1"', "Content-Length": "4"}, "old"),
        ("b", "response", "https://www.ex.com/p/?a=2&b=1#x", at(3, 5), {"ETag": 'W/"2"', "Age": "1", "X": "kept"}, "new"),
        ("c", "revisit", "ex.com/p?a=2&b=1&utm_source=z", at(2), {"etag": '"1"', "content-length": "0", "age": "9"}, None),
        ("d", "revisit", "http://ex.com/p?a=2&b=1", at(3, 6), {"etag": '"2"', "AGE": "7"}, None),
        ("e", "revisit", "http://ex.com/p?a=2&b=1", at(9), {"etag": '"1"'}, None),
        ("f", "revisit", "http://ex.com/p?a=2&b=1", at(1), None, None),
        ("g", "revisit", None, at(9), None, None),
        ("h", "revisit", "http://ex.com/p?a=2&b=1", None, None, None),
    ]
    table = spark.createDataFrame(rows, "record_id string, kind string, url string, captured_at timestamp, headers map<string,string>, html string")
    found = {r["record_id"]: (r["outcome"], r["response_id"], r["headers"], r["html"]) for r in resolve_revisits(table).collect()}
    assert found["c"] == ("resolved", "a", {"etag": '"1"', "content-length": "4", "age": "9"}, "old")
    assert found["d"] == ("resolved", "b", {"etag": '"2"', "age": "7", "x": "kept"}, "new")
    assert found["e"][:2] == ("changed", "b") and found["e"][3] is None
    assert {found[k][0] for k in "fgh"} == {"no response"}
    assert resolve_revisits(table.limit(0)).count() == 0


def test_a_response_stored_twice_counts_once(spark):
    rows = [(name, kind, "http://ex.com/p", dt.datetime(2020, 1, day), {"etag": "1"}, html) for name, kind, day, html in (("a", "response", 1, "x"), ("a", "response", 1, "x"), ("b", "revisit", 2, None))]
    table = spark.createDataFrame(rows, "record_id string, kind string, url string, captured_at timestamp, headers map<string,string>, html string")
    assert [(r["record_id"], r["html"]) for r in resolve_revisits(table).collect()] == [("b", "x")]


def test_only_pages_that_a_revisit_refers_to_are_moved(spark):
    stored = spark.range(20_000).select(F.concat(F.lit("r"), "id").alias("response_id"), F.lit("page").alias("html"))
    asked = spark.range(0, 20_000, 4).select(F.concat(F.lit("r"), "id").alias("response_id")).union(spark.sql("SELECT CAST(NULL AS STRING)"))
    kept = {int(r["response_id"][1:]) for r in _asked_for(stored, asked).collect()}
    assert kept >= set(range(0, 20_000, 4)) and len(kept) < 5_100
    assert _asked_for(stored, asked.limit(0)).count() == 0


def texts_of(page):
    return [t for _, t in sorted(x for b in parse(page) for x in b.texts)]


@pytest.mark.parametrize("tag", ["button", "object", "svg", "select", "canvas", "noscript", "iframe", "template"])
def test_hidden_elements_without_an_end_hide_nothing(tag):
    assert texts_of(f"<p>before</p><{tag}><p>after</p><{tag} x=1><p>end</p>") == ["before", "after", "end"]
    assert texts_of(f"<p>before</p><{tag}>hidden</{tag}><p>after</p>") == ["before", "after"]


def test_references_and_comments():
    assert texts_of("<p>R&<b>copy</b> &amp;copy; &copy;</p><!-- > no") == ["R&copy &copy; ©"]
    assert texts_of("<p>a<!-- <p> -->b</p>c <a") == ["ab", "c <a"]
    assert texts_of('<p title="a > b">x</p><p title="never closed>y</p>z') == ["x", "y", "z"]


@pytest.mark.parametrize("piece", ["<a ", "<b></i>", "<b>x</i><p>", '<a ">', "<li><b><h1></h1>", "<button>", "<div>", "<!-", "<a href='"])
def test_broken_pages_of_a_megabyte_take_seconds(piece):
    start = time.monotonic()
    parse(piece * (1_000_000 // len(piece)))
    parse(piece * (1_000_000 // len(piece)) + ">")
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("scale", [300_000, 2**33])
def test_large_components_have_exact_scores(spark, scale):
    r = random.Random(2)
    vectors = [[r.randint(-scale, scale) for _ in range(4 if scale > 2**31 else 64)] for _ in range(60)]
    if scale > 2**31:
        vectors = [[v // 16 for v in x] for x in vectors]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    found = {(x["query_id"], x["rank"]): (x["vec_id"], x["score"]) for x in ball_tree.top_inner_products(table, F.col("vec_id") < 5).collect()}
    for q in range(5):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
