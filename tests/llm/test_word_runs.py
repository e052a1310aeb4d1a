"""Runs of repeated words equal those found by trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
from corpus_rows import docs, row

from tillstat.llm.word_runs import collapse_runs, find_runs, pair_grammar
from tillstat.llm.words import word_hashes


def every_run(words, least=24, times=3):
    found = {}
    for q in range(1, len(words) // times + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(least, times * q):
                    found.setdefault((start, i + q), q)  # the smallest period comes first
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up(r):
    """Words with planted repeats, repeats inside repeats, and copies of whole passages."""
    vocabulary = [f"w{i}" for i in range(r.choice([1, 2, 3, 30]))]
    some = lambda n: [r.choice(vocabulary) for _ in range(n)]
    words = some(r.randint(0, 30))
    for _ in range(r.randint(0, 4)):
        period = some(r.choice([1, 2, 3, 7, 8, 9, 20]))
        if r.random() < 0.3:
            period = period * 9 + some(2)
        words += (period * 9)[: int(len(period) * r.uniform(2, 6))] + some(r.randint(0, 9))
        if r.random() < 0.3:
            words += words[r.randrange(len(words)) :]
    return words


def test_equals_trying_every_period():
    r = random.Random(9)
    seen = 0
    for _ in range(200):
        words = made_up(r)
        want = every_run(words)
        assert find_runs(words, next(word_hashes([" ".join(words)]))) == want
        seen += len(want)
    assert seen > 150


def test_other_limits():
    r = random.Random(10)
    for _ in range(200):
        words = made_up(r)
        assert find_runs(words, next(word_hashes([" ".join(words)])), 10, 2) == every_run(words, 10, 2)


def test_grammar_expands_to_the_words():
    words = np.random.default_rng(2).integers(0, 4, 500).tolist()
    rules, top = pair_grammar(words)
    expand = lambda s: [s] if s < len(words) else [w for part in rules[s - len(words)] for w in expand(part)]
    assert [w for _, s in top for w in expand(s)] == words
    symbols = [s for _, s in top]
    pairs = {p: i for i, p in reversed(list(enumerate(zip(symbols, symbols[1:]))))}
    assert all(i - pairs[p] < 2 for i, p in enumerate(zip(symbols, symbols[1:])))


def test_long_texts_of_few_words():
    words = ["a"] * 300_000 + ["b"] + ["a", "c"] * 100_000
    assert find_runs(words, next(word_hashes([" ".join(words)]))) == [(0, 300_000, 1), (300_001, 200_000, 2)]


def test_rows_of_all_kinds(spark):
    ticker = "on air " + "live\tnow " * 20 + "end"
    table = docs(spark, [row(1, None), row(2, " \n"), row(3, ticker), row(3, ticker), row(None, "a  b"), row(5, "Go go " * 11)])
    found = sorted((str(r["doc_id"]), [tuple(x) for x in r["runs"]], r["text"]) for r in collapse_runs(table).collect())
    assert found == [("1", [], ""), ("2", [], ""), ("3", [(1, 40, 2)], "on air live now end"), ("3", [(1, 40, 2)], "on air live now end"), ("5", [], "Go go " * 10 + "Go go"), ("None", [], "a b")]
    assert collapse_runs(docs(spark, [])).count() == 0
