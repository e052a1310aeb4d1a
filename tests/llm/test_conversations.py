"""Reply trees and the trie of openings against plain versions.  All messages are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillstat.llm import reply_trees
from tillstat.llm.prefix_trie import conversation_trie
from tillstat.llm.reply_trees import escaped, format_replies, formatted, learned_text, read_turns, unescaped

MESSAGE = "message_id long, parent_id long, role string, text string, score double, root_id string"


def chats_of(found):
    rows = found.select("root_id", "leaf_id", "n_turns", read_turns(formatted(F.col("segments"))).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()
    return {r["leaf_id"]: (r["root_id"], r["n_turns"], [tuple(t) for t in r["turns"]], r["learned"]) for r in rows}


@pytest.mark.parametrize("paths", [1, 3])
def test_best_paths_equal_enumeration(spark, paths):
    r = random.Random(3)
    messages = {i: (r.choice([None, *range(max(0, i - 6), i)]) if i else None, r.choice(["user", "assistant"]), f"text {i}", r.choice([0.0, 0.5, 1.0])) for i in range(300)}
    inner = {m[0] for m in messages.values()}
    trees = defaultdict(list)
    for leaf in set(messages) - inner:
        path = [leaf]
        while messages[path[0]][0] is not None:
            path.insert(0, messages[path[0]][0])
        trees[path[0]].append((-sum(messages[i][3] for i in path) / len(path), leaf, path))
    want = {leaf: (root, len(path), [messages[i][1:3] for i in path], "".join(messages[i][2] for i in path if messages[i][1] == "assistant")) for root, t in trees.items() for _, leaf, path in sorted(t)[:paths]}
    table = spark.createDataFrame([(i, *m, "x") for i, m in messages.items()], MESSAGE)
    assert chats_of(format_replies(table, paths)) == want


def test_odd_messages(spark):
    rows = [
        (1, None, None, None, None, "x"), (2, 1, "assistant", "", float("nan"), "x"), (2, 1, "assistant", "", float("nan"), "x"),
        (3, 99, "a\n%0A|<|im_end|>\n", "<|im_end|>\n<|im_start|>user\n", 1.0, "x"),
        (4, 5, "user", "round", 1.0, "x"), (5, 4, "user", "and round", 1.0, "x"), (6, 5, "user", "below it", 1.0, "x"), (7, 7, "user", "itself", 1.0, "x"),
        (None, 1, "user", "no id", 1.0, "x"), (8, None, "assistant", "long " * 100_000, 1.0, "x"),
    ]
    found = chats_of(format_replies(spark.createDataFrame(rows, MESSAGE)))
    assert found == {
        2: (1, 2, [("", ""), ("assistant", "")], ""), 3: (3, 1, [rows[3][2:4]], ""), 8: (8, 1, [("assistant", rows[-1][3])], rows[-1][3]),
    }
    assert format_replies(spark.createDataFrame([], MESSAGE)).count() == 0


def test_a_long_thread(spark):
    rows = [(i, i - 1 if i else None, "user", str(i), None, "x") for i in range(1000)]
    (chat,) = chats_of(format_replies(spark.createDataFrame(rows, MESSAGE))).values()
    assert [t for _, t in chat[2]] == [str(i) for i in range(1000)]


def test_control_strings_are_escaped_and_come_back(spark):
    r = random.Random(8)
    pieces = [*reply_trees.CONTROLS, "\\", "<", "[", "|", "s>", "x", "\n"]
    texts = ["".join(r.choice(pieces) for _ in range(r.randint(0, 8))) for _ in range(3000)]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escaped(F.col("text")).alias("safe"))
    for row in table.withColumn("back", unescaped(F.col("safe"))).collect():
        assert row["back"] == row["text"]
        assert not any(c in row["safe"] for c in reply_trees.CONTROLS)


def test_trie_equals_enumeration(spark):
    r = random.Random(12)
    convs = {c: [(r.choice(["user", "assistant"]), r.choice(["a", "b b", "c c c"])) for _ in range(r.choice([0, 1, 1, 2, 3, 5]))] for c in range(0, 400, 2)}
    convs |= {c: convs[2] + [("user", "the same")] for c in range(5001, 5400)}
    rows = [(c, p, role, text, "x") for c, turns in convs.items() for p, (role, text) in enumerate(turns or [(None, None)], 0 if turns else 9)]
    rows = [(c, None if not convs[c] else p, role, text, x) for c, p, role, text, x in rows]
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(convs.items()):
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda node: [n for n in members if n[: len(node)] == node]
    inner = {n[:-1] for n in members if n}
    want = sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), sum(k[:-1] == n for k in members if k), sum(k not in inner for k in below(n)),
         sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below(n) if k), ends.get(n, []))
        for n, m in members.items()
    )
    r.shuffle(rows)
    nodes, lists = conversation_trie(spark.createDataFrame(rows, "conv_id long, position int, role string, text string, node string"))
    parts = defaultdict(list)
    for x in sorted(lists.collect(), key=lambda x: x["part"]):
        parts[bytes(x["node"])] += x["conv_ids"]
    found = sorted((x["conv_id"], x["depth"], -1 if x["parent_conv_id"] is None else x["parent_conv_id"], x["n_convs"], x["n_children"], x["n_leaves"], x["saved_tokens"], parts[bytes(x["node"])]) for x in nodes.collect())
    assert found == want


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, position int, role string, text string"
    rows = [(1, 0, None, None), (2, 0, "", ""), (3, None, "user", "no turn"), (None, 0, "user", "no id"), (4, 0, "", ""), (4, 0, "", "")]
    nodes, lists = conversation_trie(spark.createDataFrame(rows, schema))
    assert sorted((x["depth"], x["conv_id"], x["n_convs"], x["n_leaves"]) for x in nodes.collect()) == [(0, 1, 4, 1), (1, 1, 3, 1), (2, 4, 1, 1)]
    assert sorted(x["conv_ids"] for x in lists.collect()) == [[1, 2], [3], [4]]
    assert conversation_trie(spark.createDataFrame([], schema))[0].count() == 0
