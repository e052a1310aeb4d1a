"""A trie of conversations: which openings they share, and how many words a cache of openings saves.

Conversations that are equal as a whole are collapsed first, into one sequence with a weight and the list of
its conversations.  Only distinct sequences go on, so thousands of copies cost as much as one.  A
sequence that continues in another is no leaf.  Weights are then summed over the openings of all sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstat.llm.components import measured, saved
from tillstat.llm.mixing import word_count

ROOT = bytes(16)
#: Bits of a conv_id that one part of an end list spans.
PART_BITS = 10

_OPENING_TYPE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent", pa.binary()), ("node", pa.binary()), ("words", pa.int64()), ("last", pa.bool_())])


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the turns of whole conversations in order: one row per opening, the empty one included."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "turn", "words")), strict=True))

    def openings() -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, key=lambda r: r[0]):
            ready, node = (0, None, ROOT, 0), ROOT
            for depth, (_, turn, words) in enumerate((t for t in turns if t[1] is not None), 1):
                yield conv_id, *ready, False
                ready = depth, node, blake2b(node + turn, digest_size=16).digest(), words
                node = ready[2]
            yield conv_id, *ready, True

    some = []
    for row in openings():
        some.append(row)
        if len(some) == 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), _OPENING_TYPE)], schema=_OPENING_TYPE)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), _OPENING_TYPE)], schema=_OPENING_TYPE)


def conversation_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the lists of conversations that end in them.

    `turns` has conv_id, position, role and text.  A node is an opening: the first turns of some conversation, from none (the root,
    at depth 0) to all of them.  Its row has node (a 128-bit hash), conv_id (of the smallest member), depth,
    parent_conv_id (the parent's conv_id, null for the root), n_convs (members: conversations that start with it), n_children,
    n_leaves (nodes below it, or itself, without children), and saved_tokens: over all nodes below and itself, the words of the
    last turn times the members but one.

    Lists have node, part and conv_ids, ascending within a part and from part to part.

    A null role or text is empty.  A null position is no turn, but its conversation counts, with no turns if it has
    no others.  Turns that share a position count one by one, ordered by hash.  Rows without a conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.when(F.col("position").isNotNull(), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))))
    hashed = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "position", turn.alias("turn"), word_count(F.col("text")).alias("words"))
    in_order = hashed.repartition("conv_id").sortWithinPartitions("conv_id", "position", "turn").drop("position")
    openings = saved(in_order.mapInArrow(_openings, "conv_id long, depth long, parent binary, node binary, words long, last boolean"))

    whole = openings.where("last")
    sequences = whole.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    inner = openings.where("depth > 0").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = measured(sequences.drop("node").join(leaves, "conv_id", "left").fillna(0, ["leaf"]))
    weighted = saved(openings.drop("last").join(sequences, "conv_id"))

    members = weighted.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"))
    members = saved(members)
    # All words of the members from here on, less those of each node once: in the sequence of its smallest member.
    words = weighted.select("conv_id", "depth", "node", "weight", "leaf", (F.col("weight") * F.col("words")).alias("saved"))
    once = members.select("conv_id", "depth", F.lit(None).cast("binary").alias("node"), F.lit(0).alias("weight"), F.lit(0).alias("leaf"), (-F.col("words")).alias("saved"))
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = words.unionByName(once).withColumn("saved", F.sum("saved").over(onwards)).where("node IS NOT NULL")
    children = members.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    sums = summed.groupBy("node").agg(F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = measured(members.join(children, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    nodes = members.join(sums, "node").join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"
    )
    part = F.shiftright("conv_id", PART_BITS).alias("part")
    return nodes, whole.groupBy("node", part).agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))
