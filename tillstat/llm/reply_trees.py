"""Conversations for training from trees of replies, in one text format with the passages to learn from.

Messages name the one they answer.  Every path from a first message to one without answers is a possible
conversation; the best paths of each tree are kept and written out turn by turn.  Paths are followed by joining the messages
with themselves, each time twice as far, so a thread of a thousand replies takes ten joins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstat.llm.components import measured, saved

OPENING, CLOSING = "<|im_start|>", "<|im_end|>\n"
#: Strings that tokenizers and chat templates take for commands; none is left in the text of a message.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def _after_first(escaped: str) -> str:
    """A pattern for the place behind the first character of a control string, which may have backslashes there."""
    firsts = sorted({c[0] for c in CONTROLS})
    rest = lambda first: "|".join(re.escape(c[1:]) for c in CONTROLS if c[0] == first)
    return "|".join(rf"(?<={re.escape(f)}){escaped}(?=\\*(?:{rest(f)}))" for f in firsts)


def escaped(text: Column) -> Column:
    """`text` with one more backslash behind the first character of each control string."""
    return F.regexp_replace(text, _after_first(""), r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _after_first(r"\\"), "")


def _escaped_role(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _climbed(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Per message its root, the sum of scores and the number of turns up to there, and all steps of 1, 2, 4... messages up.

    Messages that lead into a circle have no root.
    """
    parents = links.select(F.col("id").alias("up"))
    known = links.join(parents, F.col("parent") == F.col("up"), "left")
    columns = ["id", "up", "root", "total", "turns"]
    state = known.select("id", "up", F.when(F.col("up").isNull(), F.col("id")).alias("root"), F.col("score").alias("total"), F.lit(1).alias("turns"))
    reached, steps, last = None, [], None
    while True:
        state = saved(state.select(columns))
        there, on_the_way = state.where("up IS NULL"), state.where("up IS NOT NULL")
        reached = there if reached is None else reached.unionAll(there)
        left = on_the_way.count()
        if left in (0, last):
            return reached, steps
        steps.append(on_the_way.select("id", "up"))
        last = left
        above = reached.unionAll(on_the_way).toDF(*(f"{c}_above" for c in columns))
        state = on_the_way.join(above, F.col("up") == F.col("id_above")).select(
            "id", F.col("up_above").alias("up"), F.col("root_above").alias("root"),
            (F.col("total") + F.col("total_above")).alias("total"), (F.col("turns") + F.col("turns_above")).alias("turns"),
        )


def best_paths(links: DataFrame, paths: int) -> DataFrame:
    """(root, leaf, id, back) for each message on the best `paths` paths of each tree; back counts from the leaf.

    `links` has id, parent and score.  Paths with the greatest mean score are best, ties go to the smaller leaf.
    """
    reached, steps = _climbed(links)
    leaves = reached.join(links.select(F.col("parent").alias("id")).where("id IS NOT NULL").distinct(), "id", "left_anti")
    best = Window.partitionBy("root").orderBy((F.col("total") / F.col("turns")).desc(), "id")
    found = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= paths).select("root", F.col("id").alias("leaf"), "id", F.lit(0).alias("back"))
    for k, step in reversed(list(enumerate(steps))):
        higher = F.struct(F.col("up").alias("id"), (F.col("back") + (1 << k)).alias("back"))
        both = F.array(F.struct("id", "back"), F.when(F.col("up").isNotNull(), higher))
        found = found.join(step, "id", "left").select("root", "leaf", F.inline(F.array_compact(both)))
    return found


def format_replies(messages: DataFrame, paths: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One row per kept path: root_id, leaf_id, n_turns and segments, an array of (learned, text).

    The texts of all segments in a row are the formatted conversation; `learned` marks the texts of `learned_role`, and
    nothing else.  `messages` has message_id, parent_id, role, text and score; other columns are ignored.

    A null role or text is empty and a null or NaN score 0.  A message whose parent is null or missing is a first
    one.  Rows without a message_id and messages that lead into a circle belong to no path.
    A message_id counts once: of rows that differ, the one with the least hash.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = messages.where("message_id IS NOT NULL").select(F.col("message_id").alias("id"), F.col("parent_id").alias("parent"), score.alias("score"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("version", F.xxhash64("parent", "score", "role", "text"))
    links = saved(rows.groupBy("id").agg(F.min(F.struct("version", "parent", "score")).alias("one")).select("id", "one.*"))

    chosen = measured(best_paths(links, paths).join(links.select("id", "version"), "id"))
    turns = rows.select("id", "version", _escaped_role(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"), (F.col("role") == learned_role).alias("learned")).join(chosen, ["id", "version"])
    chats = turns.groupBy("root", "leaf").agg(F.array_sort(F.collect_set(F.struct((-F.col("back")).alias("place"), "role", "text", "learned"))).alias("turns"))
    plain = lambda text: F.struct(F.lit(False).alias("learned"), text.alias("text"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(plain(F.concat(F.lit(OPENING), t["role"], F.lit("\n"))), F.struct(t["learned"].alias("learned"), t["text"].alias("text")), plain(F.lit(CLOSING)))))
    return chats.select(F.col("root").alias("root_id"), F.col("leaf").alias("leaf_id"), F.size("turns").cast("long").alias("n_turns"), segments.alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What a model learns to write, one message after the other, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation, as they were."""
    parts = F.filter(F.split(text, re.escape(CLOSING)), lambda p: p != "")
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(_unescaped_role(F.substr(role(p), F.lit(len(OPENING) + 1))).alias("role"), unescaped(F.substr(p, F.length(role(p)) + 2)).alias("text")))
