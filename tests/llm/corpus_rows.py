"""Small tables and plain versions of the corpus operators, for comparison."""

from __future__ import annotations

import random
import re

VOWELS = ["a", "e", "i", "o", "u"]


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long, share string")


def row(doc_id, text, source="s"):
    """A document with two more columns whose names operators might use themselves."""
    return doc_id, text, "en", source, len(text or ""), -1, "extra"


def made_up_texts(seed: int, groups: int, words: int = 300) -> list[str]:
    """Random texts with exact and near copies, of one to four hundred words."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(words)]
    texts = []
    for _ in range(groups):
        base = [r.choice(vocabulary) for _ in range(r.choice([1, 2, 4, 9, 12, 20, 40, 80, 150, 400]))]
        for _ in range(r.choice([1, 2, 3, 8])):
            change = r.choice([0, 0, 0.005, 0.01, 0.02, 0.05])
            texts.append(" ".join(r.choice(vocabulary) if r.random() < change else w for w in base))
    return texts


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
