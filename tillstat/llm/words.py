"""Hashes of the words and word shingles of texts, computed for a whole batch of texts at once.

A word is a run of bytes other than space and the ASCII controls 0x09-0x0D, with A-Z
lower-cased.  The hash of a word is a 64-bit polynomial of its bytes, so equal words
have equal hashes on every machine; unequal words collide with probability 2**-64.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    value = np.arange(256, dtype=np.uint64)
    value[65:91] += np.uint64(32)
    blank = np.zeros(256, dtype=bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    return mix64(value + np.uint64(1)), blank


_VALUE, _BLANK = _byte_tables()


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE, dtype=np.uint64)]), dtype=np.uint64)


def _hash_chunk(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    inside = ~_BLANK[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edge[::2], edge[1::2] - edge[::2]
    if not len(starts):
        return [np.empty(0, dtype=np.uint64) for _ in texts]
    first = np.cumsum(lengths) - lengths
    offset = np.arange(lengths.sum()) - np.repeat(first, lengths)
    terms = _VALUE[data[inside]] * _powers(int(lengths.max()))[offset]
    return np.split(mix64(np.add.reduceat(terms, first)), np.searchsorted(starts, ends[:-1]))


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in text order; none for a null or blank text."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield from _hash_chunk(chunk)
            chunk, size = [], 0
    if chunk:
        yield from _hash_chunk(chunk)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of `width` words, in order."""
    count = max(0, len(words) - width + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        runs = runs * _BASE + words[i : i + count]
    return mix64(runs)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words; a shorter text is one run."""
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


#: Longer words are not remembered.  In texts without spaces a word can be a whole text.
LONGEST_REMEMBERED = 64


def worker_cache(use: str, version: str) -> dict:
    """A dictionary that outlives a task, for the next one in the same Python worker.

    A worker keeps one: asking for another use or version starts afresh and frees the last.
    """
    kept = sys.modules.setdefault("tillstat_worker_cache", {})
    if (use, version) not in kept:
        kept.clear()
    return kept.setdefault((use, version), {})


def by_bytes(texts: list[str | None], most: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in lists of about `most` characters; null becomes the empty text."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group
