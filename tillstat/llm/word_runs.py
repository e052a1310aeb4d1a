"""Passages in which the same words come again and again, such as stuck generators and scraped tickers.

A run is a stretch of words that repeats with a fixed period and cannot be made longer.  Only words that lie in
repeated windows can belong to one, so the rest of a text is left out.  What remains is turned into a
grammar by pairing: the most frequent pair of neighbours becomes a symbol of its own until no pair occurs
twice.  Every run crosses the boundary between the two halves of some symbol, so each symbol's boundary is searched
once, and what is found there holds wherever the symbol occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstat.llm.words import window_hashes, word_hashes

#: Texts go back to Spark in batches of about this many bytes.
BATCH_BYTES = 8 << 20

Run = tuple[int, int, int]


def repeated_stretches(words: np.ndarray, width: int, least: int) -> list[tuple[int, int]]:
    """Ranges of at least `least` words that all lie in windows of `width` words that occur more than once."""
    windows = window_hashes(words, width)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return []
    starts = np.flatnonzero(np.isin(windows, again))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + width] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).tolist()
    return [(lo, hi) for lo, hi in zip(edges[::2], edges[1::2], strict=True) if hi - lo >= least]


def pair_grammar(words: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Rules and the sequence that they expand to `words`, whose values are below their number.

    Symbol len(words) + k stands for the pair of symbols in rule k.  The sequence has (position, symbol).
    """
    count = len(words)
    symbol, after, before = list(words), list(range(1, count + 1)), list(range(-1, count - 1))
    places = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:])):
        places[pair].append(i)
    queue = [(-len(at), pair) for pair, at in places.items() if len(at) > 1]
    heapify(queue)
    rules: list[tuple[int, int]] = []
    while queue:
        expected, pair = heappop(queue)
        # Pairs that other rules have taken apart since, and overlapping ones, do not count.
        found, free = [], 0
        for i in places.pop(pair):
            j = after[i]
            if i >= free and j < count and symbol[i] == pair[0] and symbol[j] == pair[1]:
                found.append(i)
                free = after[j]
        if len(found) < 2:
            continue
        if len(found) < -expected:
            places[pair] = found
            heappush(queue, (-len(found), pair))
            continue
        new = count + len(rules)
        rules.append(pair)
        fresh = defaultdict(list)
        for i in found:
            j = after[i]
            k = after[i] = after[j]
            symbol[i], symbol[j] = new, -1
            if before[i] >= 0:
                fresh[symbol[before[i]], new].append(before[i])
            if k < count:
                before[k] = i
                fresh[new, symbol[k]].append(i)
        for pair, at in fresh.items():
            if len(at) > 1:
                places[pair] = at
                heappush(queue, (-len(at), pair))
    return rules, [(i, s) for i, s in enumerate(symbol) if s >= 0]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays of one length have in common."""
    done, step = 0, 32
    while done < len(a):
        differ = a[done : done + step] != b[done : done + step]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + step, step * 4
    return len(a)


def runs_across(words: np.ndarray, lo: int, middle: int, hi: int, least: int, times: int) -> list[Run]:
    """(start, end, period) of the runs within words[lo:hi] that hold words on both sides of `middle`.

    At least half of a run lies on one side.  There it repeats some words next to the boundary one period away,
    which few periods do; only those are followed to both ends.
    """
    longest = (hi - lo) // times
    near = min(-(-max(least, times * q) // 2) - q + 1 for q in range(1, least + 1))
    tried: list[tuple[int, int]] = []
    if (some := min(longest, hi - middle - near + 1)) > 0:
        same = np.logical_and.reduce([words[middle + k : middle + k + some] == words[middle - 1 + k] for k in range(near)])
        tried += [(q, middle - 1) for q in (np.flatnonzero(same) + 1).tolist()]
    if (some := min(longest, middle - lo - near + 1)) > 0:
        same = np.logical_and.reduce([words[middle - k - some : middle - k][::-1] == words[middle - k] for k in range(near)])
        tried += [(q, middle - q) for q in (np.flatnonzero(same) + 1).tolist()]
    found: list[Run] = []
    for q, i in sorted(tried):
        # A multiple of a run's period has the same run.
        if any(q % period == 0 and start <= i and i + q < end for start, end, period in found):
            continue
        start = i - _agreement(words[lo:i][::-1], words[lo + q : i + q][::-1])
        end = i + 1 + q + _agreement(words[i + 1 : hi - q], words[i + 1 + q : hi])
        if end - start >= max(least, times * q):
            found.append((start, end, q))
    return found


def _runs_of_stretch(words: np.ndarray, least: int, times: int) -> list[Run]:
    rules, top = pair_grammar(words.tolist())
    count = len(words)
    size = [1] * count
    for a, b in rules:
        size.append(size[a] + size[b])

    found = []
    # The symbols that remain are halved again and again, so that each boundary between them is searched too.
    starts = [i for i, _ in top] + [count]
    parts = [(0, len(top))]
    while parts:
        i, j = parts.pop()
        if j - i > 1 and starts[j] - starts[i] >= least:
            half = (i + j) // 2
            found += runs_across(words, starts[i], starts[half], starts[j], least, times)
            parts += [(i, half), (half, j)]

    places = defaultdict(list)
    derived = list(top)
    while derived:
        at, symbol = derived.pop()
        if size[symbol] >= least:
            places[symbol].append(at)
            a, b = rules[symbol - count]
            derived += [(at, a), (at + size[a], b)]
    for symbol, at in places.items():
        first = at[0]
        for start, end, period in runs_across(words, first, first + size[rules[symbol - count][0]], first + size[symbol], least, times):
            found += [(start - first + i, end - first + i, period) for i in at]
    return found


def find_runs(words: list, hashes: np.ndarray, least: int = 24, times: int = 3) -> list[Run]:
    """(start, length, period) of every run of at least `least` words and `times` periods, by start and period.

    `hashes` has a number per word, equal for equal words.
    """
    width = min(max(least - q, (times - 1) * q) for q in range(1, least + 1))
    runs = []
    for lo, hi in repeated_stretches(hashes, width, least):
        ids: dict = {}
        numbers = np.array([ids.setdefault(w, len(ids)) for w in words[lo:hi]])
        # A symbol's run may go on beyond it; the whole run then contains it.
        last = {}
        for start, end, period in sorted(_runs_of_stretch(numbers, least, times), key=lambda r: (r[0], -r[1])):
            if end > last.get(period, 0):
                last[period] = end
                runs.append((lo + start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """`words` with only the first period of each run, unless another run drops words of it."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]


def _collapse(least: int, times: int):
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def batch(ids: pa.Array, runs: list, texts: list) -> pa.RecordBatch:
        named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found in runs]
        return pa.RecordBatch.from_arrays([ids, pa.array(named, run_type), pa.array(texts, pa.string())], names=["id", "runs", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batches:
            ids, texts = some.column("id"), some.column("text")
            done, size, runs, kept = 0, 0, [], []
            for text, hashes in zip(texts, word_hashes(t.as_py() for t in texts), strict=True):
                words = (text.as_py() or "").encode().split()  # at the same six characters as the hashes
                runs.append(find_runs(words, hashes, least, times))
                kept.append(b" ".join(without_repeats(words, runs[-1]) if runs[-1] else words))
                size += len(kept[-1])
                if size >= BATCH_BYTES:
                    yield batch(ids[done : done + len(runs)], runs, kept)
                    done, size, runs, kept = done + len(runs), 0, [], []
            if runs:
                yield batch(ids[done:], runs, kept)

    return run


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, runs (start, length and period in words, from 0, by start and period) and the text without repeats.

    Words are parted by spaces and the ASCII controls 0x09-0x0D and compared as they are.  A run has at least
    `least` words and `times` of its smallest period.  Of each run the first period stays; the words
    that stay are joined by one space.  A null, empty or blank text has no runs and becomes
    the empty text.  Repeated rows and null ids stay as they are.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_collapse(least, times), "id long, runs array<struct<start: long, length: long, period: long>>, text string")
    return found.withColumnsRenamed({"id": id_col, "text": text_col})
