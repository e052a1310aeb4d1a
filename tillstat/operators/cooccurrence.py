"""Co-occurrence counts of items within baskets as a sum of Gram matrices.

For an item-by-basket 0/1 matrix X, (X^T X)[a, b] is the number of baskets
holding both a and b, and the diagonal the baskets holding each.  Each task
multiplies the indicator matrix of its baskets with NumPy and emits only the
non-zero upper triangle of its small item-by-item result; a grouped sum
merges the tasks.  No per-basket pair rows are ever produced, so a basket
with many items costs a matrix row, not a quadratic number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OUT_SCHEMA = "item_a string, item_b string, both long"


def _gram_fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index: dict[str, int] = {}
    acc = np.zeros((0, 0), dtype=np.int64)
    baskets = 0
    for pdf in batches:
        if pdf.empty:
            continue
        baskets += len(pdf)
        items = pdf["items"]
        lengths = items.map(len).to_numpy()
        flat = np.concatenate([np.asarray(x, dtype=object) for x in items if len(x)]) if lengths.sum() else []
        for name in flat:
            if name not in index:
                index[name] = len(index)
        if len(index) > acc.shape[0]:
            grown = np.zeros((len(index), len(index)), dtype=np.int64)
            grown[: acc.shape[0], : acc.shape[1]] = acc
            acc = grown
        if len(flat) == 0:
            continue
        rows = np.repeat(np.arange(len(pdf)), lengths)
        cols = np.fromiter((index[n] for n in flat), dtype=np.int64, count=len(flat))
        # Floating-point products are much faster than integer ones, and exact for counts of this size.
        x = np.zeros((len(pdf), len(index)))
        x[rows, cols] = 1
        acc += (x.T @ x).astype(np.int64)
    names = np.array(list(index.keys()), dtype=object)
    a_idx, b_idx = np.nonzero(np.triu(acc))
    a, b = names[a_idx], names[b_idx]
    swap = np.array([x > y for x, y in zip(a, b)], dtype=bool) if len(a) else np.zeros(0, dtype=bool)
    lo = np.where(swap, b, a)
    hi = np.where(swap, a, b)
    out = pd.DataFrame({"item_a": lo, "item_b": hi, "both": acc[a_idx, b_idx].astype("int64")})
    # One row with NULL items carries the number of baskets seen by the task.
    out = pd.concat([out, pd.DataFrame({"item_a": [None], "item_b": [None], "both": [baskets]})],
                    ignore_index=True)
    yield out


def cooccurrence_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """From one row per basket with an array of distinct items, return
    (item_a, item_b, both) with item_a <= item_b in binary order: pairs for
    a < b, per-item basket counts for a = b, and a row with NULL items whose
    ``both`` is the number of baskets."""
    folded = baskets.select(F.col(items).alias("items")).mapInPandas(_gram_fold, _OUT_SCHEMA)
    return folded.groupBy("item_a", "item_b").agg(F.sum("both").alias("both"))
