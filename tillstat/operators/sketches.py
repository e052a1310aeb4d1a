"""Bounded-memory summaries: distinct-count sketches, quantile summaries and
heavy hitters.  Each is mergeable, so Spark builds it per task and merges the
partial results instead of shipping raw values."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL sketches of 2^14 registers: about 0.8% relative standard error once a
# sketch leaves its exact list/set modes (which hold small counts exactly).
HLL_LG_K = 14


def approx_distinct(c: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct values, via a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def heavy_hitter_summaries(df: DataFrame, key: str, weight: str, counters: int) -> DataFrame:
    """Per-task weighted Misra-Gries summaries of ``key`` weighted by ``weight``.

    Each task folds its rows batch by batch into at most ``counters``
    counters (decrementing all by the (counters+1)-th largest when full), so
    its memory is bounded whatever the data.  It emits its counters and one
    row with a NULL key carrying the task's total weight.  Summing the
    summaries per key underestimates a key's weight by at most
    total / (counters + 1).
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += int(pdf["w"].sum())
            counts = pd.concat([counts, pdf.groupby("k", sort=False)["w"].sum()])
            counts = counts.groupby(level=0, sort=False).sum()
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"k": counts.index.astype(object), "w": counts.values.astype("int64")})
        out = pd.concat([out, pd.DataFrame({"k": [None], "w": [total]})], ignore_index=True)
        yield out

    return df.select(F.col(key).alias("k"), F.col(weight).cast("long").alias("w")).mapInPandas(
        fold, "k string, w long")
