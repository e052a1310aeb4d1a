"""Sums and weighted means.

Each is one ``groupBy().agg()``; Spark plans it as a partial aggregate before
the shuffle and a final one after, so a hot key (one store with a third of
all lines) is collapsed map-side and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstat.functions.columns import ratio


def global_sum(df: DataFrame, label: str, x: str | Column, label_col: str = "label",
               sum_col: str = "units") -> DataFrame:
    """Sum under a constant key.  Empty input gives no row (not one NULL row)."""
    x = F.col(x) if isinstance(x, str) else x
    return df.groupBy(F.lit(label).alias(label_col)).agg(F.sum(x).alias(sum_col))


def weighted_average(df: DataFrame, keys: Sequence[str | Column], x: str | Column,
                     w: str | Column, name: str) -> DataFrame:
    """sum(x * w) / sum(w) per group; NULL when the weights sum to 0."""
    x = F.col(x) if isinstance(x, str) else x
    w = F.col(w) if isinstance(w, str) else w
    return df.groupBy(*keys).agg(ratio(F.sum(x * w), F.sum(w)).alias(name))
