"""Row filters over receipt lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstat.functions.columns import strip_bom, with_bom_variants


def filter_categories(lines: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Lines whose category is exactly one of a list (pushed to the scan as IN)."""
    return lines.where(F.col("category_name").isin(list(categories)))


def filter_store_and_categories(lines: DataFrame, categories: Iterable[str],
                                locations: Iterable[str]) -> DataFrame:
    """Lines of the given stores and categories.

    A store matches with or without a leading byte-order mark.  The filter
    lists both spellings so the whole predicate is a pair of IN lists that
    reach the Parquet scan; the returned ``location`` is the clean name.
    """
    locations = list(locations)
    return (
        lines.where(F.col("location").isin(with_bom_variants(locations)))
        .where(F.col("category_name").isin(list(categories)))
        .withColumn("location", strip_bom("location"))
    )
