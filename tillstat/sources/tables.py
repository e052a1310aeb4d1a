"""Readers of the point-of-sale tables kept as Parquet.

All tables live in one folder, one ``<name>.parquet`` each:

* ``receipt_lines`` - the typed fact table, one row per receipt line
* ``pos_feed``      - raw text lines of the till files, one row per line per delivery
* ``stores``, ``products``, ``category_sets`` - small dimension tables
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.schema import RICE_BALL_SET, TARGET_SET

def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class PosTables:
    """The tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def receipt_lines(self) -> DataFrame:
        return self.table("receipt_lines")

    @property
    def pos_feed(self) -> DataFrame:
        return self.table("pos_feed")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def category_sets(self) -> DataFrame:
        return self.table("category_sets")

    def category_names(self, set_name: str) -> list[str]:
        return category_names(self.category_sets, set_name)

    def targets(self) -> list[str]:
        return self.category_names(TARGET_SET)

    def rice_ball(self) -> tuple[list[str], str]:
        """Names of the rice-ball list and its report label."""
        return self.category_names(RICE_BALL_SET), set_label(self.category_sets, RICE_BALL_SET)


def category_names(category_sets: DataFrame, set_name: str) -> list[str]:
    """Exact category names of one named list, sorted.

    The list is a parameter of the analyses, so it is brought to the driver
    and inlined as a literal set: Catalyst then pushes ``category_name IN (...)``
    into the Parquet scan.
    """
    rows = category_sets.where(F.col("set_name") == set_name).select("category_name").distinct().collect()
    return sorted(r["category_name"] for r in rows)


def set_label(category_sets: DataFrame, set_name: str) -> str | None:
    """The report label of one named list: the least, should its rows differ."""
    return category_sets.where(F.col("set_name") == set_name).agg(F.min("label")).first()[0]
