"""Data-quality checks on the receipt-line table: repeated lines, unknown
store names, category names that only look like listed ones, and a profile of
every column."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.functions.columns import calendar_date, ratio
from tillstat.plans.sql_parts import DATE_SQL
from tillstat.schema import POS_COLUMNS
from tillstat.sources.tables import PosTables


def possible_repeats(lines: DataFrame) -> DataFrame:
    """All lines that have a copy, and few others.

    Lines are counted by a hash of all columns.  Each hash that occurs more than once sets one of 2^25 bits, and
    lines whose bit isn't set are left out.  The bits fit every task, however many lines there are.
    """
    hashed = lines.select(*POS_COLUMNS, F.xxhash64(*POS_COLUMNS).alias("_hash"))
    word, bit = F.shiftright("_hash", 6).bitwiseAND(F.lit((1 << 19) - 1)), F.col("_hash").bitwiseAND(F.lit(63)).cast("int")
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).where("_lines >= 2")
    bits = repeated.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return hashed.join(F.broadcast(bits), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).select(*POS_COLUMNS)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines identical in all twenty columns (NULL equal to NULL),
    with their number of copies."""
    return (
        possible_repeats(lines).groupBy(*POS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    return repeated_lines(PosTables(spark, root).receipt_lines)


REPEATED_LINES_SQL = f"""
SELECT {", ".join(POS_COLUMNS)}, count(*) AS copies FROM receipt_lines
GROUP BY ALL HAVING count(*) >= 2
"""

# Leading byte-order marks and white space (any Unicode space separator,
# U+3000 included), and trailing white space, that keep a name from matching.
_LEADING_JUNK = r"^[\x{FEFF}\s\p{Z}]+"
_TRAILING_JUNK = r"[\s\p{Z}]+$"


def repair_store_name(c):
    return F.regexp_replace(F.regexp_replace(c, _LEADING_JUNK, ""), _TRAILING_JUNK, "")


def unknown_store_lines(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Store names not in the store list, their lines and date range, and the
    listed store they match once marks and spaces are removed."""
    per_name = lines.groupBy("location").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(calendar_date()).alias("first_date"),
        F.max(calendar_date()).alias("last_date"),
    )
    known = stores.select("location")
    unknown = per_name.join(known, "location", "left_anti")
    repaired = known.select(F.col("location").alias("repaired"))
    return unknown.join(repaired, repair_store_name(F.col("location")) == F.col("repaired"), "left")


def run_unknown_store_lines(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return unknown_store_lines(t.receipt_lines, t.stores)


UNKNOWN_STORE_LINES_SQL = f"""
SELECT u.location, u.lines, u.first_date, u.last_date, s.location AS repaired FROM (
  SELECT location, count(*) AS lines, min({DATE_SQL}) AS first_date, max({DATE_SQL}) AS last_date
  FROM receipt_lines WHERE location NOT IN (SELECT location FROM stores) GROUP BY 1) u
LEFT JOIN stores s ON s.location = regexp_replace(regexp_replace(u.location, '^[\\x{{FEFF}}\\s\\p{{Z}}]+', ''),
                                                  '[\\s\\p{{Z}}]+$', '')
"""


def column_profile(lines: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum of each column.

    Two passes: one global aggregate for counts and extremes (in each
    column's own order), and one for distinct values, where each line is
    unfolded into (column, value-as-text) pairs and deduplicated by a
    grouped aggregate - partial per task, final after a shuffle on the pair.
    """
    cols = [c for c in lines.columns if c in POS_COLUMNS]
    stats_row = lines.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)],
        *[F.min(c).cast("string").alias(f"_lo{i}") for i, c in enumerate(cols)],
        *[F.max(c).cast("string").alias(f"_hi{i}") for i, c in enumerate(cols)],
    )
    stats = stats_row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                 F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")
    pairs = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols
    ])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    return stats.join(distinct, "column_name", "left").select(
        "column_name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        "min_value", "max_value")


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(PosTables(spark, root).receipt_lines)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
       count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value,
       CAST(max({c}) AS VARCHAR) AS max_value FROM receipt_lines"""
    for c in POS_COLUMNS
)


def category_list_lookalikes(lines: DataFrame, category_sets: DataFrame) -> DataFrame:
    """Sales under category names that are not in a list but look like a name in it.

    Two names look alike when they are equal after NFKC normalisation without
    white space.  Lines are summed per name first, so only names are normalised.
    """

    def looks(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.replace(r"\s+", "", regex=True)

    look = F.pandas_udf(looks, "string")
    sold = lines.groupBy("category_name").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("total_sales"))
    listed = category_sets.select("set_name", "category_name").distinct()
    listed_sales = listed.join(sold, "category_name").groupBy("set_name").agg(F.sum("total_sales").alias("listed_sales"))
    alike = listed.withColumn("look", look("category_name")).groupBy("set_name", "look").agg(F.min("category_name").alias("listed_name"))
    return (
        sold.withColumn("look", look("category_name")).join(alike, "look")
        .join(listed, ["set_name", "category_name"], "left_anti")
        .join(listed_sales, "set_name", "left")
        .select("set_name", "category_name", "listed_name", "lines", "total_sales",
                ratio("total_sales", "listed_sales").alias("missed_ratio"))
    )


def run_category_list_lookalikes(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return category_list_lookalikes(t.receipt_lines, t.category_sets)
