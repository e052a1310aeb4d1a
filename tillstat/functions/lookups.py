"""Joins of receipt lines with the small store and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def with_site_type(lines: DataFrame, stores: DataFrame, unknown: str | None = "unknown") -> DataFrame:
    """Add the site type of each line's (clean) ``location``.

    ``stores`` has one row per location, so the left join never duplicates a line.
    """
    sites = stores.select("location", F.col("site_type").alias("_site_type"))
    out = lines.join(sites, "location", "left")
    site = F.col("_site_type") if unknown is None else F.coalesce(F.col("_site_type"), F.lit(unknown))
    return out.withColumn("site_type", site).drop("_site_type")
