"""Lasting changes in the level of a store's daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import amount, calendar_date, store
from tillstat.sources.tables import PosTables

WEEKS = 4
#: Least difference of the two levels, as a part of their sum: a rise by a fifth.
LEAST_STEP = 1 / 11
#: Least difference of the two levels in standard errors, by the spread of the weeks around them.
LEAST_ERRORS = 5.0


def sales_level_shifts(lines: DataFrame, weeks: int = WEEKS, least_step: float = LEAST_STEP) -> DataFrame:
    """The days on which a store's daily sales moved to a new level: location, shift_date, level_before, level_after.

    Levels are means over ``weeks`` whole weeks, so the pattern of weekdays cancels out.  A shift is
    lasting if each week after it lies beyond every week before it and the levels differ by
    far more than weeks around them do, so small stores with uneven sales are left alone.  It is
    dated to the day with the greatest relative step within ``weeks`` weeks.  Days without lines count as 0.
    """
    daily = lines.select(store(), calendar_date().alias("date"), amount().alias("amount")).where("date IS NOT NULL")
    daily = daily.groupBy("location", "date").agg(F.sum("amount").alias("amount"))
    spans = daily.groupBy("location").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    every = spans.select("location", F.explode(F.sequence("first", "last")).alias("date"))
    dense = every.join(daily.withColumnRenamed("location", "_l"), F.col("location").eqNullSafe(F.col("_l")) & (daily["date"] == every["date"]), "left")
    dense = dense.select("location", every["date"], F.coalesce("amount", F.lit(0)).alias("amount"))

    in_order = Window.partitionBy("location").orderBy("date")
    week = dense.select("location", "date", F.sum("amount").over(in_order.rowsBetween(0, 6)).alias("week"), F.lead("date", 6).over(in_order).alias("ends"))
    before = F.array(*[F.lag("week", 7 * k).over(in_order) for k in range(1, weeks + 1)])
    after = F.array(*[F.lead("week", 7 * k).over(in_order) for k in range(weeks)])
    whole = F.lag("date", 7 * weeks).over(in_order).isNotNull() & F.lead("ends", 7 * (weeks - 1)).over(in_order).isNotNull()
    steps = week.select("location", "date", before.alias("before"), after.alias("after"), whole.alias("whole"))
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x)
    steps = steps.withColumns({"low": total("before"), "high": total("after")})
    beyond = (F.array_min("after") > F.array_max("before")) | (F.array_max("after") < F.array_min("before"))
    spread = lambda c, total: F.aggregate(c, F.lit(0.0), lambda a, x: a + F.pow(x - F.col(total) / weeks, F.lit(2.0)))
    variance = (spread("before", "low") + spread("after", "high")) / (2 * (weeks - 1))
    clear = F.pow((F.col("high") - F.col("low")) / weeks, F.lit(2.0)) >= LEAST_ERRORS**2 * variance * 2 / weeks
    step = F.abs(F.try_divide((F.col("high") - F.col("low")).cast("double"), F.abs("high") + F.abs("low")))
    steps = steps.withColumn("step", F.when(F.col("whole") & beyond & clear & (step >= least_step), step))

    near = in_order.rowsBetween(-7 * weeks + 1, 7 * weeks - 1)
    best = F.max(F.struct("step", (-F.unix_date("date")).alias("order"))).over(near)
    return steps.withColumn("best", best).where("step IS NOT NULL AND best.order = -unix_date(date)").select(
        "location", F.col("date").alias("shift_date"), (F.col("low") / (7 * weeks)).alias("level_before"), (F.col("high") / (7 * weeks)).alias("level_after"))


def run_sales_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return sales_level_shifts(PosTables(spark, root).receipt_lines)
