"""Mixing sources to target weights by Pareto order sampling.

A source that should appear 1.4 times has every document once for certain, and documents for
the remaining 0.4 by chance.  Their odds of inclusion differ: a document's chance grows with its
weight, by default with the length of its text.  Each draws random odds, which are divided by its
odds of inclusion, and documents are taken in ascending order of that quotient until their words
reach the target.  The sizes of the samples are thus fixed, not random.  The cut is found from sums
over ranges of the quotient, so no source has to be sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.llm.components import measured, saved

#: Ranges of the quotient; only the documents of one range per source are sorted.
RANGES = 4096
#: Weights of documents are told apart by steps of this part of an octave, and between 2 to the power of -20 and 20.
STEPS = 8
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the ASCII controls 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """`sources` (one row each) with a weight: the given ones in turn, by the code points of the name, null last."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))


def _with_level(table: DataFrame, total: Column, within: tuple[str, ...] = ()) -> DataFrame:
    """Adds level: what rows get for each unit of their weight if they share `total`, none above its limit.

    `table` has weight, limit and ratio, the limit for each unit of weight.  What is cut off goes to the others by
    weight.  Rows at their limit are those with the least ratio, so one ordered pass finds the level at which the
    others share.  It is null if all are at their limit.  Groups by the columns `within` share a total each.
    """
    every = Window.partitionBy(*within)
    full = every.orderBy("ratio").rowsBetween(Window.unboundedPreceding, -1)
    left = total - F.coalesce(F.sum("limit").over(full), F.lit(0.0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    table = table.withColumn("level", F.try_divide(left, weight))
    # The first row whose limit lies above its level sets the level for itself and all after it.
    first = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", (-F.col("level")).alias("minus")))).over(every)
    return table.withColumn("level", -first["minus"])


def targets(weighted: DataFrame, budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds target to (source, source_size, weight): the words that the mix takes from each source.

    Sources share `budget` times all words by weight.  No target exceeds `most` times its source's size.
    """
    table = weighted.withColumns({"limit": most * F.col("source_size"), "total": budget * F.sum("source_size").over(Window.partitionBy())})
    table = _with_level(table.withColumn("ratio", F.col("limit") / F.col("weight")), F.col("total"))
    return table.withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def _weight_step(weight: Column) -> Column:
    """The weight as a number of steps above 1; null, NaN and weights that are not positive count as the least."""
    usable = F.when((weight > 0) & ~F.isnan(weight), F.least(F.greatest(weight, F.lit(2.0**-20)), F.lit(2.0**20)))
    return F.coalesce(F.rint(F.log2(usable) * STEPS), F.lit(-20.0 * STEPS)).cast("int")


def copies_and_chances(steps: DataFrame, targeted: DataFrame) -> DataFrame:
    """Per source and step of weight: whole copies that are certain, and share, the chance of one more (null if none).

    `steps` has source, step and words.  All documents of a source get the same whole copies first.  The words that are
    then missing are shared by chances in proportion to weight; where that would exceed 1, the copy is certain as well.
    rest is what the source's documents with a chance have to add.
    """
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targeted.withColumn("whole", F.floor(times)).withColumnRenamed("source", "__source")
    plan = steps.join(plan, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    weight = F.pow(F.lit(2.0), F.col("step") / STEPS)
    plan = plan.withColumns({"limit": F.col("words").cast("double"), "weight": F.col("words") * weight, "ratio": 1 / weight})
    plan = _with_level(plan, F.col("target") - F.col("whole") * F.col("source_size"), ("source",))
    plan = plan.withColumn("chance", F.round(F.least(F.lit(1.0), F.coalesce(F.col("level") * weight, F.lit(1.0))), 9))
    plan = plan.withColumns({"whole": F.col("whole") + F.floor("chance"), "share": F.nullif(F.col("chance") - F.floor("chance"), F.lit(0.0))})
    certain = F.sum(F.col("whole") * F.col("words")).over(Window.partitionBy("source"))
    return plan.select("source", "step", "source_size", "target", "whole", "share", (F.col("target") - certain).alias("rest"))


def _quotient(seed: int, share: Column) -> Column:
    """Random odds over odds of inclusion, the same in every run for one id."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("__id")), 12).cast("double") + 0.5) / float(1 << 52)
    return (u / (1 - u)) / (share / (1 - share))


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnsRenamed({"source": "__source", "step": "__step"})
    return rows.join(plan, F.col("source").eqNullSafe(F.col("__source")) & (F.col("step") == F.col("__step"))).drop("__source", "__step")


def cuts(sized: DataFrame, plan: DataFrame, seed: int = 2003) -> DataFrame:
    """The plan with, per source, the last quotient and id that the mix still takes.

    `sized` has __id, source, step and size.  The cut lies where the words taken come nearest to the target.
    """
    drawn = _planned(sized, plan).where("share > 0 and size > 0").withColumn("quotient", _quotient(seed, F.col("share")))
    drawn = drawn.withColumn("range", F.floor(F.col("quotient") / (1 + F.col("quotient")) * RANGES))
    sums = drawn.groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).where("before < rest and before + words >= rest")
    last = last.select(F.col("source").alias("__source"), F.col("range").alias("__range"), "before")

    inside = drawn.join(last, F.col("source").eqNullSafe(F.col("__source")) & (F.col("range") == F.col("__range")))
    upto = Window.partitionBy("source").orderBy("quotient", "__id").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("off", F.abs(F.col("before") + F.sum("size").over(upto) - F.col("rest")))
    # The end of the range before is a possible cut as well.
    edge = F.struct(F.col("off"), F.col("quotient"), F.col("__id"))
    start = F.struct((F.col("rest") - F.col("before")).alias("off"), (F.col("__range") / (RANGES - F.col("__range"))).alias("quotient"), F.lit(None).cast("long").alias("__id"))
    best = inside.groupBy("source").agg(F.least(F.min(edge), F.min(start)).alias("cut")).select(F.col("source").alias("__source"), F.col("cut.quotient").alias("cut_quotient"), F.col("cut.__id").alias("cut_id"))
    return plan.join(best, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")


def _copies() -> Column:
    taken = (F.col("quotient") < F.col("cut_quotient")) | ((F.col("quotient") == F.col("cut_quotient")) & (F.col("__id") <= F.col("cut_id")))
    return (F.col("whole") + F.coalesce((F.col("share") > 0) & taken, F.lit(False)).cast("long")).cast("int")


def mix(docs: DataFrame, weigh=cyclic_weights, budget: float = 1.5, most: float = 2.0, seed: int = 2003, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", doc_weight: Column | None = None) -> DataFrame:
    """Columns doc (the row of `docs` as a struct), source_size, target and copies (times that the mix takes it).

    `weigh` adds a weight to a table with one row per source.  Sizes are words; a null text has none.
    `doc_weight`, over the columns of `docs`, is what a document's chance of a further copy is proportional to within
    its source; by default the logarithm of its size, as long texts teach more about distant context.
    A null source is a source of its own.  Rows with one id and weight are drawn or left together;
    rows without an id are told apart by their text.
    """
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    weight = F.lit(None) if doc_weight is None else doc_weight
    # The generator keeps the planner from copying the count of words into every column that needs it.
    size = F.explode(F.array(word_count(F.col(text_col)))).alias("size")
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("__id"), F.col(source_col).alias("source"), weight.cast("double").alias("weight"), size)
    step = _weight_step(F.log2(F.col("size") + 2) if doc_weight is None else F.col("weight"))
    keyed = keyed.select("doc", "__id", "source", step.alias("step"), "size")
    sized = saved(keyed.drop("doc"))
    steps = saved(sized.groupBy("source", "step").agg(F.sum("size").alias("words")))
    sources = steps.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = measured(cuts(sized, saved(copies_and_chances(steps, targets(weigh(sources), budget, most))), seed))
    mixed = _planned(keyed, plan).withColumn("quotient", _quotient(seed, F.col("share")))
    return mixed.select("doc", "size", "source_size", "target", _copies().alias("copies"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` with each row as often as the mix takes it."""
    mixed = mix(docs).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
