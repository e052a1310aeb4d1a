"""Models over the sales history: a daily target-revenue forecast per store,
a receipt-level propensity to buy a target product, and store segments by
their weekday and hour revenue profile.

All features are built with grouped aggregates and pivots on the cluster;
models are Spark ML estimators, so training runs distributed as well.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.functions.columns import amount, calendar_date, in_categories, is_holiday, ratio, store
from tillstat.functions.lookups import with_site_type
from tillstat.plans.receipts import uniform_by_key
from tillstat.plans.timeseries import DAILY_TARGET_SQL, daily_target_sales
from tillstat.session import work_root
from tillstat.sources.tables import PosTables

# ---------------------------------------------------------------- forecast


def seasonal_forecast(daily: DataFrame, as_of: dt.date | None = None, horizon: int = 28,
                      level_days: int = 28, holidays: DataFrame | None = None) -> DataFrame:
    """Forecast each store's daily target revenue for ``horizon`` days after
    ``as_of`` (default: the last day on which any store had sales).

    forecast = level x weekday index x holiday factor.  Rates are per calendar
    day, a day without lines counting as zero: the level is the store's target
    revenue over its last ``level_days`` days divided by that many days; the
    weekday index is its revenue per occurrence of the weekday over its whole
    history, divided by its revenue per day.  Sundays are holidays as well, so
    their index holds the effect of both; the holiday factor, the chain-wide
    ratio of mean holiday to mean other store-days from Monday to Saturday, is
    for listed holidays on those days (``holidays``, with holiday_date).
    Returns never push a forecast below 0.  ``daily`` has location, sale_date,
    weekday, is_holiday and target_amount.
    """
    hist = daily if as_of is None else daily.where(F.col("sale_date") <= F.lit(as_of))
    store_w = Window.partitionBy("location")
    end = hist.agg(F.max("sale_date")).scalar() if as_of is None else F.lit(as_of)
    hist = hist.withColumn("_end", end).withColumn("_first", F.min("sale_date").over(store_w))
    per_store = hist.groupBy("location", "_end", "_first").agg(
        F.sum("target_amount").alias("_total"),
        F.sum(F.when(F.col("sale_date") > F.date_sub("_end", level_days), F.col("target_amount"))
              .otherwise(0)).alias("_recent"),
    ).withColumn("_span", F.datediff("_end", "_first") + 1)
    per_store = per_store.select(
        "location", "_end",
        (F.col("_total") / F.col("_span")).alias("_per_day"),
        (F.col("_recent") / F.least(F.col("_span"), F.lit(level_days))).alias("_level"),
        (F.col("_span") / F.lit(7.0)).alias("_weeks"),
    )
    per_weekday = hist.groupBy("location", "weekday").agg(F.sum("target_amount").alias("_wsum"))
    hol = hist.where("weekday < 7").agg(ratio(F.avg(F.when(F.col("is_holiday"), F.col("target_amount"))),
                         F.avg(F.when(~F.col("is_holiday"), F.col("target_amount")))).alias("f")).scalar()
    future = per_store.select(
        "location", "_per_day", "_level", "_weeks",
        F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon))).alias("forecast_date"))
    future = future.withColumn("weekday", (F.weekday("forecast_date") + 1).cast("int"))
    if holidays is not None:
        listed = holidays.select(F.col("holiday_date").alias("forecast_date"), F.lit(True).alias("_listed")).distinct()
        future = future.join(listed, "forecast_date", "left")
    else:
        future = future.withColumn("_listed", F.lit(False))
    future = future.withColumn("_listed", F.coalesce("_listed", F.lit(False)) & (F.col("weekday") < 7))
    future = future.withColumn("is_holiday", F.col("_listed") | (F.col("weekday") == 7))
    weekday_rate = F.col("_wsum") / F.greatest(F.col("_weeks"), F.lit(1.0))
    return (
        future.join(per_weekday, ["location", "weekday"], "left")
        .withColumn("weekday_index", F.coalesce(ratio(weekday_rate, "_per_day"), F.lit(1.0)))
        .withColumn("holiday_factor", F.when(F.col("_listed"), F.coalesce(hol, F.lit(1.0))).otherwise(F.lit(1.0)))
        .select("location", "forecast_date", "weekday", "is_holiday",
                F.greatest(F.col("_level") * F.col("weekday_index") * F.col("holiday_factor"),
                           F.lit(0.0)).alias("forecast"),
                F.col("_level").alias("level"), "weekday_index", "holiday_factor")
    )


def daily_target_history(lines: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Daily target revenue per store with the till's weekday and holiday flag
    (a store-day is a holiday when any of its lines is flagged)."""
    flags = (
        lines.select(store(), calendar_date().alias("sale_date"), "weekday", is_holiday().alias("h"))
        .where(F.col("sale_date").isNotNull())
        .groupBy("location", "sale_date").agg(F.min("weekday").alias("weekday"), F.bool_or("h").alias("is_holiday"))
    )
    return flags.join(daily_target_sales(lines, targets), ["location", "sale_date"])


def forecast_daily_target_sales(lines: DataFrame, targets: Iterable[str], horizon: int = 28,
                                holidays: DataFrame | None = None) -> DataFrame:
    return seasonal_forecast(daily_target_history(lines, targets), horizon=horizon, holidays=holidays)


def run_forecast_daily_target_sales(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return forecast_daily_target_sales(t.receipt_lines, t.targets(), holidays=t.table("holidays"))


def backtest(daily: DataFrame, as_of: dt.date, horizon: int = 28) -> dict[str, float]:
    """Accuracy of forecasts made at ``as_of`` on the ``horizon`` days after it.

    ``store_wape`` and ``flat_wape``: weighted absolute percentage error per
    store-day of the model and of each store's flat historical mean;
    ``chain_wape``: the same error on chain-wide daily totals; ``bias``:
    total forecast over total actual, minus one.
    """
    fc = seasonal_forecast(daily, as_of, horizon)
    end = as_of + dt.timedelta(days=horizon)
    actual = daily.where((F.col("sale_date") > F.lit(as_of)) & (F.col("sale_date") <= F.lit(end)))
    base = daily.where(F.col("sale_date") <= F.lit(as_of)).groupBy("location").agg(F.avg("target_amount").alias("flat"))
    j = (
        fc.withColumnRenamed("forecast_date", "sale_date")
        .join(actual.select("location", "sale_date", "target_amount"), ["location", "sale_date"], "left")
        .join(base, "location")
        .withColumn("target_amount", F.coalesce("target_amount", F.lit(0)))
    )
    per_store = j.agg(F.sum(F.abs(F.col("target_amount") - F.col("forecast"))).alias("e"),
                      F.sum(F.abs(F.col("target_amount") - F.col("flat"))).alias("b"),
                      F.sum("target_amount").alias("a"), F.sum("forecast").alias("f")).collect()[0]
    chain = j.groupBy("sale_date").agg(F.sum("target_amount").alias("a"), F.sum("forecast").alias("f")).agg(
        F.sum(F.abs(F.col("a") - F.col("f"))).alias("e"), F.sum("a").alias("a")).collect()[0]
    return {"store_wape": per_store["e"] / per_store["a"], "flat_wape": per_store["b"] / per_store["a"],
            "chain_wape": chain["e"] / chain["a"], "bias": per_store["f"] / per_store["a"] - 1.0}


def backtest_target_sales_forecast(lines: DataFrame, targets: Iterable[str], holidays: DataFrame, days: int = 28) -> DataFrame:
    """What the forecast would have said about the last ``days`` days of ``lines``, beside what was sold.

    One row per day and store that had any line before them.  ``forecast`` knows only earlier lines and the
    holidays.  ``baseline`` is the store's mean on that weekday over as many days before, which a forecast should beat.
    """
    work_root(lines.sparkSession)
    daily = daily_target_history(lines, targets).checkpoint()
    end = daily.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 1)
    as_of, weeks = end - dt.timedelta(days=days), days // 7
    forecast = seasonal_forecast(daily, as_of, days, holidays=holidays).select(
        "location", F.col("forecast_date").alias("sale_date"), "is_holiday", F.lit(0).cast("long").alias("actual"), F.lit(0).cast("long").alias("earlier"), "forecast")
    none = {"is_holiday": F.lit(None).cast("boolean"), "forecast": F.lit(None).cast("double")}
    recent = daily.where(F.col("sale_date") > F.lit(as_of - dt.timedelta(days=days))).withColumns(none)
    inside = F.col("sale_date") > F.lit(as_of)
    actual = recent.where(inside).select("location", "sale_date", "is_holiday", F.col("target_amount").alias("actual"), F.lit(0).cast("long").alias("earlier"), "forecast")
    # A day before the test counts towards every tested day with its weekday.
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(2 * weeks - 1)), lambda week: F.date_add("sale_date", week * 7))).alias("sale_date")
    earlier = recent.where(~inside).select("location", later, "is_holiday", F.lit(0).cast("long").alias("actual"), F.col("target_amount").alias("earlier"), "forecast")
    earlier = earlier.where(inside & (F.col("sale_date") <= F.lit(end)))
    return (
        forecast.unionByName(actual).unionByName(earlier).groupBy("location", "sale_date")
        .agg(F.bool_or("is_holiday").alias("is_holiday"), F.sum("actual").alias("actual"), (F.sum("earlier") / weeks).alias("baseline"), F.max("forecast").alias("forecast"))
        .where("forecast IS NOT NULL")
    )


def run_backtest_target_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return backtest_target_sales_forecast(t.receipt_lines, t.targets(), t.table("holidays"))


# Everything but the forecast itself as DuckDB SQL.
BACKTEST_SQL = f"""
WITH d AS (SELECT * FROM {DAILY_TARGET_SQL}), w AS (SELECT max(sale_date) AS last FROM d),
s AS (SELECT DISTINCT location FROM d, w WHERE sale_date <= last - 28),
c AS (SELECT location, last - CAST(i AS INTEGER) AS day FROM s, w, range(28) t(i))
SELECT location, day AS sale_date, isodow(day) = 7 OR day IN (SELECT holiday_date FROM holidays) AS is_holiday,
       CAST(coalesce((SELECT sum(target_amount) FROM d WHERE d.location IS NOT DISTINCT FROM c.location AND sale_date = day), 0) AS BIGINT) AS actual,
       coalesce((SELECT sum(target_amount) FROM d, w WHERE d.location IS NOT DISTINCT FROM c.location AND isodow(sale_date) = isodow(day)
                 AND sale_date > last - 56 AND sale_date <= last - 28), 0) / 4 AS baseline
FROM c
"""


# ---------------------------------------------------------------- propensity

_CATEGORICAL = ["location", "site_type", "weekday", "hour", "holiday", "buyer_sex", "buyer_age"]


def receipt_features(lines: DataFrame, stores: DataFrame, targets: Iterable[str]) -> DataFrame:
    """One row per receipt: its store, site type, till weekday, hour, holiday
    flag, buyer codes (NULL as its own code) and whether it holds a target line."""
    per_receipt = lines.groupBy("receipt_id").agg(
        F.min(store()).alias("location"), F.min("weekday").alias("weekday"), F.min("hour").alias("hour"),
        F.bool_or(is_holiday()).alias("holiday"), F.min("buyer_sex").alias("buyer_sex"),
        F.min("buyer_age").alias("buyer_age"), F.bool_or(in_categories(targets)).alias("has_target"))
    out = with_site_type(per_receipt, stores)
    return out.select("receipt_id", "has_target",
                      *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in _CATEGORICAL])


def propensity_features() -> Pipeline:
    """Index and one-hot encode the receipt codes into one feature vector."""
    idx = StringIndexer(inputCols=_CATEGORICAL, outputCols=[f"{c}_i" for c in _CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in _CATEGORICAL], outputCols=[f"{c}_v" for c in _CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in _CATEGORICAL], outputCol="features")
    return Pipeline(stages=[idx, enc, vec])


def weighted_examples(receipts: DataFrame) -> DataFrame:
    """Receipts with equal codes, label and ``is_check`` as one row, with their number as ``weight``.

    A model learns the same from them, and there are only as many as the codes have combinations.
    """
    return receipts.groupBy(*_CATEGORICAL, "label", "is_check").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def target_purchase_propensity(lines: DataFrame, stores: DataFrame, targets: Iterable[str],
                               holdout: float = 0.2, seed: int = 2003) -> DataFrame:
    """Fit a logistic model of 'the receipt holds a target product' on the
    receipts outside a hash-chosen hold-out share; score every receipt.
    """
    # Receipts are written to the checkpoint folder once; the encoders, the
    # examples and the scores read them instead of re-aggregating lines.
    feats = receipt_features(lines, stores, targets).withColumns({
        "label": F.col("has_target").cast("double"),
        "is_holdout": uniform_by_key("receipt_id", seed) < holdout,
        "is_check": uniform_by_key("receipt_id", seed + 1) >= 0.75}).checkpoint(eager=True)
    train = feats.where(~F.col("is_holdout"))
    encoder = propensity_features().fit(train)
    examples = encoder.transform(weighted_examples(train)).select("features", "label", "weight", "is_check").checkpoint(eager=True)
    # Regularisation strength chosen on a validation split of the training
    # receipts, by log loss; the encoders are fitted once, outside the search.
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=30)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.003, 0.03, 0.3]).build()
    log_loss = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss", weightCol="weight")
    fitted, checked = examples.where(~F.col("is_check")), examples.where("is_check")
    best = min(grid, key=lambda params: log_loss.evaluate(lr.fit(fitted, params).transform(checked)))
    model = lr.fit(examples, best)
    scored = model.transform(encoder.transform(feats)).withColumn("propensity", vector_to_array("probability")[1])
    return scored.select("receipt_id", "location", "site_type", "weekday", "hour", "holiday", "buyer_sex",
                         "buyer_age", "has_target", "propensity", "is_holdout")


def run_target_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return target_purchase_propensity(t.receipt_lines, t.stores, t.targets())


# ---------------------------------------------------------------- store segments


def store_profiles(lines: DataFrame, stores: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Per store: revenue share of each till weekday (1-7) and hour (0-23), and
    its target share.  Pivots list their values, so no extra pass finds them."""
    base = lines.select(store(), "weekday", "hour", amount().alias("a"), in_categories(targets).alias("t"))
    by_day = base.groupBy("location").pivot("weekday", list(range(1, 8))).agg(F.sum("a"))
    by_day = by_day.select("location", *[F.col(str(d)).alias(f"_d{d}") for d in range(1, 8)])
    by_hour = base.where(F.col("hour").isNotNull()).groupBy("location").pivot("hour", list(range(24))).agg(
        F.sum("a"))
    by_hour = by_hour.select("location", *[F.col(str(h)).alias(f"_h{h}") for h in range(24)])
    totals = base.groupBy("location").agg(F.sum("a").alias("amount"),
                                          F.sum(F.when(F.col("t"), F.col("a")).otherwise(0)).alias("target_amount"))
    prof = totals.join(by_day, "location").join(by_hour, "location", "left")
    cols = [F.coalesce(ratio(F.col(f"_d{d}"), "amount"), F.lit(0.0)).alias(f"wd{d}") for d in range(1, 8)]
    cols += [F.coalesce(ratio(F.col(f"_h{h}"), "amount"), F.lit(0.0)).alias(f"h{h:02d}") for h in range(24)]
    out = prof.select("location", "amount", "target_amount",
                      F.coalesce(ratio("target_amount", "amount"), F.lit(0.0)).alias("target_share"), *cols)
    return with_site_type(out, stores)


def store_clusters_by_weekday_profile(lines: DataFrame, stores: DataFrame, targets: Iterable[str],
                                      k: int = 4, seed: int = 2003) -> DataFrame:
    """K-means segments of stores on standardised weekday shares, hour shares
    and target share; returns each store's segment and profile highlights."""
    prof = store_profiles(lines, stores, targets)
    feats = [f"wd{d}" for d in range(1, 8)] + [f"h{h:02d}" for h in range(24)] + ["target_share"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(prof)
    out = model.transform(prof)
    hours = F.array(*[F.struct(F.col(f"h{h:02d}").alias("s"), F.lit(h).alias("h")) for h in range(24)])
    days = F.array(*[F.struct(F.col(f"wd{d}").alias("s"), F.lit(d).alias("d")) for d in range(1, 8)])
    return out.select("location", "site_type", F.col("segment").cast("int").alias("segment"), "amount",
                      "target_share", F.array_max(hours)["h"].alias("peak_hour"),
                      F.array_max(days)["d"].alias("peak_weekday"), *feats[:-1])


def run_store_clusters_by_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return store_clusters_by_weekday_profile(t.receipt_lines, t.stores, t.targets())
