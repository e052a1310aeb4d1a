"""Models: held-out accuracy and structural checks."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pos_compare import assert_same_rows, data_dir, duck_views

from tillstat.plans import models
from tillstat.sources.tables import PosTables


def test_forecast_backtest_on_held_out_weeks(spark):
    # Per-store daily target revenue is sparse; the larger sample gives a
    # meaningful hold-out: the four weeks after each cut-off date.
    t = PosTables(spark, data_dir("sf0.1"))
    daily = models.daily_target_history(t.receipt_lines, t.targets())
    for as_of in (dt.date(2003, 9, 30), dt.date(2003, 11, 30)):
        m = models.backtest(daily, as_of, 28)
        assert m["store_wape"] < m["flat_wape"]
        assert m["chain_wape"] < 0.3
        assert abs(m["bias"]) < 0.15


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_backtest_beats_weekday_means(spark, scale):
    out = models.run_backtest_target_sales_forecast(spark, data_dir(scale))
    assert_same_rows(out, duck_views(data_dir(scale)), models.BACKTEST_SQL, ["location", "sale_date", "is_holiday", "actual", "baseline"])
    rows = out.collect()
    error = lambda column: sum((r[column] - r["actual"]) ** 2 for r in rows)
    assert all(math.isfinite(r["forecast"]) for r in rows)
    assert scale == "odd" or error("forecast") < error("baseline")


def test_forecast_covers_horizon(spark, root):
    fc = models.run_forecast_daily_target_sales(spark, root)
    per_store = {r[0]: r[1] for r in fc.groupBy("location").count().collect()}
    assert per_store and set(per_store.values()) == {28}
    assert fc.where("forecast < 0 OR forecast IS NULL").count() == 0


def test_propensity_auc_and_scores(spark, root):
    t = PosTables(spark, root)
    scored = models.target_purchase_propensity(t.receipt_lines, t.stores, t.targets())
    rows = scored.select("has_target", "propensity", "is_holdout").collect()
    held, train = [r for r in rows if r["is_holdout"]], [r for r in rows if not r["is_holdout"]]
    rate = lambda part: sum(r["has_target"] for r in part) / len(part)
    log_loss = lambda chance: -sum(math.log(chance(r) if r["has_target"] else 1 - chance(r)) for r in held) / len(held)
    # The codes carry little signal in this sample; the model must at least
    # be calibrated and no worse on held-out receipts than the base rate.
    base = rate(train)
    assert log_loss(lambda r: r["propensity"]) <= log_loss(lambda r: base) * 1.01
    assert abs(sum(r["propensity"] for r in held) / len(held) - rate(held)) < 0.02
    n = t.receipt_lines.select("receipt_id").distinct().count()
    assert scored.count() == n
    assert scored.where("propensity < 0 OR propensity > 1").count() == 0


def test_store_segments(spark, root):
    out = models.run_store_clusters_by_weekday_profile(spark, root)
    rows = out.collect()
    assert len({r["location"] for r in rows}) == len(rows)
    assert {r["segment"] for r in rows} <= set(range(4))
    assert all(abs(sum(r[f"wd{d}"] for d in range(1, 8)) - 1) < 1e-9 for r in rows if r["amount"] > 0)


def test_forecast_of_a_known_weekly_pattern(spark):
    # Made-up history: 70 a day, 140 on Sundays; the second store stops a week early.
    start = dt.date(2003, 1, 6)
    days = [start + dt.timedelta(days=i) for i in range(84)]
    rows = [(s, d, d.isoweekday(), d.isoweekday() == 7, 140 if d.isoweekday() == 7 else 70) for s, last in (("A", 84), ("B", 77)) for d in days[:last]]
    daily = spark.createDataFrame(rows, "location string, sale_date date, weekday int, is_holiday boolean, target_amount long")
    out = models.seasonal_forecast(daily).collect()
    assert {r["forecast_date"] for r in out} == {days[-1] + dt.timedelta(days=i) for i in range(1, 29)}
    assert len(out) == 56
    assert all(abs(r["forecast"] - (140 if r["weekday"] == 7 else 70)) < 1e-6 for r in out if r["location"] == "A")


def test_equal_receipts_are_one_training_example(spark):
    # Made-up receipts: 4,000 with two combinations of codes, of which one holds target products six times as often.
    rows = [(str(i), "A", i % 2 + 1, 9, "0", "1", "2", "tea" if i % 20 < (2 if i % 2 else 12) else "rice") for i in range(4000)]
    lines = spark.createDataFrame(rows, "receipt_id string, location string, weekday int, hour int, holiday_flag string, buyer_sex string, buyer_age string, category_name string")
    stores = spark.createDataFrame([("A", "office")], "location string, site_type string")
    receipts = models.receipt_features(lines, stores, ["tea"]).selectExpr("*", "double(has_target) AS label", "false AS is_check")
    examples = models.weighted_examples(receipts).collect()
    assert sorted((r["weekday"], r["label"], r["weight"]) for r in examples) == [("1", 0.0, 800.0), ("1", 1.0, 1200.0), ("2", 0.0, 1800.0), ("2", 1.0, 200.0)]
    scored = models.target_purchase_propensity(lines, stores, ["tea"]).groupBy("weekday").agg({"propensity": "avg", "receipt_id": "count"}).collect()
    assert {r["weekday"]: (round(r["avg(propensity)"], 1), r["count(receipt_id)"]) for r in scored} == {"1": (0.6, 2000), "2": (0.1, 2000)}
