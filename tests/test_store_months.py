"""Closed store months, sales levels, opening hours and missing barcodes."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from pos_compare import assert_same_rows, data_dir, duck_views
from pyspark.sql import functions as F

from tillstat.plans import assortments, closing, levels
from tillstat.sources.tables import PosTables
from tillstat.streaming import feed_stream, opening_hours

LINE = "location string, year int, month int, day int, jan_code string, unit_price long, quantity long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_closed_months_and_opening_hours_match_sql(spark, scale):
    root, con = data_dir(scale), duck_views(data_dir(scale))
    assert_same_rows(closing.run_close_store_months(spark, root), con, closing.CLOSE_STORE_MONTHS_SQL)
    assert_same_rows(opening_hours.run_stream_opening_hours(spark, root), con, opening_hours.OPENING_HOURS_SQL)


def test_closed_months_are_published_once(spark, small_root):
    t = PosTables(spark, small_root)
    tills, feed = t.table("tills"), t.pos_feed
    path = tempfile.mkdtemp(prefix="closed-")
    table = closing.ClosedMonths(spark, path)
    published = lambda: table.read().groupBy("store", "month_start").agg(F.count("*"), F.sum("total_price")).collect()
    expected = lambda status: sorted((r["location"], r["month_start"], r["good_lines"], r["total_sales"]) for r in status.where("closed AND good_lines > 0").collect())

    early = closing.close_store_months(table, tills, feed.where("arrived_at < '2003-08-02'"))
    first = expected(early)
    assert first and sorted(map(tuple, published())) == first
    # The next run stops after its lines are written: readers still see the first version.
    late = expected(closing.close_store_months(table, tills, feed))
    assert len(late) > len(first) and sorted(map(tuple, published())) == late
    os.rename(f"{path}/ledger/batch_id=2", f"{path}/ledger-hidden")
    assert sorted(map(tuple, published())) == first
    for _ in range(2):
        assert expected(closing.close_store_months(table, tills, feed)) == late
        assert sorted(map(tuple, published())) == late
    assert sorted(os.listdir(f"{path}/rows")) == ["batch_id=1", "batch_id=2"]
    assert spark.read.parquet(f"{path}/missing").count() > 0


def test_planted_level_shifts_are_found(spark):
    r = random.Random(1)
    start, rows, planted = dt.date(2003, 1, 1), [], {}
    for s in range(80):
        weekdays = [r.uniform(2000, 20_000) for _ in range(7)]
        day, factor = r.randrange(56, 365 - 56), r.choice([1.5, 0.67, 2.5])
        if s % 2:
            planted[f"s{s}"] = start + dt.timedelta(day)
        for i in range(365):
            d = start + dt.timedelta(i)
            level = weekdays[i % 7] * r.gauss(1, 0.1) * (factor if s % 2 and i >= day else 1)
            rows.append((f"s{s}", d.year, d.month, d.day, "1", round(level), 1))
    table = spark.createDataFrame(rows, LINE)
    found = levels.sales_level_shifts(table).collect()
    near = [x for x in found if x["location"] in planted and abs((x["shift_date"] - planted[x["location"]]).days) <= 3]
    assert len({x["location"] for x in near}) >= 38
    assert len({x["location"] for x in found if x["location"] not in planted}) <= 2
    dearer = levels.sales_level_shifts(table.withColumn("unit_price", F.col("unit_price") * 10))
    assert sorted((x[0], x[1]) for x in dearer.collect()) == sorted((x[0], x[1]) for x in found)


def test_levels_are_means_with_missing_days_as_zero(spark):
    start = dt.date(2003, 1, 1)
    days = [start + dt.timedelta(i) for i in range(0, 120, 2)]
    rows = [("a", d.year, d.month, d.day, "1", 100 if d < dt.date(2003, 3, 2) else 300, 1) for d in days] + [("short", 2003, 1, 1, "1", 5, 1), ("a", 2003, 2, 30, "1", 9, 9)]
    (shift,) = levels.sales_level_shifts(spark.createDataFrame(rows, LINE)).collect()
    assert shift["location"] == "a" and abs((shift["shift_date"] - dt.date(2003, 3, 2)).days) <= 1
    assert (shift["level_before"], shift["level_after"]) == (50, 150)


def test_suggested_barcodes_beat_best_sellers(spark):
    r = random.Random(7)
    # Four groups of stores have assortments of their own, beside barcodes that all sell.
    pairs = [(s, i) for s in range(60) for i in range(400) if r.random() < (0.7 if i % 5 == s % 4 else 0.5 if i % 5 == 4 else 0.03)]
    removed = set(r.sample(pairs, len(pairs) // 10))
    kept = [p for p in pairs if p not in removed]
    table = spark.createDataFrame([(f"s{s}", 2003, 1, 1, f"i{i}", 100, r.randint(1, 9)) for s, i in kept] + [("none", 2003, 1, 1, "i1", 1, -1)], LINE)
    found = assortments.items_for_store(table, k=20).collect()
    sold, popular = set(kept), Counter(i for _, i in kept)
    plain = {(s, i) for s in range(60) for i in sorted((i for i in popular if (s, i) not in sold), key=lambda i: (-popular[i], i))[:20]}
    listed = {(int(x["location"][1:]), int(x["jan_code"][1:])) for x in found}
    assert len(listed) == len(found) == 60 * 20 and not listed & sold
    assert len(listed & removed) > 1.2 * len(plain & removed)
    by_store = {}
    for x in sorted(found, key=lambda x: x["rank"]):
        by_store.setdefault(x["location"], []).append(x)
    for rows in by_store.values():
        assert [x["rank"] for x in rows] == list(range(1, 21))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    assert assortments.items_for_store(table.limit(0)).count() == 0
    few = spark.createDataFrame([("a", 2003, 1, 1, "1", 1, 1), ("b", 2003, 1, 1, "2", 1, 1), ("b", 2003, 1, 1, "1", 1, 1)], LINE)
    assert [(x["location"], x["rank"], x["jan_code"]) for x in assortments.items_for_store(few).collect()] == [("a", 1, "2")]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_streams_do_not_depend_on_the_time_zone(spark, small_root, zone):
    source, targets = feed_stream.FeedSource.of_tables(spark, small_root), PosTables(spark, small_root).targets()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        con = duck_views(small_root)
        assert_same_rows(feed_stream.stream_hourly_target_sales(spark, source, targets, tempfile.mkdtemp(prefix="hours-")), con, feed_stream.HOURLY_TARGET_SALES_SQL)
        state = tempfile.mkdtemp(prefix="open-")
        for _ in range(2):
            assert_same_rows(opening_hours.stream_opening_hours(spark, source, state), con, opening_hours.OPENING_HOURS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
