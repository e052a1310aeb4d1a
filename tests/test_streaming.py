"""Streaming jobs: results equal the batch answers, across micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pos_compare import assert_same_rows, duck_views
from pyspark.sql import functions as F

from tillstat.plans import feed_jobs
from tillstat.sources import feed as fd
from tillstat.sources.tables import PosTables
from tillstat.streaming import feed_stream as fs


@pytest.fixture(scope="module")
def split_feed(spark, small_root):
    """The small feed rewritten as one Parquet file per arrival quarter, oldest
    first, so the stream sees deliveries arrive over several micro-batches."""
    feed = PosTables(spark, small_root).pos_feed
    folder = tempfile.mkdtemp(prefix="feed-split-")
    quarter = F.date_format(F.date_trunc("quarter", "arrived_at"), "yyyyMM")
    keys = sorted(r[0] for r in feed.select(quarter).distinct().collect())
    for i, k in enumerate(keys):
        out = os.path.join(folder, f"part-{i:03d}")
        feed.where(quarter == k).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"feed-{i:03d}.parquet")
                os.link(os.path.join(out, name), target)
                os.utime(target, (1_000_000 + i * 100, 1_000_000 + i * 100))
    return fs.FeedSource(folder, "feed-*.parquet", max_files=1), len(keys)


@pytest.fixture(scope="module")
def small_duck(small_root):
    return duck_views(small_root)


def test_stream_ingest_restartable(spark, split_feed, small_duck):
    source, batches = split_feed
    assert batches > 1
    state = tempfile.mkdtemp(prefix="stream-ingest-")
    table = fs.stream_ingest(spark, source, state)
    assert_same_rows(table.read(), small_duck, feed_jobs.INGEST_POS_FEED_SQL)
    assert_same_rows(table.quarantine(), small_duck, feed_jobs.VALIDATE_POS_FEED_SQL)
    # A restart finds nothing new and leaves the table unchanged.
    table = fs.stream_ingest(spark, source, state)
    assert_same_rows(table.read(), small_duck, feed_jobs.INGEST_POS_FEED_SQL)


def test_stream_store_totals(spark, split_feed, small_duck, small_root):
    source, _ = split_feed
    targets = PosTables(spark, small_root).targets()
    got = fs.stream_store_totals(spark, source, targets, tempfile.mkdtemp(prefix="stream-totals-"))
    sql = f"""
    SELECT location, count(*) AS lines, CAST(sum(unit_price * quantity) AS BIGINT) AS amount,
           CAST(sum(CASE WHEN category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'target')
                    THEN unit_price * quantity ELSE 0 END) AS BIGINT) AS target_amount,
           CAST(sum(total_price) AS BIGINT) AS stored_total
    FROM ({feed_jobs.INGEST_POS_FEED_SQL}) GROUP BY 1"""
    assert_same_rows(got, small_duck, sql)


def test_stream_hourly_target_sales(spark, split_feed, small_duck, small_root):
    source, _ = split_feed
    targets = PosTables(spark, small_root).targets()
    got = fs.stream_hourly_target_sales(spark, source, targets, tempfile.mkdtemp(prefix="stream-hourly-"))
    assert_same_rows(got, small_duck, fs.HOURLY_TARGET_SALES_SQL)
    batch = fs.hourly_target_sales(PosTables(spark, small_root).pos_feed, targets)
    assert_same_rows(batch, small_duck, fs.HOURLY_TARGET_SALES_SQL)


def test_stream_late_delivery_audit(spark, split_feed, small_duck):
    source, _ = split_feed
    got = fs.stream_late_delivery_audit(spark, source, tempfile.mkdtemp(prefix="stream-audit-"))
    assert_same_rows(got, small_duck, feed_jobs.LATE_DELIVERY_AUDIT_SQL)


def test_stream_share_alerts_equal_batch(spark, split_feed, small_root):
    source, _ = split_feed
    targets = PosTables(spark, small_root).targets()
    got = fs.stream_target_share_alerts(spark, source, targets, tempfile.mkdtemp(prefix="stream-alerts-"))
    want = fs.share_alerts(fd.ingest_rows(PosTables(spark, small_root).pos_feed), targets)
    cols = ["location", "sale_date", "target_amount", "amount", "direction"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_share_alerts_fire_on_outliers(spark):
    import datetime as dt

    # Made-up store-days: a steady 10% target share, then one day at 90%.
    rows = []
    for i in range(30):
        day = dt.date(2003, 3, 1) + dt.timedelta(days=i)
        share = 9 if i == 29 else 1
        rows.append(("S", day, "T", 100, share))
        rows.append(("S", day, "O", 100, 10 - share))
    df = spark.createDataFrame(rows, "location string, sale_date date, category_name string, "
                                     "unit_price long, quantity long")
    alerts = fs.share_alerts(df, ["T"]).collect()
    assert [(a["sale_date"], a["direction"]) for a in alerts] == [(dt.date(2003, 3, 30), "high")]


def test_feed_stored_as_a_folder(spark, small_root, small_duck, tmp_path):
    PosTables(spark, small_root).pos_feed.repartition(3).write.parquet(f"{tmp_path}/pos_feed.parquet")
    assert_same_rows(fs.run_stream_late_delivery_audit(spark, str(tmp_path)), small_duck, feed_jobs.LATE_DELIVERY_AUDIT_SQL)
    assert_same_rows(fs.run_stream_ingest_pos_feed(spark, str(tmp_path)), small_duck, feed_jobs.INGEST_POS_FEED_SQL)
