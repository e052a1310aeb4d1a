"""Rewriting the line table: same rows for readers, nothing hidden left, and stops or deliveries in the middle."""

from __future__ import annotations

import os
import tempfile

import pytest
from pos_compare import assert_same_rows, duck_views
from pyspark.sql import functions as F

from tillstat.plans import compaction, feed_jobs, incremental
from tillstat.sources.tables import PosTables

MONTHS_SQL = f"""SELECT year, month, count(*) AS lines, CAST(sum(total_price) AS BIGINT) AS total_sales, count(*) AS stored_lines
FROM ({feed_jobs.INGEST_POS_FEED_SQL}) GROUP BY 1, 2"""


@pytest.fixture
def feed(spark, small_root):
    return PosTables(spark, small_root).pos_feed


def files_below(path: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_rewrite_and_later_deliveries(spark, small_root, feed):
    con = duck_views(small_root)
    table = incremental.LineTable(spark, tempfile.mkdtemp(prefix="compact-"))
    for part in range(3):
        table.apply(feed.where(F.col("line_no") % 3 == part))
    report = compaction.compact_line_table(table)
    assert_same_rows(report, con, MONTHS_SQL, ["year", "month", "lines", "total_sales", "stored_lines"])
    assert report.where("files_after > files_before").isEmpty()
    assert_same_rows(table.read(), con, feed_jobs.INGEST_POS_FEED_SQL)
    assert_same_rows(table.quarantine(), con, feed_jobs.VALIDATE_POS_FEED_SQL)
    # Lines of replaced deliveries are gone; when they come again, they stay hidden.
    table.apply(feed)
    assert_same_rows(table.read(), con, feed_jobs.INGEST_POS_FEED_SQL)


def test_delivery_and_stop_during_the_rewrite(spark, small_root, feed, monkeypatch):
    con = duck_views(small_root)
    table = incremental.LineTable(spark, tempfile.mkdtemp(prefix="compact-"))
    late = F.col("arrived_at") >= "2003-07-01"
    table.apply(feed.where(~late))
    before = table.read().count()
    write = compaction.write_table

    def stops(df, path):
        if "/ledger/" in path:
            raise InterruptedError
        write(df, path)

    monkeypatch.setattr(compaction, "write_table", stops)
    with pytest.raises(InterruptedError):
        compaction.compact(table)
    assert table.version() == 0 and table.read().count() == before

    def delivers(df, path):
        if "/ledger/" in path:
            table.apply(feed.where(late))
        write(df, path)

    monkeypatch.setattr(compaction, "write_table", delivers)
    assert compaction.compact(table) == 1
    assert_same_rows(table.read(), con, feed_jobs.INGEST_POS_FEED_SQL)
    monkeypatch.setattr(compaction, "write_table", write)
    assert compaction.compact(table) == 2 and compaction.compact(table) is None
    compaction.remove_replaced(table)
    assert_same_rows(table.read(), con, feed_jobs.INGEST_POS_FEED_SQL)


def test_folders_of_other_runs_stay(spark, feed):
    path = tempfile.mkdtemp(prefix="compact-")
    incremental.LineTable(spark, path).apply(feed)
    held = files_below(path)
    table = incremental.LineTable(spark, path)
    compaction.compact(table)
    left = compaction.remove_replaced(table)
    assert len(left) == len(incremental.TABLES) and held <= files_below(path)


def test_empty_table(spark):
    table = incremental.LineTable(spark, tempfile.mkdtemp(prefix="compact-"))
    assert compaction.compact(table) is None
    assert compaction.compact_line_table(table).isEmpty()
