"""The append-only line table and the monthly sums: growing feeds, split deliveries, and stops."""

from __future__ import annotations

import os
import tempfile

import pytest
from pos_compare import assert_same_rows, duck_views
from pyspark.sql import functions as F

from tillstat.plans import feed_jobs, incremental
from tillstat.sources.tables import PosTables

MONTHLY_SQL = f"""
SELECT location, year, month, count(*) AS lines, CAST(sum(unit_price * quantity) AS BIGINT) AS amount,
       CAST(sum(CASE WHEN category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'target')
                THEN unit_price * quantity ELSE 0 END) AS BIGINT) AS target_amount,
       CAST(sum(total_price) AS BIGINT) AS stored_total
FROM ({feed_jobs.INGEST_POS_FEED_SQL}) GROUP BY 1, 2, 3
"""


def test_growing_feed_with_split_deliveries(spark, small_root):
    tables = PosTables(spark, small_root)
    feed, con = tables.pos_feed, duck_views(small_root)
    table = incremental.LineTable(spark, tempfile.mkdtemp(prefix="merge-"), tables.targets())
    monthly = incremental.MonthlyStoreSales(table, tempfile.mkdtemp(prefix="monthly-"))
    # Half of the lines of every delivery come first, then the whole feed: as one growing feed.
    incremental.incremental_monthly_sales(monthly, feed.where("line_no % 2 = 0"))
    incremental.merge_deliveries(table, feed)
    # The run stopped before it refreshed the months; the next one makes up for it.
    assert_same_rows(incremental.incremental_monthly_sales(monthly, feed), con, MONTHLY_SQL)
    assert_same_rows(table.read(), con, feed_jobs.INGEST_POS_FEED_SQL)
    assert_same_rows(table.quarantine(), con, feed_jobs.VALIDATE_POS_FEED_SQL)
    assert table.apply(feed) is None


@pytest.mark.parametrize("stopped_before", ["quarantine", "sums", "ledger"])
def test_stop_between_writes(spark, small_root, stopped_before):
    feed, con = PosTables(spark, small_root).pos_feed, duck_views(small_root)
    path = tempfile.mkdtemp(prefix="merge-")
    table = incremental.LineTable(spark, path)
    late = F.col("arrived_at") >= "2003-07-01"
    table.apply(feed.where(late))  # later deliveries first: older ones must not replace them
    table.apply(feed.where(~late))
    # Hide what the second batch wrote from one table on, as if it had stopped there.
    for name in ("quarantine", "sums", "ledger")[("quarantine", "sums", "ledger").index(stopped_before):]:
        os.rename(os.path.join(path, name, "batch_id=2"), os.path.join(path, f"{name}-hidden"))
    table.apply(feed)
    assert_same_rows(table.read(), con, feed_jobs.INGEST_POS_FEED_SQL)


def test_registered_jobs_repeat(spark, root, duck):
    for _ in range(2):
        assert_same_rows(incremental.run_merge_redelivered_files(spark, root), duck, feed_jobs.INGEST_POS_FEED_SQL)
        assert_same_rows(incremental.run_incremental_monthly_store_sales(spark, root), duck, MONTHLY_SQL)
