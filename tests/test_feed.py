"""Till-feed validation, ingest, per-file quality, redeliveries and lateness."""

from __future__ import annotations

import datetime as dt

import pytest
from pos_compare import assert_same_rows

from tillstat.plans import feed_jobs
from tillstat.sources import feed as fd

CASES = [
    (feed_jobs.run_validate_pos_feed, feed_jobs.VALIDATE_POS_FEED_SQL),
    (feed_jobs.run_ingest_pos_feed, feed_jobs.INGEST_POS_FEED_SQL),
    (feed_jobs.run_feed_quality_by_file, feed_jobs.FEED_QUALITY_BY_FILE_SQL),
    (feed_jobs.run_redelivery_diff, feed_jobs.REDELIVERY_DIFF_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, run, sql):
    assert_same_rows(run(spark, root), duck, sql)


def test_late_delivery_audit(spark, root, duck):
    from tillstat.sources.tables import PosTables

    df = feed_jobs.late_delivery_audit(PosTables(spark, root).pos_feed)
    assert_same_rows(df, duck, feed_jobs.LATE_DELIVERY_AUDIT_SQL)


def test_quality_counts_add_up(spark, root):
    for r in feed_jobs.run_feed_quality_by_file(spark, root).collect():
        assert r["lines"] == r["good_lines"] + sum(r[x] for x in fd.REASONS)


GOOD = "オフィス街1,7,2003,01,06,1,,08,00,00,1,2,ドリンクA,0400000000028,200,3,600,B社,201,栄養補給ドリンク"


def _swap(i: int, value: str) -> str:
    parts = GOOD.split(",")
    parts[i] = value
    return ",".join(parts)


# Made-up till lines for the test, each broken in one way.
ODD_LINES = [
    (GOOD, None),
    ("\ufeff" + GOOD, None),
    ("", "field_count"),
    (",".join(GOOD.split(",")[:19]), "field_count"),
    (GOOD + ",extra", "field_count"),
    (_swap(12, "ドリ,ンクA"), "field_count"),
    (_swap(19, ""), "empty_category"),
    (_swap(14, "abc"), "not_integer"),
    (_swap(14, " 200"), "not_integer"),
    (_swap(7, ""), None),
    (_swap(7, "x"), "not_integer"),
    (_swap(5, "8"), "bad_weekday"),
    (_swap(4, "30").replace(",01,30,", ",02,30,"), "bad_date"),
    (_swap(15, "-1"), None),
    (_swap(15, "+1"), None),
    ('"特製弁当' + GOOD[GOOD.index(","):], None),
]


def test_validation_reasons_on_odd_lines(spark):
    rows = [("2003-01/Office1/till0001.csv", 1, dt.datetime(2003, 2, 2), i + 1, line)
            for i, (line, _) in enumerate(ODD_LINES)]
    feed = spark.createDataFrame(rows, "file_name string, delivery_id long, arrived_at timestamp, "
                                       "line_no long, line string")
    got = {r["line_no"]: r["reason"] for r in fd.classify(feed).collect()}
    want = {i + 1: reason for i, (_, reason) in enumerate(ODD_LINES)}
    # Only line 1 loses its byte-order mark; the mark on line 2 stays in the store name.
    assert got == want
    parsed = {r["line_no"]: r for r in fd.parse_good_lines(fd.classify(feed)).collect()}
    assert parsed[1]["location"] == "オフィス街1" and parsed[2]["location"] == "\ufeffオフィス街1"
    assert parsed[1]["sale_date"] == dt.date(2003, 1, 6) and parsed[1]["holiday_flag"] is None
    assert parsed[10]["hour"] is None and parsed[14]["quantity"] == -1 and parsed[15]["quantity"] == 1
    assert parsed[16]["location"] == '"特製弁当'


def test_latest_delivery_wins(spark):
    # Made-up deliveries: the second replaces the first in full; a tie on
    # arrival goes to the greater delivery id.
    t1, t2 = dt.datetime(2003, 2, 2), dt.datetime(2003, 2, 5)
    rows = [("a.csv", 1, t1, 1, GOOD), ("a.csv", 1, t1, 2, GOOD), ("a.csv", 2, t2, 1, _swap(15, "9")),
            ("b.csv", 5, t1, 1, GOOD), ("b.csv", 4, t1, 1, _swap(15, "4"))]
    feed = spark.createDataFrame(rows, "file_name string, delivery_id long, arrived_at timestamp, "
                                       "line_no long, line string")
    got = sorted((r["file_name"], r["line_no"], r["quantity"]) for r in fd.ingest_rows(feed).collect())
    assert got == [("a.csv", 1, 9), ("b.csv", 1, 3)]
