"""Whole report jobs: text layouts, read-back values and the one-read job."""

from __future__ import annotations

import decimal
import math

import pytest
from pos_compare import assert_same_rows

from tillstat.plans import core, feed_jobs, reports

SQL = reports.report_sql(feed_jobs.INGEST_POS_FEED_SQL)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, root, duck, name):
    df = reports.run_report(spark, root, name)
    assert_same_rows(df, duck, SQL[name])


def java_double_text(x: float | None) -> str:
    """Java's Double.toString layout of the shortest round-trip digits."""
    if x is None:
        return "NaN"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    d = decimal.Decimal(repr(x))
    if 1e-3 <= abs(x) < 1e7:
        s = format(d, "f")
        if "." not in s:
            s += ".0"
        head, tail = s.split(".")
        return head + "." + (tail.rstrip("0") or "0")
    sign, digits, exp = d.as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    e = len(digits) + exp - 1
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(e)


def test_daily_weekday_share_report_text(spark, root, duck):
    df = reports.run_report(spark, root, "daily_weekday_share_report")
    rows = df.collect()
    over_ingested = core.DAILY_AND_WEEKDAY_SHARE_SQL.replace(
        "receipt_lines", "(" + feed_jobs.INGEST_POS_FEED_SQL + ")")
    want = {(r[0], r[1], r[2]): (r[3], r[4]) for r in duck.sql(over_ingested).fetchall()}
    assert len(rows) == len(want)
    for r in rows:
        d, w = want[(r["location"], r["sale_date"], r["weekday"])]
        assert r["daily_share"] == d and r["weekday_share"] == w
        expect = (f"{r['location']}:{r['sale_date']:%Y%m%d}\t{r['weekday']}:"
                  f"{java_double_text(d)}:{java_double_text(w)}")
        assert r["line"] == expect


def test_target_avg_price_report_text(spark, root, duck):
    df = reports.run_report(spark, root, "target_avg_price_report")
    want = {}
    for loc, num, den in duck.sql(
        f"SELECT location, CAST(sum(unit_price * quantity) AS BIGINT), CAST(sum(quantity) AS BIGINT) "
        f"FROM ({feed_jobs.INGEST_POS_FEED_SQL}) WHERE category_name IN "
        f"(SELECT category_name FROM category_sets WHERE set_name = 'target') GROUP BY 1"
    ).fetchall():
        if den == 0:
            text = "NaN"
        else:
            text = str(decimal.Decimal(repr(num / den)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))
        want[loc] = f"{loc}\t{text}"
    got = {r["location"]: r["line"] for r in df.collect()}
    assert got == want


def test_two_decimals_rounds_half_up(spark):
    from pyspark.sql import functions as F

    from tillstat.functions.text import two_decimals

    df = spark.createDataFrame([(100.125,), (187.5,), (None,), (801 / 8,)], "x double")
    assert [r[0] for r in df.select(two_decimals(F.col("x"))).collect()] == ["100.13", "187.50", "NaN", "100.13"]


def test_all_reports_one_read_matches_single_reports(spark, root):
    summary = {(r["report"], r["folder"]): r["lines"] for r in reports.run_all_reports_one_read(spark, root).collect()}
    for name in reports.READERS:
        single = reports.run_report(spark, root, name)
        if name == "daily_target_sales_store_reports":
            per_folder = {r["folder"]: r["count"] for r in single.groupBy("folder").count().collect()}
            for folder, n in per_folder.items():
                assert summary[(name, folder)] == n
        else:
            folder = [f for (r, f) in summary if r == name][0]
            assert summary[(name, folder)] == single.count()


def test_report_lines_keep_empty_fields(spark):
    # Made-up rows with a missing item name and a missing store name.
    rows = spark.createDataFrame(
        [(None, None, "おにぎり・おむすび", 100, 2, 200), ("店", "梅", "おにぎり・おむすび", 100, 1, 100)],
        "location string, item_name string, category_name string, unit_price long, quantity long, "
        "total_price long")
    items = {r["item_name"]: r["line"] for r in reports.units_by_item_lines(rows, ["おにぎり・おむすび"]).collect()}
    assert items == {None: "\t2", "梅": "梅\t1"}
    totals = {r["location"]: r["line"] for r in reports.store_total_lines(rows).collect()}
    assert totals == {None: "\t200", "店": "店\t100"}


def test_store_folders_have_plain_names(spark, tmp_path):
    import os

    from tillstat.sources.sinks import read_text_folders, write_text_folders

    names = ["sales-駅前3", "a+b c=d", "50%"]
    df = spark.createDataFrame([(n, f"{n} {i}") for n in names for i in range(3)] + [(None, "x")], "folder string, line string")
    write_text_folders(df, f"{tmp_path}/out", ["line"])
    assert sorted(n for n in os.listdir(f"{tmp_path}/out") if n[0] not in "._") == sorted(names)
    assert sorted(map(tuple, read_text_folders(spark, f"{tmp_path}/out").collect())) == sorted((n, f"{n} {i}") for n in names for i in range(3))
