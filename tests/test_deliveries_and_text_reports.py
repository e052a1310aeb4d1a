"""Owed but missing till files, look-alike category names, and reports straight from text files."""

from __future__ import annotations

import datetime as dt

from pos_compare import assert_same_rows

from tillstat.plans import deliveries, quality, reports
from tillstat.schema import POS_COLUMNS, REPORT_FOLDERS
from tillstat.sources import feed
from tillstat.sources.tables import PosTables


def test_missing_deliveries_match_sql(spark, root, duck):
    assert_same_rows(deliveries.run_missing_deliveries(spark, root), duck, deliveries.MISSING_DELIVERIES_SQL)


def test_missing_deliveries_of_made_up_tills(spark):
    # Made-up register and feed: a till without dates, one in service for a single day, one that ended before it began.
    day = dt.date
    tills = spark.createDataFrame(
        [(1, "A", "A/till1.csv", None, None), (2, "A", "A/till2.csv", day(2003, 2, 28), day(2003, 2, 28)),
         (3, "B", "B/till3.csv", day(2003, 2, 9), day(2003, 2, 3))],
        "till_id long, location string, till_file string, installed_on date, retired_on date")
    feed = spark.createDataFrame([("2002-12/A/till1.csv",), ("2003-02/A/till1.csv",), ("odd name",)], "file_name string")
    found = deliveries.missing_deliveries(tills, feed, "2003-01", "2003-03").orderBy("till_id", "month_start")
    assert [(r.till_id, r.file_name, r.last_delivered) for r in found.collect()] == [
        (1, "2003-01/A/till1.csv", day(2002, 12, 1)), (1, "2003-03/A/till1.csv", day(2003, 2, 1)), (2, "2003-02/A/till2.csv", None)]


def test_lookalikes_of_made_up_names(spark):
    # Made-up category names: full-width and spaced spellings of a listed one.
    lines = spark.createDataFrame([("茶(A)", 100), ("茶（A）", 30), ("茶(A)　", 20), ("茶(A)　", 0), ("茶(a)", 7)], "category_name string, total_price long")
    sets = spark.createDataFrame([("tea", "茶(A)"), ("none", "茶（A）x")], "set_name string, category_name string")
    found = quality.category_list_lookalikes(lines, sets).collect()
    assert sorted(map(tuple, found)) == [("tea", "茶(A)　", "茶(A)", 2, 20, 0.2), ("tea", "茶（A）", "茶(A)", 1, 30, 0.3)]


def test_store_total_and_share_matches_sql(spark, root, duck):
    assert_same_rows(reports.run_store_total_and_share_report(spark, root), duck, reports.STORE_TOTAL_AND_SHARE_SQL, ["location", "total_sales", "share"])


def test_reports_from_text_files(spark, small_root, tmp_path):
    # Made-up till files: the first starts with two byte-order marks, of which one belongs to the store name.
    good = "店1,1,2003,01,06,1,,10,0,0,,,鮭,0400000000011,100,{},{},M,01,おにぎり・おむすび"
    (tmp_path / "in" / "a").mkdir(parents=True)
    (tmp_path / "in" / "a" / "x.csv").write_text("﻿﻿" + good.format(2, 200) + "\nbroken\n", encoding="utf-8")
    (tmp_path / "in" / "y.csv").write_text("﻿" + good.format(3, 300) + "\r\n", encoding="utf-8", newline="")
    paths = [str(tmp_path / name) for name in ("in", "out", "quarantine")]
    for _ in range(2):  # a second run replaces the reports
        found = reports.reports_from_text_files(spark, paths[0], PosTables(spark, small_root), *paths[1:])
        lines = {(r.report, r.line) for r in found.collect()}
        assert found.count() == len(lines) == 6
    assert {("onigiri_count_report", "onigiri\t5"), ("onigiri_units_by_item_report", "鮭\t5"), ("store_total_sales_report", "店1\t300"),
            ("store_total_sales_report", "﻿店1\t200")} <= lines
    assert [(r.file_name.rsplit("/", 1)[1], r.line, r.reason) for r in spark.read.parquet(paths[2]).collect()] == [("x.csv", "broken", "field_count")]
    assert (tmp_path / "out" / REPORT_FOLDERS["onigiri_count_report"]).is_dir()


def test_lines_typed_once_give_the_parsed_rows(spark):
    # Made-up lines: a good one, one without hour and barcode, and three that no column type fits.
    good = "店1,1,2003,01,06,1,1,10,0,0,,,鮭,0400000000011,100,2,200,M,01,おにぎり"
    texts = [good, good.replace(",10,0,0,", ",,,,").replace("0400000000011", ""), good.replace("2003", "x"), good.replace(",200,", ",99999999999999999999,"), "broken"]
    lines = spark.createDataFrame([("a.csv", i, text) for i, text in enumerate(texts, 2)], "file_name string, line_no long, line string")
    classified = feed.classify(lines)
    columns = [c for c in POS_COLUMNS if c != "maker"]
    typed = feed.typed_lines(classified, columns, ["line"])
    expected = feed.parse_good_lines(classified).select(*columns, "sale_date", "is_holiday")
    found = feed.good_rows(typed, columns).select(*expected.columns)
    assert found.schema.simpleString() == expected.schema.simpleString()
    assert found.collect() == expected.collect()
    assert [(r.line, r.reason) for r in typed.where("reason IS NOT NULL").collect()] == [(texts[2], "not_integer"), (texts[3], "not_integer"), (texts[4], "field_count")]
    assert set(typed.columns) == {"reason", "line", *columns} and typed.where("reason IS NULL AND line IS NOT NULL").isEmpty()
