"""Column expressions: dates, store names and text layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillstat.functions import columns as C
from tillstat.functions import text as X


def test_calendar_date_and_weekday(spark):
    df = spark.createDataFrame([(2003, 2, 28), (2003, 2, 30), (2004, 2, 29), (2003, 13, 1), (2003, 1, 0)],
                               "year int, month int, day int")
    got = [r[0] for r in df.select(C.calendar_date()).collect()]
    assert got == [dt.date(2003, 2, 28), None, dt.date(2004, 2, 29), None, None]
    assert df.select(C.iso_weekday(C.calendar_date())).collect()[0][0] == 5


def test_strip_one_bom_only(spark):
    df = spark.createDataFrame([("\ufeffA",), ("\ufeff\ufeffA",), ("A",), ("",)], "location string")
    assert [r[0] for r in df.select(C.strip_bom()).collect()] == ["A", "\ufeffA", "A", ""]


def test_text_layouts(spark):
    df = spark.createDataFrame([(dt.date(2003, 1, 6), 1, 0.025043969285845204), (dt.date(2003, 1, 12), 7, None),
                                (dt.date(2003, 1, 7), 9, 5.908190252750369e-4)],
                               "sale_date date, weekday int, x double")
    rows = df.select(X.date_label(), X.compact_date(), X.number_text("x"), X.weekday_name()).collect()
    assert [tuple(r) for r in rows] == [
        ("2003/01/06 (月)", "20030106", "0.025043969285845204", "月"),
        ("2003/01/12 (日)", "20030112", "NaN", "日"),
        (None, "20030107", "5.908190252750369E-4", None),
    ]


def test_join_fields_keeps_nulls(spark):
    df = spark.createDataFrame([("a", None, 3)], "a string, b string, c long")
    assert df.select(X.join_fields("\t", "a", "b", "c")).collect()[0][0] == "a\t\t3"
    assert df.select(F.concat_ws("\t", "a", "b")).collect()[0][0] == "a"


def test_ratio_and_membership(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 4, "x")], "a long, b long, c string")
    assert [r[0] for r in df.select(C.ratio("a", "b")).collect()] == [None, 0.25]
    assert [r[0] for r in df.select(C.in_categories(["x"], "c")).collect()] == [False, True]
