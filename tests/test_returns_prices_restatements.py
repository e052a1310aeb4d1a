"""Returns, price changes and restated months against their SQL formulations and on hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pos_compare import assert_same_rows, data_dir, duck_views

from tillstat.plans import prices, restatements, returns

CASES = [
    (returns.run_match_returns_to_sales, returns.MATCH_RETURNS_TO_SALES_SQL),
    (restatements.run_monthly_sales_as_known, restatements.MONTHLY_SALES_AS_KNOWN_SQL),
    (prices.run_price_change_effect, prices.PRICE_CHANGE_EFFECT_SQL),
]
LINE = "location string, receipt_id string, year int, month int, day int, hour int, minute int, second int, jan_code string, unit_price long, quantity long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, run, sql, scale):
    assert_same_rows(run(spark, data_dir(scale)), duck_views(data_dir(scale)), sql)


def test_returns_take_the_latest_sale(spark):
    line = lambda receipt, day, hour, quantity, price=100, jan="1", store="A": (store, receipt, 2003, 2, day, hour, 0, 0, jan, price, quantity)
    rows = [
        line("r1", 1, 9, 1), line("r2", 1, 9, 2, 90), line("r2", 1, 9, 1, 95), line("r9", 5, 9, 1), line("r3", 4, 9, 1, jan="2"), line("r4", 4, 9, 1, store="B"),
        line("b1", 1, 9, -1), line("b2", 4, 0, -1, store="﻿A"), line("b3", 1, 8, -1), line("b4", 5, 9, -1), line("b4", 5, 9, -1),
        line("b5", 30, 9, -1), line("b6", 6, None, -1), line("b7", 6, 24, -1),
    ]
    found = sorted((r["receipt_id"], r["sale_receipt_id"], r["sale_unit_price"]) for r in returns.match_returns_to_sales(spark.createDataFrame(rows, LINE)).collect())
    none = (None, None)
    assert found == [("b1", "r2", 95), ("b2", "r2", 95), ("b3", *none), ("b4", "r9", 100), ("b4", "r9", 100), ("b5", *none), ("b6", *none), ("b7", *none)]


def test_price_changes(spark):
    start = dt.date(2003, 1, 1)
    rows = []
    for i in range(80):
        d = start + dt.timedelta(i)
        price, units = (100, 4) if i < 40 else (150, 3)
        # One store sells at another price; most lines decide.
        rows += [("A", f"{i}-{k}", d.year, d.month, d.day, 9, 0, 0, "1", p, units) for k, p in enumerate([price, price, 120])]
    (change,) = prices.price_change_effect(spark.createDataFrame(rows, LINE)).collect()
    assert tuple(change)[:7] == ("1", start + dt.timedelta(40), 100, 150, 28 * 12, 28 * 9, True)
    assert abs(change["elasticity"] + 0.5) < 1e-12


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_known_months_start_at_midnight_utc(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        feed = spark.sql("""SELECT id AS delivery_id, file AS file_name, timestamp_seconds(unix_date(day) * 86400L + late) AS arrived_at FROM VALUES
            (1, 'a', DATE '2003-02-01', 0), (2, 'a', DATE '2003-02-01', 1), (3, 'a', DATE '2003-04-30', 9), (4, 'b', DATE '2003-05-01', 0) AS t(id, file, day, late)""")
        spans = [(r[0], str(r[1]), str(r[2])) for r in restatements.known_deliveries(feed).orderBy("delivery_id").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert spans == [(1, "2003-02-01", "2003-03-01"), (2, "2003-03-01", "2003-05-01"), (3, "2003-05-01", "2003-06-01"), (4, "2003-05-01", "2003-06-01")]
