"""Price index and weekday test against their SQL formulations and on hand-made lines."""

from __future__ import annotations

import math

import pytest
from pos_compare import assert_same_rows, data_dir, duck_views

from tillstat.plans import price_index, weekday_effect

SOLD = "category_name string, jan_code string, year int, month int, day int, unit_price long, quantity long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_index_matches_sql(spark, scale):
    assert_same_rows(price_index.run_category_price_index(spark, data_dir(scale)), duck_views(data_dir(scale)), price_index.CATEGORY_PRICE_INDEX_SQL)


def test_price_index_ignores_what_is_bought(spark):
    """Customers move to the dearer product; only in May does a price change, after a month without sales of both."""
    sold = [("1", 1, 100, 9), ("2", 1, 300, 1), ("1", 2, 100, 1), ("2", 2, 300, 9), ("3", 3, 50, 1), ("3", 5, 100, 2), ("3", 5, 100, -1), ("4", 5, 7, 1)]
    lines = spark.createDataFrame([("c", jan, 2003, month, 1, price, n) for jan, month, price, n in sold], SOLD)
    found = [(r["month_start"].month, r["matched_items"], r["change"], round(r["price_index"], 9)) for r in price_index.category_price_index(lines).orderBy("month_start").collect()]
    assert found == [(1, 0, None, 100.0), (2, 2, 1.0, 100.0), (3, 0, None, 100.0), (5, 1, 2.0, 200.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekday_effect_matches_sql(spark, scale):
    columns = ["location", "receipts", "target_receipts", "degrees", "chi_square", "least_expected"]
    assert_same_rows(weekday_effect.run_weekday_effect_on_target(spark, data_dir(scale)), duck_views(data_dir(scale)), weekday_effect.WEEKDAY_EFFECT_SQL, columns)


def test_chi_square_tail_equals_tabulated_values():
    """Points that a chi-square variable with 1 to 7 degrees of freedom exceeds with probability 0.05."""
    for degrees, x in enumerate((3.841459, 5.991465, 7.814728, 9.487729, 11.070498, 12.591587, 14.067140), 1):
        assert math.isclose(weekday_effect.chi_square_tail(x, degrees), 0.05, rel_tol=1e-6)
    assert weekday_effect.chi_square_tail(0.0, 3) == 1.0


def test_only_a_real_weekday_effect_is_significant(spark):
    """Store A sells target products on Mondays only, B equally on all days, C has a single weekday."""
    rows = [("A", f"a{i}", 1 + i % 2, "t" if i % 2 == 0 else "x") for i in range(80)]
    rows += [("B", f"b{i}", 1 + i % 2, "t" if i % 4 < 2 else "x") for i in range(80)] + [("C", f"c{i}", 3, "t" if i % 2 else "x") for i in range(9)]
    lines = spark.createDataFrame(rows + rows[:5], "location string, receipt_id string, weekday int, category_name string")
    found = {r["location"]: r for r in weekday_effect.weekday_effect_on_target(lines, ["t"]).collect()}
    assert {s: r["significant"] for s, r in found.items()} == {"A": True, "B": False, "C": False}
    assert (found["A"]["chi_square"], found["A"]["p_value"], found["A"]["least_expected"], found["A"]["receipts"]) == (80.0, 0.0, 20.0, 80)
    assert (found["B"]["chi_square"], found["B"]["p_value"]) == (0.0, 1.0)
    assert found["C"]["p_value"] is None and found["C"]["degrees"] == 0
