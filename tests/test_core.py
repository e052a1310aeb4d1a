"""The core sales analyses against their DuckDB formulations."""

from __future__ import annotations

import pytest
from pos_compare import assert_same_rows

from tillstat.plans import core

CASES = [
    (core.run_category_units, core.CATEGORY_UNITS_SQL),
    (core.run_category_units_by_item, core.CATEGORY_UNITS_BY_ITEM_SQL),
    (core.run_average_price_by_store, core.AVERAGE_PRICE_BY_STORE_SQL),
    (core.run_daily_sales_by_store, core.DAILY_SALES_BY_STORE_SQL),
    (core.run_total_sales_by_store, core.TOTAL_SALES_BY_STORE_SQL),
    (core.run_target_share_by_store, core.TARGET_SHARE_BY_STORE_SQL),
    (core.run_daily_and_weekday_share, core.DAILY_AND_WEEKDAY_SHARE_SQL),
    (core.run_price_weighted_daily_share, core.PRICE_WEIGHTED_DAILY_SHARE_SQL),
    (core.run_weekday_share, core.WEEKDAY_SHARE_SQL),
    (core.run_weekday_column_check, core.WEEKDAY_COLUMN_CHECK_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, run, sql):
    assert_same_rows(run(spark, root), duck, sql)


def test_units_by_item_sum_to_category_units(spark, root):
    total = core.run_category_units(spark, root).collect()[0]["units"]
    by_item = core.run_category_units_by_item(spark, root).groupBy().sum("units").collect()[0][0]
    assert total == by_item


def test_unknown_category_gives_no_row(spark, root):
    from tillstat.sources.tables import PosTables

    lines = PosTables(spark, root).receipt_lines
    assert core.category_units(lines, ["no such category"], "x").count() == 0


def test_share_single_scan_no_python(spark, root):
    df = core.run_daily_and_weekday_share(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
