"""Revenue-mix and day-by-day analyses against their DuckDB formulations."""

from __future__ import annotations

import pytest
from pos_compare import assert_same_rows

from tillstat.plans import mix, timeseries

CASES = [
    (mix.run_monthly_target_sales_by_store, mix.MONTHLY_TARGET_SALES_BY_STORE_SQL),
    (mix.run_category_sales_by_store_day, mix.CATEGORY_SALES_BY_STORE_DAY_SQL),
    (mix.run_sales_rollup_site_store_category, mix.SALES_ROLLUP_SITE_STORE_CATEGORY_SQL),
    (mix.run_hourly_sales_by_store, mix.HOURLY_SALES_BY_STORE_SQL),
    (mix.run_weekday_hour_profile, mix.WEEKDAY_HOUR_PROFILE_SQL),
    (mix.run_holiday_lift_by_category, mix.HOLIDAY_LIFT_BY_CATEGORY_SQL),
    (mix.run_target_share_by_site_type, mix.TARGET_SHARE_BY_SITE_TYPE_SQL),
    (mix.run_category_mix_by_store, mix.CATEGORY_MIX_BY_STORE_SQL),
    (mix.run_maker_share_of_target, mix.MAKER_SHARE_OF_TARGET_SQL),
    (mix.run_returns_by_store, mix.RETURNS_BY_STORE_SQL),
    (mix.run_total_price_mismatch, mix.TOTAL_PRICE_MISMATCH_SQL),
    (timeseries.run_cumulative_target_sales, timeseries.CUMULATIVE_TARGET_SALES_SQL),
    (timeseries.run_moving_avg_target_sales, timeseries.MOVING_AVG_TARGET_SALES_SQL),
    (timeseries.run_week_over_week_target_sales, timeseries.WEEK_OVER_WEEK_TARGET_SALES_SQL),
    (timeseries.run_store_rank_by_day, timeseries.STORE_RANK_BY_DAY_SQL),
    (timeseries.run_store_day_gaps, timeseries.STORE_DAY_GAPS_SQL),
    (timeseries.run_item_demand_spikes, timeseries.ITEM_DEMAND_SPIKES_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, run, sql):
    assert_same_rows(run(spark, root), duck, sql)


def test_category_mix_adds_up(spark, root):
    df = mix.run_category_mix_by_store(spark, root)
    sums = df.groupBy("location", "store_amount").sum("amount").collect()
    assert all(r["sum(amount)"] == r["store_amount"] for r in sums)
