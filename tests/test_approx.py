"""Approximate analyses checked against exact answers and their stated bounds."""

from __future__ import annotations

import math

from tillstat.plans import approx, receipts


def test_distinct_receipts_within_bounds(spark, root, duck):
    got = {(r[0], r[1]): r[2] for r in approx.run_approx_distinct_receipts_by_store_day(spark, root).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck.sql(f"""
        SELECT store, sale_date, count(DISTINCT receipt_id) FROM {receipts.LINES_SQL}
        WHERE sale_date IS NOT NULL GROUP BY 1, 2""").fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_distinct_items_within_bounds(spark, root, duck):
    got = {r[0]: r[1] for r in approx.run_approx_distinct_items_by_store(spark, root).collect()}
    exact = dict(duck.sql(f"SELECT store, count(DISTINCT jan_code) FROM {receipts.LINES_SQL} GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_window(spark, root, duck):
    amounts: dict[str, list[int]] = {}
    for loc, a in duck.sql(f"SELECT location, amount FROM {receipts.RECEIPTS_SQL}").fetchall():
        amounts.setdefault(loc, []).append(a)
    for r in approx.run_approx_receipt_amount_quantiles(spark, root).collect():
        xs = sorted(amounts[r["location"]])
        n = len(xs)
        assert r["receipts"] == n
        slack = max(1, int(0.01 * n))
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_top_items_bounds(spark, root, duck):
    exact = dict(duck.sql(
        "SELECT jan_code, CAST(sum(quantity) AS BIGINT) FROM receipt_lines WHERE quantity > 0 GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r[0]: r[1] for r in approx.run_approx_top_items(spark, root).collect()}
    for code, units in exact.items():
        if units >= 0.005 * total:
            assert code in got
        if units < 0.004 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * total
