"""Receipt, barcode, quality and basket analyses against DuckDB and brute force."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pos_compare import assert_same_rows
from pyspark.sql import functions as F

from tillstat.plans import baskets, items, quality, receipts
from tillstat.schema import POS_FIELDS

CASES = [
    (receipts.run_receipt_summary, receipts.RECEIPT_SUMMARY_SQL),
    (receipts.run_basket_size_by_store_day, receipts.BASKET_SIZE_BY_STORE_DAY_SQL),
    (receipts.run_median_receipt_amount_by_store, receipts.MEDIAN_RECEIPT_AMOUNT_BY_STORE_SQL),
    (receipts.run_buyer_segment_target_share, receipts.BUYER_SEGMENT_TARGET_SHARE_SQL),
    (items.run_item_price_history, items.ITEM_PRICE_HISTORY_SQL),
    (items.run_item_first_last_seen, items.ITEM_FIRST_LAST_SEEN_SQL),
    (items.run_product_master_drift, items.PRODUCT_MASTER_DRIFT_SQL),
    (items.run_jan_code_conflicts, items.JAN_CODE_CONFLICTS_SQL),
    (items.run_top_items_by_category, items.TOP_ITEMS_BY_CATEGORY_SQL),
    (quality.run_repeated_lines, quality.REPEATED_LINES_SQL),
    (quality.run_unknown_store_lines, quality.UNKNOWN_STORE_LINES_SQL),
    (quality.run_column_profile, quality.COLUMN_PROFILE_SQL),
    (baskets.run_category_pair_cooccurrence, baskets.CATEGORY_PAIR_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, run, sql):
    assert_same_rows(run(spark, root), duck, sql)


def _receipt_baskets(duck):
    rows = duck.sql("SELECT receipt_id, list(DISTINCT category_name) FROM receipt_lines GROUP BY 1").fetchall()
    return [frozenset(r[1]) for r in rows]


def test_frequent_sets_match_brute_force(spark, small_root):
    from pos_compare import duck_views

    con = duck_views(small_root)
    bs = _receipt_baskets(con)
    n = len(bs)
    min_support = 0.01
    counts: Counter = Counter()
    for b in bs:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(b), k):
                counts[s] += 1
    want = {s: c for s, c in counts.items() if c >= min_support * n}
    got = {tuple(r["items"]): r["receipts"] for r in baskets.run_frequent_category_sets(spark, small_root).collect()}
    assert got == want
    rules = baskets.run_association_rules_categories(spark, small_root).collect()
    expect_rules = {}
    for s, c in want.items():
        if len(s) < 2:
            continue
        for cons in s:
            ante = tuple(x for x in s if x != cons)
            conf = c / want[ante]
            if conf >= 0.3:
                expect_rules[(ante, cons)] = (c / n, conf, conf / (want[(cons,)] / n))
    got_rules = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"]) for r in rules}
    assert set(got_rules) == set(expect_rules)
    for k, v in expect_rules.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got_rules[k], v))


def test_receipt_sample_whole_and_reproducible(spark, root, duck):
    a = receipts.run_receipt_sample_by_store(spark, root)
    b = receipts.run_receipt_sample_by_store(spark, root)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    full = {r[0]: r for r in duck.sql(
        f"SELECT receipt_id, location, lines, amount FROM {receipts.RECEIPTS_SQL}").fetchall()}
    for r in ra:
        assert full[r[0]] == r
    per_store = Counter(r[1] for r in full.values())
    kept = Counter(r[1] for r in ra)
    for s, n in per_store.items():
        assert abs(kept.get(s, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 1


def test_few_lines_without_copy_are_grouped(spark):
    # Made-up lines: 20,000 different ones, of which three come again, one of them without a barcode.
    columns = [F.lit(1).cast(kind).alias(name) for name, kind in POS_FIELDS if name not in ("receipt_id", "jan_code")]
    lines = spark.range(20000).select(F.col("id").cast("string").alias("receipt_id"), F.when(F.col("id") != 7, "4").alias("jan_code"), *columns)
    lines = lines.unionByName(lines.where("receipt_id IN ('7', '8', '9')")).unionByName(lines.where("receipt_id = '9'"))
    assert 7 <= quality.possible_repeats(lines).count() < 100
    assert sorted((r.receipt_id, r.jan_code, r.copies) for r in quality.repeated_lines(lines).collect()) == [("7", None, 2), ("8", "4", 2), ("9", "4", 3)]
