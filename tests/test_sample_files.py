"""A small hand-made pair of till files with exactly known results.

The lines are made up for the test.  They cover: a byte-order mark at the
start of each file, a stray double quote, a stored total that differs from
price times quantity, half-width parentheses (not a target category), an
empty field mid-line, an average of exactly 100.125, price squared above
2^31, and a sale with its return (zero denominators).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tillstat.functions.text import two_decimals
from tillstat.plans import core, feed_jobs
from tillstat.schema import DAILY_REPORT_STORES, RICE_BALL_CATEGORY, TARGET_CATEGORIES

JANUARY = """\
オフィス街1,1,2003,01,06,1,,08,00,00,1,2,鮭おにぎり,0400000000011,120,2,240,A社,101,おにぎり・おむすび
オフィス街1,1,2003,01,06,1,,08,00,00,1,2,ドリンクA,0400000000028,200,3,600,B社,201,滋養強壮ドリンク（一般品）
オフィス街1,2,2003,01,06,1,,12,10,05,2,3,"特製弁当,0400000000035,500,1,450,A社,102,弁当
オフィス街1,3,2003,01,13,1,1,09,30,00,1,3,ドリンクB,0400000000042,150,1,150,B社,202,滋養強壮ドリンク（医薬部外品）
オフィス街1,3,2003,01,13,1,1,09,30,00,1,3,梅おにぎり,0400000000059,100,3,300,A社,101,おにぎり・おむすび
オフィス街1,4,2003,01,07,2,,18,45,10,2,2,ドリンクC,0400000000066,300,1,300,B社,299,滋養強壮ドリンク(一般品)
"""

FEBRUARY = """\
住宅街1,5,2003,02,02,7,1,10,00,00,2,4,栄養バー,0400000000073,130,2,260,C社,206,栄養補給菓子
住宅街1,5,2003,02,02,7,1,10,00,00,2,4,栄養ゼリー,0400000000080,180,1,180,,207,その他栄養補給食品
ロードサイド1,6,2003,02,11,2,1,07,15,00,1,3,ドリンクD,0400000000097,100,7,700,B社,203,栄養補給ドリンク
ロードサイド1,6,2003,02,11,2,1,07,15,00,1,3,黒酢,0400000000103,101,1,101,C社,204,ビネガードリンク
ロードサイド1,7,2003,02,11,2,1,15,00,00,1,4,商品券,0400000000110,50000,1,50000,D社,901,金券
駅前1,8,2003,02,14,5,,20,00,00,2,1,錠菓,0400000000127,110,1,110,C社,205,栄養補給錠剤・錠菓
駅前1,9,2003,02,14,5,,20,05,00,2,1,錠菓,0400000000127,110,-1,-110,C社,205,栄養補給錠剤・錠菓
"""


@pytest.fixture(scope="module", params=["two files", "one joined file"])
def lines(spark, request):
    folder = tempfile.mkdtemp(prefix="till-files-")
    if request.param == "two files":
        for name, text in (("2003-01.csv", JANUARY), ("2003-02.csv", FEBRUARY)):
            with open(os.path.join(folder, name), "w", encoding="utf-8-sig") as f:
                f.write(text)
    else:
        with open(os.path.join(folder, "2003.csv"), "w", encoding="utf-8") as f:
            f.write("\ufeff" + JANUARY + "\ufeff" + FEBRUARY)
    return feed_jobs.scan_pos_csv(spark, folder)


def test_all_lines_read(lines):
    assert lines.count() == 13
    assert lines.where("location LIKE '\ufeff%'").count() == 0


def test_units(lines):
    assert [tuple(r) for r in core.category_units(lines, [RICE_BALL_CATEGORY], "onigiri").collect()] == [
        ("onigiri", 5)]
    assert sorted(tuple(r) for r in core.category_units_by_item(lines, [RICE_BALL_CATEGORY]).collect()) == [
        ("梅おにぎり", 3), ("鮭おにぎり", 2)]
    assert core.category_units(lines, ["none"], "x").count() == 0


def test_prices_and_store_totals(lines):
    avg = {r[0]: r[1] for r in core.average_price_by_store(lines, TARGET_CATEGORIES).collect()}
    assert avg == {"オフィス街1": 750 / 4, "ロードサイド1": 801 / 8, "住宅街1": 440 / 3, "駅前1": None}
    text = {r[0]: r[1] for r in core.average_price_by_store(lines, TARGET_CATEGORIES)
            .select("location", two_decimals("avg_price")).collect()}
    assert text == {"オフィス街1": "187.50", "ロードサイド1": "100.13", "住宅街1": "146.67", "駅前1": "NaN"}
    share = {r[0]: tuple(r[1:]) for r in core.target_share_by_store(lines, TARGET_CATEGORIES).collect()}
    assert share == {"オフィス街1": (2040, 750, 750 / 2040), "ロードサイド1": (50801, 801, 801 / 50801),
                     "住宅街1": (440, 440, 1.0), "駅前1": (0, 0, None)}


def test_daily_sales(lines):
    got = sorted(tuple(r) for r in core.daily_sales_by_store(lines, TARGET_CATEGORIES, DAILY_REPORT_STORES)
                 .select("location", "sale_date", "weekday", "is_holiday", "sales").collect())
    assert got == [("オフィス街1", dt.date(2003, 1, 6), 1, False, 600),
                   ("オフィス街1", dt.date(2003, 1, 13), 1, True, 150),
                   ("ロードサイド1", dt.date(2003, 2, 11), 2, True, 801)]


def test_shares(lines):
    a = {(r[0], r[1]): (r[3], r[4]) for r in core.daily_and_weekday_share(lines, TARGET_CATEGORIES).collect()}
    b = {(r[0], r[1]): (r[3], r[4]) for r in core.price_weighted_daily_share(lines, TARGET_CATEGORIES).collect()}
    d = dt.date
    assert a == {("オフィス街1", d(2003, 1, 6)): (600 / 1340, 750 / 1790),
                 ("オフィス街1", d(2003, 1, 13)): (150 / 450, 750 / 1790),
                 ("オフィス街1", d(2003, 1, 7)): (0.0, 0.0),
                 ("ロードサイド1", d(2003, 2, 11)): (801 / 50801, 801 / 50801),
                 ("住宅街1", d(2003, 2, 2)): (1.0, 1.0),
                 ("駅前1", d(2003, 2, 14)): (None, None)}
    assert {k: v[0] for k, v in b.items()} == {
        ("オフィス街1", d(2003, 1, 6)): 120000 / 398800, ("オフィス街1", d(2003, 1, 13)): 22500 / 52500,
        ("オフィス街1", d(2003, 1, 7)): 0.0, ("ロードサイド1", d(2003, 2, 11)): 80201 / 2500080201,
        ("住宅街1", d(2003, 2, 2)): 1.0, ("駅前1", d(2003, 2, 14)): None}
    assert all(b[k][1] == a[k][1] for k in a)


def test_malformed_lines_are_reported(spark):
    base = JANUARY.splitlines()[1]
    parts = base.split(",")
    # Made-up broken variants of one good line.
    broken = {
        ",".join(parts[:19]): "field_count",
        ",".join(parts[:19]) + ",": "empty_category",
        "": "field_count",
        base + ",extra": "field_count",
        base.replace("ドリンクA", "ドリ,ンクA"): "field_count",
        ",".join(parts[:14] + ["abc"] + parts[15:]): "not_integer",
        ",".join(parts[:5] + ["8"] + parts[6:]): "bad_weekday",
        ",".join(parts[:3] + ["02", "30"] + parts[5:]): "bad_date",
    }
    folder = tempfile.mkdtemp(prefix="till-bad-")
    with open(os.path.join(folder, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(broken) + "\n")
    got = sorted((r["line"], r["reason"]) for r in feed_jobs.validate_pos_lines(spark, folder).collect())
    assert got == sorted(broken.items())
