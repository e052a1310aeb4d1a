"""Schemas of the point-of-sale tables and the domain constants."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty fields of a till line, in the order the tills write them.
POS_FIELDS: list[tuple[str, T.DataType]] = [
    ("location", T.StringType()),
    ("receipt_id", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("weekday", T.IntegerType()),
    ("holiday_flag", T.StringType()),
    ("hour", T.IntegerType()),
    ("minute", T.IntegerType()),
    ("second", T.IntegerType()),
    ("buyer_sex", T.StringType()),
    ("buyer_age", T.StringType()),
    ("item_name", T.StringType()),
    ("jan_code", T.StringType()),
    ("unit_price", T.LongType()),
    ("quantity", T.LongType()),
    ("total_price", T.LongType()),
    ("maker", T.StringType()),
    ("category_code", T.StringType()),
    ("category_name", T.StringType()),
]

POS_COLUMNS: list[str] = [name for name, _ in POS_FIELDS]

POS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POS_FIELDS])

# Raw text schema: every field as read from the file, before typing.
POS_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in POS_COLUMNS])

INT_COLUMNS = [n for n, t in POS_FIELDS if isinstance(t, T.IntegerType)]
LONG_COLUMNS = [n for n, t in POS_FIELDS if isinstance(t, T.LongType)]
TEXT_COLUMNS = [n for n, t in POS_FIELDS if isinstance(t, T.StringType)]

# Columns added by ingest: the calendar date and the holiday flag as a boolean.
INGEST_EXTRA = [("sale_date", T.DateType()), ("is_holiday", T.BooleanType())]

# Byte-order mark that some tills put before the first store name of a file.
BOM = "\ufeff"

# Target ("nutrition product") categories, exact text with full-width parentheses
# and the katakana middle dot U+30FB.
TARGET_CATEGORIES: list[str] = [
    "滋養強壮ドリンク（一般品）",
    "滋養強壮ドリンク（医薬部外品）",
    "栄養補給ドリンク",
    "ビネガードリンク",
    "栄養補給錠剤・錠菓",
    "栄養補給菓子",
    "その他栄養補給食品",
]

# Rice-ball category and the label its unit count is reported under.
RICE_BALL_CATEGORY = "おにぎり・おむすび"
RICE_BALL_LABEL = "onigiri"

# Names of the category lists in the category_sets table.
TARGET_SET = "target"
RICE_BALL_SET = "rice_ball"

# Japanese day names for till weekdays 1 (Monday) to 7 (Sunday).
WEEKDAY_NAMES: list[str] = ["月", "火", "水", "木", "金", "土", "日"]

# Stores of the daily store reports and the folder aliases they are written under.
DAILY_REPORT_STORES: dict[str, str] = {
    "オフィス街1": "Office1",
    "オフィス街4": "Office4",
    "駅前3": "Station3",
    "ロードサイド1": "RoadSide1",
}

# Report folder names, one per whole job.
REPORT_FOLDERS: dict[str, str] = {
    "onigiri_count_report": "onigiriCount",
    "target_avg_price_report": "nutritionDrinkAverageCost",
    "daily_target_sales_store_reports": "nutritionDrinkSalesByDate",
    "store_total_sales_report": "RatioOfEnegryProductSalesByLocation",
    "daily_weekday_share_report": "nutritionRatioByDayOfWeek",
    "onigiri_units_by_item_report": "onigiriCountByType",
}
