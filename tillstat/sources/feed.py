"""The raw till feed: deliveries, current lines, validation and parsing.

``pos_feed`` holds one row per line of one delivery of one file.  The latest
delivery of a file name (greatest ``arrived_at``, ties by greatest
``delivery_id``) replaces all earlier ones.  A good line has exactly twenty
comma-separated fields with no quoting; the first line of a delivery starts
with a U+FEFF that is not part of the store name.

Plan shape at scale: deliveries are first reduced to one row each (a grouped
aggregate with a map-side partial step), the current delivery per file is
picked from that small table, and the lines are then filtered by a semi-join
against it - the feed itself is never shuffled by file name, so a huge file
does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstat.functions.columns import calendar_date
from tillstat.schema import BOM, POS_FIELDS

# Validation reasons, in the order the checks are applied.
REASONS = ["field_count", "empty_category", "not_integer", "bad_weekday", "bad_date"]

_INT_FIELDS = {"year", "month", "day", "weekday", "unit_price", "quantity", "total_price"}
_OPTIONAL_INT_FIELDS = {"hour", "minute", "second"}
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery: (delivery_id, file_name, arrived_at, lines)."""
    return feed.groupBy("delivery_id", "file_name", "arrived_at").agg(F.count(F.lit(1)).alias("lines"))


def _latest_key() -> Column:
    return F.struct("arrived_at", "delivery_id")


def current_deliveries(feed: DataFrame) -> DataFrame:
    """The latest delivery of every file name: (file_name, delivery_id, arrived_at)."""
    return (
        deliveries(feed)
        .groupBy("file_name")
        .agg(F.max(_latest_key()).alias("_k"))
        .select("file_name", F.col("_k.delivery_id").alias("delivery_id"), F.col("_k.arrived_at").alias("arrived_at"))
    )


def current_lines(feed: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file."""
    # The current-delivery table shrinks the feed to one row per file; the
    # adaptive planner measures it after its shuffle and broadcasts it when
    # small, else keeps a shuffle join.
    keep = current_deliveries(feed).select("delivery_id")
    return feed.join(keep, "delivery_id", "left_semi")


def clean_line(line: str | Column = "line", line_no: str | Column = "line_no") -> Column:
    """The line with the byte-order mark of line 1 removed."""
    ln = F.col(line) if isinstance(line, str) else line
    no = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.when((no == 1) & ln.startswith(BOM), ln.substr(F.lit(2), F.length(ln))).otherwise(ln)


def split_fields(line: Column) -> Column:
    """Every comma splits, with no quoting; trailing empty fields are kept."""
    return F.split(line, ",", -1)


def _field(fields: Column, name: str) -> Column:
    return F.get(fields, [n for n, _ in POS_FIELDS].index(name))


def _type_of(name: str):
    return dict(POS_FIELDS)[name]


def _is_integer(text: Column, name: str) -> Column:
    """Decimal text; money and units must also fit their column, as no later check looks at them."""
    decimal = text.rlike(_INTEGER_TEXT)
    return decimal if name in ("year", "month", "day", "weekday") else decimal & text.try_cast(_type_of(name)).isNotNull()


def reason(fields: Column) -> Column:
    """The first failing check of a split line, or NULL for a good line."""
    ints_ok = F.lit(True)
    for name in _INT_FIELDS:
        ints_ok = ints_ok & _is_integer(_field(fields, name), name)
    for name in _OPTIONAL_INT_FIELDS:
        f = _field(fields, name)
        ints_ok = ints_ok & ((f == "") | _is_integer(f, name))
    weekday = _field(fields, "weekday").try_cast("int")
    date = calendar_date(*[_field(fields, n).try_cast("int") for n in ("year", "month", "day")])
    return (
        F.when(F.size(fields) != 20, F.lit("field_count"))
        .when(_field(fields, "category_name") == "", F.lit("empty_category"))
        .when(~ints_ok, F.lit("not_integer"))
        .when(~F.coalesce(weekday.between(1, 7), F.lit(False)), F.lit("bad_weekday"))
        .when(date.isNull(), F.lit("bad_date"))
    )


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column computed exactly once per row.

    The value goes through a one-element generator: the optimizer cannot
    push a later filter on it below the generator, so the expression is not
    copied into that filter and evaluated a second time.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def classify_text(lines: DataFrame, text: Column) -> DataFrame:
    """Add ``fields`` (``text`` split on commas) and ``reason`` (NULL when good),
    each evaluated once per line."""
    with_fields = _once(lines, "fields", split_fields(text))
    return _once(with_fields, "reason", reason(F.col("fields")))


def classify(lines: DataFrame) -> DataFrame:
    """Classify feed rows: line 1 loses its byte-order mark before the split."""
    return classify_text(lines, clean_line())


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "delivery_id", "line_no", "line", "reason")


def typed_fields(fields: Column) -> list[Column]:
    """The twenty typed columns of a good split line; empty text is NULL."""
    out = []
    for name, dtype in POS_FIELDS:
        f = F.nullif(_field(fields, name), F.lit(""))
        out.append((f if dtype.typeName() == "string" else f.cast(dtype)).alias(name))
    return out


INGEST_COLUMNS = [n for n, _ in POS_FIELDS] + ["sale_date", "is_holiday", "file_name", "line_no"]


def parse_good_lines(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed receipt lines of the good lines, with sale_date, is_holiday,
    file_name and line_no (plus any ``keep`` columns of the feed)."""
    keep = keep or []
    good = classified.where(F.col("reason").isNull())
    return _dated(good.select(*typed_fields(F.col("fields")), "file_name", "line_no", *keep)).select(*INGEST_COLUMNS, *keep)


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sale_date", calendar_date()).withColumn("is_holiday", F.col("holiday_flag").eqNullSafe(F.lit("1")))


def typed_lines(classified: DataFrame, columns: list[str], bad_columns: list[str]) -> DataFrame:
    """Classified lines to keep for several readers: the typed ``columns`` of good lines, ``bad_columns`` of bad ones.

    Readers neither split nor cast a line again.
    """
    good = F.col("reason").isNull()
    typed = {name: column for column, (name, _) in zip(typed_fields(F.col("fields")), POS_FIELDS)}
    return classified.select(
        "reason", *[F.when(~good, F.col(c)).alias(c) for c in bad_columns], *[F.when(good, typed[c]).alias(c) for c in columns])


def good_rows(typed: DataFrame, columns: list[str]) -> DataFrame:
    """The good ones of ``typed_lines`` with sale_date and is_holiday."""
    return _dated(typed.where(F.col("reason").isNull()).select(*columns))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Every malformed line of the current deliveries, with its first failing reason."""
    return bad_lines(classify(current_lines(feed)))


def ingest_rows(feed: DataFrame) -> DataFrame:
    """Typed rows of the current good lines, repeats kept."""
    return parse_good_lines(classify(current_lines(feed)))
