"""Jobs over the raw till feed: validation with quarantine, ingest into the
typed table, per-file quality, redelivery differences and delivery
lateness; plus the legacy CSV export and the curated analysis table.

Jobs that write take their output folders from the shared work folder of
the session (``spark.checkpoint.dir``), and always validate before they
replace anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstat.functions.columns import amount, calendar_date, in_categories, is_holiday, strip_bom
from tillstat.functions.lookups import with_site_type
from tillstat.schema import POS_COLUMNS, POS_FIELDS, TEXT_COLUMNS
from tillstat.session import output_path, work_root
from tillstat.sources import feed as fd
from tillstat.sources.sinks import read_text_folders, write_table, write_text_folders
from tillstat.sources.tables import PosTables

QUARANTINE_SCHEMA = "file_name string, delivery_id bigint, line_no bigint, line string, reason string"

INGEST_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in POS_FIELDS]
    + [T.StructField("sale_date", T.DateType()), T.StructField("is_holiday", T.BooleanType()),
       T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)

# ---------------------------------------------------------------- validation


def write_quarantine(bad: DataFrame, path: str) -> DataFrame:
    """Write rejected lines (replacing earlier ones) and return them as read back."""
    write_table(bad, path)
    return bad.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(path)


def validated_rows(feed: DataFrame, quarantine: str) -> DataFrame:
    """The typed current good lines, after the rejected ones are written to ``quarantine``.

    Lines are checked once; the result is kept in the checkpoint folder for both uses.
    """
    work_root(feed.sparkSession)
    classified = fd.classify(fd.current_lines(feed)).checkpoint()
    write_quarantine(fd.bad_lines(classified), quarantine)
    return fd.parse_good_lines(classified)


def validate_pos_feed(spark: SparkSession, feed: DataFrame, quarantine: str) -> DataFrame:
    """Bad lines of the current deliveries, written to ``quarantine``."""
    return write_quarantine(fd.validate_feed(feed), quarantine)


def run_validate_pos_feed(spark: SparkSession, root: str) -> DataFrame:
    feed = PosTables(spark, root).pos_feed
    return validate_pos_feed(spark, feed, output_path(spark, root, "quarantine", "validate_pos_feed"))


# ---------------------------------------------------------------- ingest


def ingest_pos_feed(spark: SparkSession, feed: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Validate (quarantining rejected lines), then write the current good
    lines as a typed Parquet table partitioned by year and month, replacing
    the previous table.  Returns the table as read back."""
    rows = validated_rows(feed, quarantine)
    write_table(rows.hint("rebalance", "year", "month"), table, partition_by=["year", "month"])
    return read_ingested(spark, table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(table).select(*fd.INGEST_COLUMNS)


def run_ingest_pos_feed(spark: SparkSession, root: str) -> DataFrame:
    feed = PosTables(spark, root).pos_feed
    return ingest_pos_feed(spark, feed, output_path(spark, root, "tables", "receipt_lines_ingested"),
                           output_path(spark, root, "quarantine", "ingest_pos_feed"))


# ---------------------------------------------------------------- per-file quality


def feed_quality_by_file(feed: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, its current delivery, and the current
    delivery's good lines and bad lines by reason."""
    per_file = fd.deliveries(feed).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(F.struct("arrived_at", "delivery_id", "lines")).alias("_cur"),
    )
    counts = fd.classify(fd.current_lines(feed)).groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("good_lines"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in fd.REASONS],
    )
    return per_file.join(counts, "file_name", "left").select(
        "file_name", "deliveries", F.col("_cur.delivery_id").alias("current_delivery_id"),
        F.col("_cur.arrived_at").alias("arrived_at"), F.col("_cur.lines").alias("lines"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["good_lines", *fd.REASONS]],
    )


def run_feed_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    return feed_quality_by_file(PosTables(spark, root).pos_feed)


# ---------------------------------------------------------------- redeliveries


def delivery_sequence(feed: DataFrame) -> DataFrame:
    """Deliveries with the one before them of the same file (NULL for the first)."""
    w = Window.partitionBy("file_name").orderBy("arrived_at", "delivery_id")
    return fd.deliveries(feed).withColumn("previous_delivery_id", F.lag("delivery_id").over(w))


def redelivery_diff(feed: DataFrame) -> DataFrame:
    """Lines same, changed, added and removed between each redelivery and the
    delivery it replaces, compared by line number (line 1 without its mark).

    Both deliveries' lines are keyed by (new delivery, line number) and
    matched with one full outer join, hash-partitioned on that pair.
    """
    pairs = (
        delivery_sequence(feed).where(F.col("previous_delivery_id").isNotNull())
        .select("delivery_id", "file_name", "previous_delivery_id")
    )
    text = feed.select("delivery_id", "line_no", fd.clean_line().alias("text"))
    new = text.join(pairs.select("delivery_id"), "delivery_id").withColumnRenamed("text", "new_text")
    old = text.withColumnRenamed("delivery_id", "previous_delivery_id").join(
        pairs.select("delivery_id", "previous_delivery_id"), "previous_delivery_id"
    ).select("delivery_id", "line_no", F.col("text").alias("old_text"))
    both = new.join(old, ["delivery_id", "line_no"], "full_outer")
    counts = both.groupBy("delivery_id").agg(
        F.count_if(F.col("new_text") == F.col("old_text")).alias("same"),
        F.count_if(F.col("new_text") != F.col("old_text")).alias("changed"),
        F.count_if(F.col("old_text").isNull()).alias("added"),
        F.count_if(F.col("new_text").isNull()).alias("removed"),
    )
    return pairs.join(counts, "delivery_id", "left").select(
        "file_name", "delivery_id", "previous_delivery_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["same", "changed", "added", "removed"]],
    )


def run_redelivery_diff(spark: SparkSession, root: str) -> DataFrame:
    return redelivery_diff(PosTables(spark, root).pos_feed)


# ---------------------------------------------------------------- lateness


LATE_AFTER_HOURS = 72.0


def delivery_lateness(deliveries: DataFrame) -> DataFrame:
    """Lateness of deliveries (rows of ``feed.deliveries``) after the close
    of their file's month: due at 00:00 UTC on the next month's first day."""
    month_start = F.to_date(F.concat(F.substring("file_name", 1, 7), F.lit("-01")), "yyyy-MM-dd")
    due_day = F.unix_date(F.add_months(month_start, 1)).cast("long")
    hours = (F.unix_micros("arrived_at") - due_day * F.lit(86_400_000_000)) / F.lit(3_600_000_000.0)
    return deliveries.select(
        "delivery_id", "file_name", "arrived_at", month_start.alias("month_start"),
        hours.alias("lateness_hours"), (hours > LATE_AFTER_HOURS).alias("is_late"), "lines")


def late_delivery_audit(feed: DataFrame) -> DataFrame:
    w = Window.partitionBy("file_name").orderBy("arrived_at", "delivery_id")
    audited = delivery_lateness(fd.deliveries(feed)).withColumn("is_redelivery", F.row_number().over(w) > 1)
    return audited.select("delivery_id", "file_name", "arrived_at", "month_start", "lateness_hours", "is_late",
                          "is_redelivery", "lines")


# ---------------------------------------------------------------- legacy CSV export


_PADDED = {"month", "day", "hour", "minute", "second"}


def _pad(c: F.Column, width: int) -> F.Column:
    """Zero-padded decimal text of a non-negative number narrower than
    ``width``; other numbers as plain text (as printf's %0Nd would)."""
    text = c.cast("string")
    return F.when((c >= 0) & (F.length(text) < width), F.lpad(text, width, "0")).otherwise(text)


def _csv_field(name: str, dtype) -> F.Column:
    c = F.col(name)
    if name in _PADDED:
        text = _pad(c, 2)
    elif dtype.typeName() == "string":
        text = c
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("")).otherwise(text)


def csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(written, rejected): headerless 20-field lines with a yyyy-MM folder,
    and the rows that cannot be written because a text field holds a comma,
    carriage return or line feed."""
    unsafe = F.lit(False)
    for name in TEXT_COLUMNS:
        c = F.col(name)
        unsafe = unsafe | F.coalesce(c.contains(",") | c.contains("\r") | c.contains("\n"), F.lit(False))
    flagged = lines.withColumn("_unsafe", unsafe)
    written = flagged.where(~F.col("_unsafe")).select(
        F.concat(_pad(F.col("year"), 4), F.lit("-"), _pad(F.col("month"), 2)).alias("folder"),
        F.concat_ws(",", *[_csv_field(n, t) for n, t in POS_FIELDS]).alias("line"),
    )
    rejected = flagged.where(F.col("_unsafe")).select(*POS_COLUMNS)
    return written, rejected


def export_pos_csv(spark: SparkSession, lines: DataFrame, out: str, rejects: str) -> DataFrame:
    """Write receipt lines as legacy CSV text, one folder per month, and the
    unwritable rows to ``rejects``; returns (folder, line) as read back."""
    written, rejected = csv_lines(lines)
    write_table(rejected, rejects)
    write_text_folders(written.hint("rebalance", "folder"), out)
    return read_text_folders(spark, out)


def run_export_pos_csv(spark: SparkSession, root: str) -> DataFrame:
    return export_pos_csv(spark, PosTables(spark, root).receipt_lines,
                          output_path(spark, root, "export", "pos_csv"), output_path(spark, root, "export", "pos_csv_rejects"))


def scan_pos_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless 20-field POS text files (one line per row, no quoting)
    into typed receipt lines; lines that fail validation are left out.  A
    byte-order mark at the start of any line is removed, so files joined
    end to end read the same as separate files."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(strip_bom("value").alias("line"))
    classified = fd.classify_text(raw, F.col("line"))
    return classified.where(F.col("reason").isNull()).select(*fd.typed_fields(F.col("fields")))


def validate_pos_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of POS text files that fails validation, with the reason."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(strip_bom("value").alias("line"))
    return fd.classify_text(raw, F.col("line")).where(F.col("reason").isNotNull()).select("line", "reason")


# ---------------------------------------------------------------- curated table

CURATED_COLUMNS = POS_COLUMNS + ["sale_date", "is_holiday", "amount", "is_target", "site_type"]


def curated_lines(lines: DataFrame, stores: DataFrame, targets: list[str]) -> DataFrame:
    """Receipt lines with the store name cleaned and sale date, holiday flag,
    amount, target flag and site type added; nothing else altered."""
    cleaned = lines.withColumn("location", strip_bom("location"))
    return (
        with_site_type(cleaned, stores, unknown=None)
        .withColumn("sale_date", calendar_date())
        .withColumn("is_holiday", is_holiday())
        .withColumn("amount", amount())
        .withColumn("is_target", in_categories(targets))
        .select(*CURATED_COLUMNS)
    )


def curate_receipt_lines(spark: SparkSession, lines: DataFrame, stores: DataFrame, targets: list[str],
                         table: str) -> DataFrame:
    """Write the curated lines as Parquet partitioned by sale month (yyyy-MM),
    replacing the previous table; returns the table as read back."""
    curated = curated_lines(lines, stores, targets).withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
    write_table(curated.hint("rebalance", "sale_month"), table, partition_by=["sale_month"])
    schema = curated.schema
    return spark.read.schema(schema).parquet(table).select(*CURATED_COLUMNS)


def run_curate_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    t = PosTables(spark, root)
    return curate_receipt_lines(spark, t.receipt_lines, t.stores, t.targets(),
                                output_path(spark, root, "tables", "receipt_lines_curated"))


# ---------------------------------------------------------------- the same jobs as DuckDB SQL

_INT_SQL = {"year": "INTEGER", "month": "INTEGER", "day": "INTEGER", "weekday": "INTEGER", "hour": "INTEGER",
            "minute": "INTEGER", "second": "INTEGER", "unit_price": "BIGINT", "quantity": "BIGINT",
            "total_price": "BIGINT"}


def _f(name: str) -> str:
    return f"f[{POS_COLUMNS.index(name) + 1}]"


def _int_ok(name: str) -> str:
    fits = "" if name in ("year", "month", "day", "weekday") else f" AND TRY_CAST({_f(name)} AS {_INT_SQL[name]}) IS NOT NULL"
    return f"(regexp_full_match({_f(name)}, '[+-]?[0-9]+'){fits})"


_INTS_OK_SQL = " AND ".join(
    [_int_ok(n) for n in ("year", "month", "day", "weekday", "unit_price", "quantity", "total_price")]
    + [f"({_f(n)} = '' OR {_int_ok(n)})" for n in ("hour", "minute", "second")]
)
_DATE_OF_FIELDS_SQL = (f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({_f('year')} AS INTEGER), "
                       f"TRY_CAST({_f('month')} AS INTEGER), TRY_CAST({_f('day')} AS INTEGER)) AS DATE)")

def classified_feed_sql(current_only: bool = True) -> str:
    """Feed lines (of the current deliveries, or all), split, with the first
    failing reason (NULL when good)."""
    where = ("WHERE delivery_id IN (SELECT arg_max(delivery_id, (arrived_at, delivery_id)) FROM pos_feed "
             "GROUP BY file_name)") if current_only else ""
    return f"""(
SELECT *, CASE
    WHEN len(f) <> 20 THEN 'field_count'
    WHEN {_f('category_name')} = '' THEN 'empty_category'
    WHEN NOT ({_INTS_OK_SQL}) THEN 'not_integer'
    WHEN NOT coalesce(TRY_CAST({_f('weekday')} AS INTEGER) BETWEEN 1 AND 7, false) THEN 'bad_weekday'
    WHEN {_DATE_OF_FIELDS_SQL} IS NULL THEN 'bad_date' END AS reason
FROM (SELECT p.*, string_split(CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2)
                                    ELSE line END, ',') AS f
      FROM pos_feed p {where}))"""


CLASSIFIED_FEED_SQL = classified_feed_sql()

VALIDATE_POS_FEED_SQL = f"""
SELECT file_name, delivery_id, line_no, line, reason FROM {CLASSIFIED_FEED_SQL} WHERE reason IS NOT NULL
"""

_TYPED_SQL = ", ".join(
    f"CAST(NULLIF({_f(n)}, '') AS {_INT_SQL[n]}) AS {n}" if n in _INT_SQL else f"NULLIF({_f(n)}, '') AS {n}"
    for n in POS_COLUMNS
)

def parsed_feed_sql(current_only: bool = True) -> str:
    return f"""
SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS sale_date,
       coalesce(holiday_flag = '1', false) AS is_holiday FROM (
  SELECT {_TYPED_SQL}, file_name, line_no{"" if current_only else ", delivery_id"}
  FROM {classified_feed_sql(current_only)} WHERE reason IS NULL)
"""


INGEST_POS_FEED_SQL = parsed_feed_sql()

FEED_QUALITY_BY_FILE_SQL = f"""
WITH d AS (SELECT delivery_id, file_name, arrived_at, count(*) AS lines FROM pos_feed GROUP BY 1, 2, 3),
fl AS (SELECT file_name, count(*) AS deliveries, arg_max(delivery_id, (arrived_at, delivery_id)) AS cur
       FROM d GROUP BY 1),
c AS (SELECT delivery_id, count(*) FILTER (WHERE reason IS NULL) AS good_lines,
             count(*) FILTER (WHERE reason = 'field_count') AS field_count,
             count(*) FILTER (WHERE reason = 'empty_category') AS empty_category,
             count(*) FILTER (WHERE reason = 'not_integer') AS not_integer,
             count(*) FILTER (WHERE reason = 'bad_weekday') AS bad_weekday,
             count(*) FILTER (WHERE reason = 'bad_date') AS bad_date
      FROM {CLASSIFIED_FEED_SQL} GROUP BY 1)
SELECT fl.file_name, fl.deliveries, fl.cur AS current_delivery_id, d.arrived_at, d.lines, c.good_lines,
       c.field_count, c.empty_category, c.not_integer, c.bad_weekday, c.bad_date
FROM fl JOIN d ON d.delivery_id = fl.cur JOIN c ON c.delivery_id = fl.cur
"""

REDELIVERY_DIFF_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, file_name, arrived_at FROM pos_feed),
p AS (SELECT * FROM (SELECT file_name, delivery_id,
        lag(delivery_id) OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) AS previous_delivery_id
        FROM d) WHERE previous_delivery_id IS NOT NULL),
t AS (SELECT delivery_id, line_no, CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2)
                                        ELSE line END AS text FROM pos_feed),
n AS (SELECT p.delivery_id, t.line_no, t.text FROM p JOIN t ON t.delivery_id = p.delivery_id),
o AS (SELECT p.delivery_id, t.line_no, t.text FROM p JOIN t ON t.delivery_id = p.previous_delivery_id),
j AS (SELECT coalesce(n.delivery_id, o.delivery_id) AS delivery_id, n.text AS nt, o.text AS ot
      FROM n FULL JOIN o ON n.delivery_id = o.delivery_id AND n.line_no = o.line_no)
SELECT p.file_name, p.delivery_id, p.previous_delivery_id,
       count(*) FILTER (WHERE nt = ot) AS same, count(*) FILTER (WHERE nt <> ot) AS changed,
       count(*) FILTER (WHERE ot IS NULL AND nt IS NOT NULL) AS added,
       count(*) FILTER (WHERE nt IS NULL AND ot IS NOT NULL) AS removed
FROM p LEFT JOIN j USING (delivery_id) GROUP BY 1, 2, 3
"""

LATE_DELIVERY_AUDIT_SQL = """
SELECT delivery_id, file_name, arrived_at, month_start,
       (epoch_us(arrived_at) - epoch_us(CAST(month_start + INTERVAL 1 MONTH AS TIMESTAMP))) / 3.6e9 AS lateness_hours,
       (epoch_us(arrived_at) - epoch_us(CAST(month_start + INTERVAL 1 MONTH AS TIMESTAMP))) / 3.6e9 > 72 AS is_late,
       row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) > 1 AS is_redelivery, lines
FROM (SELECT delivery_id, file_name, arrived_at, CAST(substr(file_name, 1, 7) || '-01' AS DATE) AS month_start,
             count(*) AS lines FROM pos_feed GROUP BY 1, 2, 3)
"""

CURATE_RECEIPT_LINES_SQL = f"""
SELECT {", ".join("l." + c if c != "location" else "CASE WHEN starts_with(l.location, chr(65279)) THEN substr(l.location, 2) ELSE l.location END AS location" for c in POS_COLUMNS)},
       TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS sale_date,
       coalesce(holiday_flag = '1', false) AS is_holiday, unit_price * quantity AS amount,
       coalesce(category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'target'), false) AS is_target,
       s.site_type
FROM receipt_lines l
LEFT JOIN stores s ON s.location = CASE WHEN starts_with(l.location, chr(65279)) THEN substr(l.location, 2)
                                       ELSE l.location END
"""
