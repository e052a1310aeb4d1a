"""Whole report jobs over the till feed.

Each job validates the current deliveries (quarantining rejected lines)
before anything is replaced, computes its analysis over the parsed good
lines, and writes tab-separated text with no header, replacing its previous
output.  The returned DataFrame is the written report as read back.

``all_reports_one_read`` parses the feed once into a cached copy and
writes all six reports from it into a fresh run folder, so a failed run
leaves the previous run's reports in place.  ``reports_from_text_files`` does
the same for a path to till files that were never loaded into a feed table.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.functions.columns import in_categories, ratio, target_sum
from tillstat.functions.text import compact_date, date_label, holiday_text, join_fields, number_text, two_decimals
from tillstat.plans import core
from tillstat.plans.feed_jobs import INGEST_POS_FEED_SQL, validated_rows
from tillstat.schema import DAILY_REPORT_STORES, REPORT_FOLDERS, WEEKDAY_NAMES
from tillstat.session import output_path
from tillstat.sources import feed as fd
from tillstat.sources.sinks import read_text_folders, read_text_report, read_text_tree, write_table, write_text_folders, write_text_report
from tillstat.sources.tables import PosTables

TAB = "\t"

# What the six reports use of a line.
REPORT_COLUMNS = ["location", "year", "month", "day", "weekday", "holiday_flag", "item_name", "unit_price", "quantity", "total_price", "category_name"]

# ---------------------------------------------------------------- report bodies


def onigiri_count_lines(rows: DataFrame, categories: Iterable[str], label: str) -> DataFrame:
    """``label<TAB>units``; no line when no row matches."""
    units = core.category_units(rows, categories, label)
    return units.select(join_fields(TAB, "label", "units").alias("line"))


def target_avg_price_lines(rows: DataFrame, targets: Iterable[str]) -> DataFrame:
    """``location<TAB>average`` with two decimals, half up; NaN when undefined.
    Locations are taken as exact strings."""
    avg = (
        rows.where(F.col("category_name").isin(list(targets)))
        .groupBy("location")
        .agg(ratio(F.sum(F.col("unit_price") * F.col("quantity")), F.sum("quantity")).alias("avg_price"))
    )
    return avg.select("location", join_fields(TAB, "location", two_decimals("avg_price")).alias("line"))


def daily_store_lines(rows: DataFrame, targets: Iterable[str], stores: DataFrame,
                      locations: Iterable[str] | None = None) -> DataFrame:
    """Per store (all, or the chosen ones) and day: ``yyyy/MM/dd (day)<TAB>holiday<TAB>location<TAB>sales``,
    with the report folder named by the store's alias (or its name)."""
    chosen = F.col("location").isNotNull() if locations is None else F.col("location").isin(list(locations))
    daily = (
        rows.where(chosen & F.col("category_name").isin(list(targets)))
        .groupBy("location", "sale_date", "weekday", "holiday_flag")
        .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("sales"))
    )
    aliases = stores.where(chosen).select("location", "alias")
    prefix = REPORT_FOLDERS["daily_target_sales_store_reports"] + "-"
    return daily.join(aliases, "location", "left").select(
        F.concat(F.lit(prefix), F.coalesce("alias", "location")).alias("folder"),
        "location", "sale_date", "weekday",
        join_fields(TAB, date_label("sale_date", "weekday"), holiday_text(F.col("holiday_flag").eqNullSafe("1")),
                    "location", "sales").alias("line"),
    )


def store_total_lines(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("location").agg(F.sum("total_price").alias("total_sales"))
    return totals.select("location", "total_sales",
                         join_fields(TAB, "location", "total_sales").alias("line"))


def store_total_and_share_lines(rows: DataFrame, targets: Iterable[str]) -> DataFrame:
    """``location<TAB>total:share``: stored totals per store and the part of them in the target categories."""
    totals = rows.groupBy("location").agg(
        F.sum("total_price").alias("total_sales"),
        target_sum(in_categories(targets), F.col("total_price")).alias("target_sales"))
    return totals.withColumn("share", ratio("target_sales", "total_sales")).select(
        "location", "total_sales", "share",
        join_fields(TAB, "location", F.concat(F.col("total_sales").cast("string"), F.lit(":"), number_text("share"))).alias("line"))


def daily_weekday_share_lines(rows: DataFrame, targets: Iterable[str]) -> DataFrame:
    """``location:yyyyMMdd<TAB>weekday:daily:weekday_share`` per store and day."""
    shares = core.daily_and_weekday_share(rows, targets, F.col("location"))
    return shares.select(
        "location", "sale_date", "weekday", "daily_share", "weekday_share",
        F.concat(F.coalesce("location", F.lit("")), F.lit(":"), compact_date("sale_date"), F.lit(TAB),
                 F.col("weekday").cast("string"), F.lit(":"), number_text("daily_share"), F.lit(":"),
                 number_text("weekday_share")).alias("line"),
    )


def units_by_item_lines(rows: DataFrame, categories: Iterable[str]) -> DataFrame:
    units = core.category_units_by_item(rows, categories)
    return units.select("item_name", "units",
                        join_fields(TAB, "item_name", "units").alias("line"))


# ---------------------------------------------------------------- reading reports back


def _field(i: int):
    return F.split(F.col("line"), TAB, -1)[i]


def _ratio_back(text):
    return F.when(text == "NaN", F.lit(None)).otherwise(text.cast("double"))


def read_onigiri_count(spark: SparkSession, path: str) -> DataFrame:
    return read_text_report(spark, path).select("line")


def read_target_avg_price(spark: SparkSession, path: str) -> DataFrame:
    return read_text_report(spark, path).select(F.nullif(_field(0), F.lit("")).alias("location"), "line")


def read_daily_store(spark: SparkSession, path: str) -> DataFrame:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    day_name = F.regexp_extract(_field(0), r"\((.*)\)$", 1)
    return read_text_folders(spark, path).select(
        "folder", _field(2).alias("location"),
        F.to_date(F.substring(_field(0), 1, 10), "yyyy/MM/dd").alias("sale_date"),
        F.array_position(names, day_name).cast("int").alias("weekday"), "line")


def read_store_total(spark: SparkSession, path: str) -> DataFrame:
    return read_text_report(spark, path).select(
        F.nullif(_field(0), F.lit("")).alias("location"), _field(1).cast("long").alias("total_sales"), "line")


def read_store_total_and_share(spark: SparkSession, path: str) -> DataFrame:
    figures = F.split(_field(1), ":", -1)
    return read_text_report(spark, path).select(
        F.nullif(_field(0), F.lit("")).alias("location"), figures[0].cast("long").alias("total_sales"),
        _ratio_back(figures[1]).alias("share"), "line")


def read_daily_weekday_share(spark: SparkSession, path: str) -> DataFrame:
    head, tail = _field(0), _field(1)
    parts = F.split(tail, ":", -1)
    return read_text_report(spark, path).select(
        F.nullif(F.regexp_extract(head, r"^(.*):[0-9]{8}$", 1), F.lit("")).alias("location"),
        F.to_date(F.regexp_extract(head, r":([0-9]{8})$", 1), "yyyyMMdd").alias("sale_date"),
        parts[0].cast("int").alias("weekday"), _ratio_back(parts[1]).alias("daily_share"),
        _ratio_back(parts[2]).alias("weekday_share"), "line")


def read_units_by_item(spark: SparkSession, path: str) -> DataFrame:
    return read_text_report(spark, path).select(
        F.nullif(F.regexp_extract("line", r"^(.*)\t-?[0-9]+$", 1), F.lit("")).alias("item_name"),
        F.regexp_extract("line", r"\t(-?[0-9]+)$", 1).cast("long").alias("units"), "line")


# ---------------------------------------------------------------- jobs


class FeedReports:
    """Report jobs over one feed, sharing validation and parsing."""

    def __init__(self, spark: SparkSession, tables: PosTables):
        self.spark = spark
        self.tables = tables

    def validated_rows(self, quarantine: str) -> DataFrame:
        """Quarantine the rejected lines, then return the parsed good rows."""
        return validated_rows(self.tables.pos_feed, quarantine)

    def bodies(self, rows: DataFrame) -> dict[str, tuple[DataFrame, list[str], str | None]]:
        """Each report's lines, sort keys and partition column."""
        rice, label = self.tables.rice_ball()
        targets = self.tables.targets()
        return {
            "onigiri_count_report": (onigiri_count_lines(rows, rice, label), [], None),
            "target_avg_price_report": (target_avg_price_lines(rows, targets), ["location"], None),
            "daily_target_sales_store_reports": (
                daily_store_lines(rows, targets, self.tables.stores, DAILY_REPORT_STORES),
                ["sale_date", "line"], "folder"),
            "store_total_sales_report": (store_total_lines(rows), ["location"], None),
            "daily_weekday_share_report": (
                daily_weekday_share_lines(rows, targets), ["location", "weekday", "sale_date"], None),
            "onigiri_units_by_item_report": (units_by_item_lines(rows, rice), ["item_name"], None),
        }


READERS = {
    "onigiri_count_report": read_onigiri_count,
    "target_avg_price_report": read_target_avg_price,
    "daily_target_sales_store_reports": read_daily_store,
    "store_total_sales_report": read_store_total,
    "daily_weekday_share_report": read_daily_weekday_share,
    "onigiri_units_by_item_report": read_units_by_item,
}


def run_report(spark: SparkSession, root: str, report: str, out_root: str | None = None) -> DataFrame:
    """Validate the feed, write one report (replacing the last run) and read it back."""
    reports = FeedReports(spark, PosTables(spark, root))
    rows = reports.validated_rows(output_path(spark, root, "quarantine", report))
    body, order, part = reports.bodies(rows)[report]
    base = out_root or output_path(spark, root, "reports")
    path = posixpath.join(base, REPORT_FOLDERS[report] if part is None else REPORT_FOLDERS[report] + "_root")
    write_text_folders(body, path, order) if part else write_text_report(body, path, order)
    return READERS[report](spark, path)


def run_onigiri_count_report(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "onigiri_count_report")


def run_target_avg_price_report(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "target_avg_price_report")


def run_daily_target_sales_store_reports(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "daily_target_sales_store_reports")


def run_store_total_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "store_total_sales_report")


def run_daily_weekday_share_report(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "daily_weekday_share_report")


def run_onigiri_units_by_item_report(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "onigiri_units_by_item_report")


def run_daily_store_report_folders(spark: SparkSession, root: str) -> DataFrame:
    """Daily target sales of every store, each in a text folder named for it; (folder, line) as on disk."""
    tables = PosTables(spark, root)
    rows = FeedReports(spark, tables).validated_rows(output_path(spark, root, "quarantine", "daily_store_report_folders"))
    path = output_path(spark, root, "reports", "daily_store_folders")
    write_text_folders(daily_store_lines(rows, tables.targets(), tables.stores), path, ["sale_date", "line"])
    return read_text_folders(spark, path)


def run_store_total_and_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored total and target share per store, as a text report beside the plain totals report."""
    tables = PosTables(spark, root)
    rows = FeedReports(spark, tables).validated_rows(output_path(spark, root, "quarantine", "store_total_and_share_report"))
    path = output_path(spark, root, "reports", "storeTotalAndShare")
    write_text_report(store_total_and_share_lines(rows, tables.targets()), path, ["location"])
    return read_store_total_and_share(spark, path)


def write_all_reports(reports: FeedReports, rows: DataFrame, out: str) -> DataFrame:
    """Write all six reports below ``out``, replacing those of an earlier run; every
    written line as read back: (report, folder, line)."""
    written: list[DataFrame] = []
    for report, (body, order, part) in reports.bodies(rows).items():
        path = posixpath.join(out, REPORT_FOLDERS[report] if part is None else REPORT_FOLDERS[report] + "_root")
        write_text_folders(body, path, order) if part else write_text_report(body, path, order)
        back = read_text_folders(reports.spark, path) if part else read_text_report(reports.spark, path)
        folder = F.lit(REPORT_FOLDERS[report]) if part is None else F.col("folder")
        written.append(back.select(F.lit(report).alias("report"), folder.alias("folder"), "line"))
    return reduce(DataFrame.unionByName, written)


def write_checked_reports(reports: FeedReports, classified: DataFrame, bad_columns: list[str], out: str, quarantine: str) -> DataFrame:
    """Write ``bad_columns`` of all malformed lines to the table ``quarantine``, then all six reports of the others.

    Lines are checked and typed once.  What the reports use of them is cached by column until they are written.
    """
    typed = fd.typed_lines(classified, REPORT_COLUMNS, bad_columns).persist()
    try:
        write_table(typed.where("reason IS NOT NULL").select(*bad_columns, "reason"), quarantine)
        return write_all_reports(reports, fd.good_rows(typed, REPORT_COLUMNS), out)
    finally:
        typed.unpersist()


def reports_from_text_files(spark: SparkSession, path: str, tables: PosTables, out: str, quarantine: str) -> DataFrame:
    """All six reports of the till files at ``path`` (a file or a folder tree), as (report, line).

    Lines may end as on Windows.  Every line is checked before any report is replaced; malformed ones go to the
    table ``quarantine`` with their file and reason.  Spark's text reader drops
    the byte-order mark that starts a file.
    """
    text = read_text_tree(spark, path)
    lines = text.select(F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")).alias("line"))
    classified = fd.classify_text(lines, F.col("line"))
    return write_checked_reports(FeedReports(spark, tables), classified, ["file_name", "line"], out, quarantine).select("report", "line")


def all_reports_one_read(spark: SparkSession, tables: PosTables, out_root: str,
                         run_id: str | None = None) -> DataFrame:
    """Validate once, parse once, write all six reports into ``out_root/run=<id>``.

    The six reports read one typed copy of the current lines instead of parsing
    the feed six times.  Returns (report, folder, lines) per written folder.
    """
    run_id = run_id or uuid.uuid4().hex
    run_dir = posixpath.join(out_root, f"run={run_id}")
    reports = FeedReports(spark, tables)
    classified = fd.classify(fd.current_lines(tables.pos_feed))
    summary = write_checked_reports(reports, classified, ["file_name", "delivery_id", "line_no", "line"], run_dir, posixpath.join(run_dir, "_quarantine"))
    counts = summary.groupBy("report", "folder").agg(F.count(F.lit(1)).alias("lines"))
    # Reports that wrote no line still get a row for their folder.
    empty = spark.createDataFrame(
        [(r, folder) for r, folder in REPORT_FOLDERS.items() if r != "daily_target_sales_store_reports"],
        "report string, folder string")
    return empty.join(counts, ["report", "folder"], "full_outer").select(
        "report", "folder", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def run_all_reports_one_read(spark: SparkSession, root: str) -> DataFrame:
    out = output_path(spark, root, "reports_all")
    result = all_reports_one_read(spark, PosTables(spark, root), out)
    write_table(result, posixpath.join(out, "_latest_summary"))
    return spark.read.parquet(posixpath.join(out, "_latest_summary"))


# The figures of the report of totals and shares as DuckDB SQL, without its text.
STORE_TOTAL_AND_SHARE_SQL = f"""
SELECT location, CAST(sum(total_price) AS BIGINT) AS total_sales,
       coalesce(sum(total_price) FILTER (WHERE category_name IN
         (SELECT category_name FROM category_sets WHERE set_name = 'target')), 0)::DOUBLE / nullif(sum(total_price), 0) AS share
FROM ({INGEST_POS_FEED_SQL}) r GROUP BY 1
"""


# The reports as DuckDB SQL over the ingested rows, for tests.
def report_sql(ingest_sql: str) -> Mapping[str, str]:
    rows = f"({ingest_sql})"
    tgt = "category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'target')"
    rice = "category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'rice_ball')"
    return {
        "onigiri_count_report": f"""
            SELECT 'onigiri' || chr(9) || CAST(sum(quantity) AS BIGINT) AS line FROM {rows} r WHERE {rice}
            HAVING count(*) > 0""",
        "store_total_sales_report": f"""
            SELECT location, CAST(sum(total_price) AS BIGINT) AS total_sales,
                   location || chr(9) || CAST(sum(total_price) AS BIGINT) AS line FROM {rows} r GROUP BY 1""",
        "onigiri_units_by_item_report": f"""
            SELECT item_name, CAST(sum(quantity) AS BIGINT) AS units,
                   item_name || chr(9) || CAST(sum(quantity) AS BIGINT) AS line FROM {rows} r WHERE {rice} GROUP BY 1""",
        "daily_target_sales_store_reports": f"""
            SELECT 'nutritionDrinkSalesByDate-' || coalesce(s.alias, r.location) AS folder, r.location, sale_date,
                   weekday, strftime(sale_date, '%Y/%m/%d') || ' (' ||
                   ['月','火','水','木','金','土','日'][weekday] || ')' || chr(9) ||
                   CASE WHEN holiday_flag = '1' THEN '1' ELSE '' END || chr(9) || r.location || chr(9) ||
                   CAST(sum(unit_price * quantity) AS BIGINT) AS line
            FROM {rows} r LEFT JOIN stores s ON s.location = r.location
            WHERE {tgt} AND r.location IN ('オフィス街1', 'オフィス街4', '駅前3', 'ロードサイド1')
            GROUP BY s.alias, r.location, sale_date, weekday, holiday_flag""",
    }
