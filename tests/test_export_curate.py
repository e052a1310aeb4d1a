"""Legacy CSV export and scan round trip; the curated analysis table."""

from __future__ import annotations

import tempfile

from pos_compare import assert_same_rows
from pyspark.sql import functions as F

from tillstat.functions.columns import strip_bom
from tillstat.plans import feed_jobs
from tillstat.schema import POS_COLUMNS, TEXT_COLUMNS
from tillstat.sources.tables import PosTables


def _normalised(df):
    # One leading byte-order mark is dropped on reading, and empty text reads as NULL.
    cols = [strip_bom(F.col("location")).alias("location") if c == "location"
            else (F.nullif(F.col(c), F.lit("")).alias(c) if c in TEXT_COLUMNS else F.col(c)) for c in POS_COLUMNS]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_export_then_scan_round_trip(spark, small_root):
    lines = PosTables(spark, small_root).receipt_lines
    out, rejects = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="csv-rej-")
    written = feed_jobs.export_pos_csv(spark, lines, out, rejects)
    assert written.where(~F.col("line").rlike("^[^\r\n]*$")).count() == 0
    assert all(r["line"].count(",") == 19 for r in written.collect())
    back = feed_jobs.scan_pos_csv(spark, out)
    rejected = spark.read.parquet(rejects)
    kept = lines.exceptAll(rejected)
    valid = kept.where(F.col("category_name") != "")
    assert _normalised(back) == _normalised(valid)
    assert written.count() + rejected.count() == lines.count()
    assert feed_jobs.validate_pos_lines(spark, out).count() == kept.count() - valid.count()


def test_export_pads_and_blanks(spark):
    # A made-up line with NULLs and single-digit fields.
    row = ("店1", "9", 2003, 1, 2, 4, None, 7, 5, None, None, None, "品", "0400000000011", 120, -1, -120,
           None, None, "cat")
    df = spark.createDataFrame([row], ", ".join(f"{n} {t}" for n, t in zip(POS_COLUMNS, [
        "string", "string", "int", "int", "int", "int", "string", "int", "int", "int", "string", "string",
        "string", "string", "bigint", "bigint", "bigint", "string", "string", "string"])))
    written, _ = feed_jobs.csv_lines(df)
    r = written.collect()[0]
    assert r["folder"] == "2003-01"
    assert r["line"] == "店1,9,2003,01,02,4,,07,05,,,,品,0400000000011,120,-1,-120,,,cat"


def test_curated_table(spark, root, duck):
    df = feed_jobs.run_curate_receipt_lines(spark, root)
    assert_same_rows(df, duck, feed_jobs.CURATE_RECEIPT_LINES_SQL)
