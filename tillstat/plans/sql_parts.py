"""DuckDB fragments shared by the SQL formulations of the analyses.

Each analysis is also stated as DuckDB SQL, independently of Spark; tests run it
in DuckDB over the same Parquet tables and compare results row for row.
"""

# Store name without one leading U+FEFF.
STORE_SQL = "CASE WHEN starts_with(location, chr(65279)) THEN substr(location, 2) ELSE location END"
# Calendar date of year, month, day; NULL when impossible.
DATE_SQL = "TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)"
# Exact membership in the target category list.
TARGET_SQL = "coalesce(category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'target'), false)"
# Receipt lines with the derived columns most analyses use.
LINES_SQL = f"""(SELECT *, {STORE_SQL} AS store, {DATE_SQL} AS sale_date,
       unit_price * quantity AS amount, {TARGET_SQL} AS is_target FROM receipt_lines)"""
# Lines with the site type of their store, 'unknown' when the store is not listed.
SITE_LINES_SQL = f"""(SELECT l.*, coalesce(s.site_type, 'unknown') AS site_type
  FROM {LINES_SQL} l LEFT JOIN stores s ON s.location = l.store)"""
