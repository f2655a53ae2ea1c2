"""Dropped-file jobs: sales files read by their own headers, file inventory and audit.

The files arrive as a table of lines (``landing_lines``); see
``larder.sources.landing`` for the parsing rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.inputs import DEFAULT_AS_OF, as_timestamp
from larder.sources.landing import SALES_FIELDS, file_headers, parse_lines, scan_sales, type_sales
from larder.sources.tables import read_table

SALES_COLUMNS = ["source_file", "line_number"] + SALES_FIELDS


def landing_lines(spark: SparkSession, base: str) -> DataFrame:
    """The table of dropped-file lines."""
    return read_table(spark, base, "landing_lines")


def sales_file_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every dropped sales file read with its own header and delimiter, aligned by name."""
    return scan_sales(landing_lines(spark, base))


def sales_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Data lines rejected by the sales scan (wrong field count or broken quoting)."""
    return scan_sales(landing_lines(spark, base), quarantine=True)


def run_date_of_latest_file(lines: DataFrame) -> dt.date | None:
    """The date carried by the newest sales file name (one value to the driver)."""
    d = lines.select(F.max(F.regexp_extract("file_name", r"sales_(\d{4}-\d{2}-\d{2})", 1)).alias("d")).first()["d"]
    return dt.date.fromisoformat(d) if d else None


def dated_file_scan(spark: SparkSession, base: str, run_date: dt.date | None = None) -> DataFrame:
    """Sales files whose name carries the run date (default: the newest file's date)."""
    lines = landing_lines(spark, base)
    run_date = run_date or run_date_of_latest_file(lines)
    tag = f"sales_{run_date.isoformat()}" if run_date else "sales_none"
    return scan_sales(lines.where(F.col("file_name").contains(tag)))


def latest_files_scan(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      days: int = 30, limit: int = 5) -> DataFrame:
    """The ``limit`` newest sales files changed within ``days`` before ``as_of``, as one table.

    The newest files are picked from the per-file table (one row per file) with a
    top-k, then their lines are selected by a semi join.
    """
    lines = landing_lines(spark, base)
    lo = as_timestamp(as_of - dt.timedelta(days=days))
    files = (lines.groupBy("file_name").agg(F.max("modified_at").alias("modified_at"))
             .where((F.col("modified_at") > lo) & (F.col("modified_at") <= as_timestamp(as_of)))
             .orderBy(F.col("modified_at").desc(), F.col("file_name").desc()).limit(limit)
             .select("file_name"))
    return scan_sales(lines.join(files, "file_name", "left_semi"))


def file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """One row per dropped file: extension, size in bytes, change time and data rows."""
    lines = landing_lines(spark, base)
    return lines.groupBy("file_name").agg(
        (F.sum(F.octet_length("line") + 1)).cast("bigint").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
        F.greatest(F.count(F.lit(1)) - 1, F.lit(0)).cast("bigint").alias("data_rows"),
    ).select("file_name", F.lower(F.substring_index("file_name", ".", -1)).alias("extension"),
             "size_bytes", "modified_at", "data_rows")


def csv_file_audit(spark: SparkSession, base: str, required=tuple(SALES_FIELDS)) -> DataFrame:
    """Per file: delimiter, header columns, missing and repeated required columns, data presence."""
    lines = landing_lines(spark, base)
    heads = file_headers(lines)
    has_data = lines.where(F.col("line_number") > 1).select("file_name").distinct() \
        .withColumn("has_data", F.lit(True))
    req = F.array(*[F.lit(r) for r in required])
    cols = F.col("header_names")
    missing = F.array_sort(F.array_except(req, cols))
    repeated = F.array_sort(F.array_distinct(F.filter(
        cols, lambda x: F.size(F.filter(cols, lambda y: y == x)) > 1)))
    out = heads.join(has_data, "file_name", "left").select(
        "file_name", "delimiter", cols.alias("columns"), missing.alias("missing_columns"),
        repeated.alias("repeated_columns"), F.coalesce("has_data", F.lit(False)).alias("has_data"))
    status = (F.when((F.size("missing_columns") > 0) | (F.size("repeated_columns") > 0), "error")
              .when(~F.col("has_data"), "warning").otherwise("ok"))
    return out.withColumn("status", status)


def landing_watermark_filter(spark: SparkSession, base: str, mark: dt.datetime = dt.datetime(2024, 6, 30),
                             column: str = "sale_date") -> DataFrame:
    """Sales rows newer than a stored mark, on the first time column the file has.

    The filter column is the first present among ``column``, timestamp, date,
    created_at and updated_at in each file's header; a file without any passes whole.
    """
    lines = landing_lines(spark, base)
    candidates = [column, "timestamp", "date", "created_at", "updated_at"]
    heads = file_headers(lines)
    parsed = parse_lines(lines, fields=list(dict.fromkeys(SALES_FIELDS + candidates)), headers=heads)
    parsed = parsed.where(F.col("_ok")).join(heads.select("file_name", "header_names")
                                             .withColumnRenamed("file_name", "source_file"), "source_file")
    present = [F.array_contains("header_names", c) for c in candidates]
    value = None
    chosen_any = F.lit(False)
    for c, p in zip(candidates, present):
        value = F.when(p, F.col(c)) if value is None else value.when(p, F.col(c))
        chosen_any = chosen_any | p
    ts = F.coalesce(value.try_cast("timestamp_ntz"), F.try_to_date(value, "yyyy-MM-dd").cast("timestamp_ntz"))
    passes = F.when(~chosen_any, F.lit(True)).otherwise(F.coalesce(ts > as_timestamp(mark), F.lit(False)))
    return type_sales(parsed.where(passes)).select(*SALES_COLUMNS)


# --- reference SQL (DuckDB) ---------------------------------------------------

def _tok_re(d: str) -> str:
    e = {",": ",", ";": ";", "\t": "\\t", "|": "\\|"}[d]
    return f'{e}("[^"]*(?:""[^"]*)*"|(?:[^"{e}][^{e}]*)?)'


def _line_re(d: str) -> str:
    e = {",": ",", ";": ";", "\t": "\\t", "|": "\\|"}[d]
    f = f'(?:"[^"]*(?:""[^"]*)*"|(?:[^"{e}][^{e}]*)?)'
    return f"{f}(?:{e}{f})*"


_DELIMS_SQL = {",": "','", ";": "';'", "\t": "chr(9)", "|": "'|'"}


def _case_on_delim(fmt) -> str:
    parts = " ".join(f"WHEN delim = {_DELIMS_SQL[d]} THEN {fmt(d)}" for d in [",", ";", "\t", "|"])
    return f"CASE {parts} END"


_UNQ = ("nullif(CASE WHEN starts_with({0}, '\"') THEN replace(substr({0}, 2, length({0}) - 2), '\"\"', '\"') "
        "ELSE {0} END, '')")

SALES_LINES_CTE = """
hdr0 AS (SELECT file_name, min(line) AS hdr FROM landing_lines WHERE line_number = 1 GROUP BY file_name),
hdr1 AS (SELECT file_name, hdr,
           length(hdr) - length(replace(hdr, ',', '')) AS c1, length(hdr) - length(replace(hdr, ';', '')) AS c2,
           length(hdr) - length(replace(hdr, chr(9), '')) AS c3, length(hdr) - length(replace(hdr, '|', '')) AS c4
         FROM hdr0),
hdr2 AS (SELECT file_name, hdr,
           CASE WHEN c1 >= c2 AND c1 >= c3 AND c1 >= c4 THEN ','
                WHEN c2 > c1 AND c2 >= c3 AND c2 >= c4 THEN ';'
                WHEN c3 > c1 AND c3 > c2 AND c3 >= c4 THEN chr(9) ELSE '|' END AS delim FROM hdr1),
hdr3 AS (SELECT file_name, delim, """ + _case_on_delim(
    lambda d: f"regexp_extract_all({_DELIMS_SQL[d]} || hdr, '{_tok_re(d)}', 1)") + """ AS htoks FROM hdr2),
headers AS (SELECT file_name, delim, len(htoks) AS header_fields,
              list_transform(htoks, lambda x: lower(trim(coalesce(""" + _UNQ.format("x") + """, '')))) AS names
            FROM hdr3),
lines1 AS (SELECT l.file_name AS source_file, l.line_number, l.modified_at, l.line, h.delim, h.header_fields, h.names,
             """ + _case_on_delim(lambda d: f"regexp_extract_all({_DELIMS_SQL[d]} || l.line, '{_tok_re(d)}', 1)") + """ AS toks,
             coalesce(""" + _case_on_delim(lambda d: f"regexp_full_match(l.line, '{_line_re(d)}')") + """, false) AS wf
           FROM landing_lines l JOIN headers h ON l.file_name = h.file_name WHERE l.line_number > 1),
raw_sales AS (SELECT source_file, line_number, modified_at, names, wf AND len(toks) = header_fields AS ok, line,
""" + ",\n".join(
    "    " + _UNQ.format(f"CASE WHEN coalesce(list_position(names, '{f}'), 0) > 0 "
                         f"THEN toks[list_position(names, '{f}')] END") + f" AS {f}"
    for f in SALES_FIELDS) + """
  FROM lines1),
typed_sales AS (SELECT source_file, line_number, modified_at, ok, transaction_id, customer_name, product_name,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN try_cast(quantity AS INTEGER) END AS quantity,
    try_cast(price AS DECIMAL(12,2)) AS price,
    CASE WHEN regexp_full_match(sale_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END
      AS sale_date,
    payment_method, email FROM raw_sales)"""

SALES_FILE_ROWS_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT {", ".join(SALES_COLUMNS)} FROM typed_sales WHERE ok
"""

DATED_SALES_FILE_ROWS_SQL = f"""
WITH {SALES_LINES_CTE},
d AS (SELECT max(regexp_extract(file_name, 'sales_(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1)) AS d FROM landing_lines)
SELECT {", ".join(SALES_COLUMNS)} FROM typed_sales, d
WHERE ok AND contains(source_file, 'sales_' || d.d)
"""

LATEST_SALES_FILES_ROWS_SQL = f"""
WITH {SALES_LINES_CTE},
files AS (SELECT file_name FROM (SELECT file_name, max(modified_at) AS m FROM landing_lines GROUP BY file_name)
          WHERE m > TIMESTAMP '{DEFAULT_AS_OF - dt.timedelta(days=30)}' AND m <= TIMESTAMP '{DEFAULT_AS_OF}'
          ORDER BY m DESC, file_name DESC LIMIT 5)
SELECT {", ".join(SALES_COLUMNS)} FROM typed_sales WHERE ok AND source_file IN (SELECT file_name FROM files)
"""

FILE_INVENTORY_SQL = """
SELECT file_name, lower(regexp_extract(file_name, '[^.]*$')) AS extension,
       sum(octet_length(encode(line)) + 1)::BIGINT AS size_bytes, max(modified_at) AS modified_at,
       greatest(count(*) - 1, 0)::BIGINT AS data_rows
FROM landing_lines GROUP BY file_name
"""

CSV_FILE_AUDIT_SQL = f"""
WITH {SALES_LINES_CTE},
req AS (SELECT {"[" + ", ".join(f"'{f}'" for f in SALES_FIELDS) + "]"} AS req),
data AS (SELECT DISTINCT file_name FROM landing_lines WHERE line_number > 1)
SELECT h.file_name, h.delim AS delimiter, h.names AS columns,
       list_sort(list_filter(req.req, lambda r: NOT list_contains(h.names, r))) AS missing_columns,
       list_sort(list_distinct(list_filter(h.names, lambda x: len(list_filter(h.names, lambda y: y = x)) > 1)))
         AS repeated_columns,
       d.file_name IS NOT NULL AS has_data,
       CASE WHEN len(list_filter(req.req, lambda r: NOT list_contains(h.names, r))) > 0
              OR len(list_filter(h.names, lambda x: len(list_filter(h.names, lambda y: y = x)) > 1)) > 0 THEN 'error'
            WHEN d.file_name IS NULL THEN 'warning' ELSE 'ok' END AS status
FROM headers h CROSS JOIN req LEFT JOIN data d ON h.file_name = d.file_name
"""

LANDING_ROWS_AFTER_MARK_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT {", ".join(SALES_COLUMNS)} FROM typed_sales t JOIN headers h ON t.source_file = h.file_name
WHERE ok AND (NOT list_contains(h.names, 'sale_date') OR t.sale_date > DATE '2024-06-30')
"""

SALES_LINE_QUARANTINE_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT source_file, line_number, line FROM raw_sales WHERE NOT ok
"""
