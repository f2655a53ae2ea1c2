"""Delimited text files dropped by stores, read from a table of their lines.

Input: one row per line, ``file_name, line_number, line, modified_at``; line 1
of each file is its header. Every file has its own delimiter and column order,
so nothing is assumed across files:

* the delimiter is the one of ``,`` ``;`` tab ``|`` occurring most in the
  header (ties in that order);
* a field that starts with a double quote is quoted (inner quotes doubled); in any
  other field quotes are plain text; a line that does not split that way is malformed;
* header names are matched case-insensitively; a repeated name takes its first
  position; a missing name gives NULL.

All of it is Spark SQL (regular expressions and array functions), so the work
is spread over the lines; the per-file header table has one small row per file
and is joined back on ``file_name``.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import parse_iso_date

# The eight fields of a store sales file, in their usual order.
SALES_FIELDS = ["transaction_id", "customer_name", "product_name", "quantity", "price",
                "sale_date", "payment_method", "email"]

# Candidate delimiters, in tie-breaking order.
DELIMITERS = [",", ";", "\t", "|"]

_QUOTED = r'"[^"]*(?:""[^"]*)*"'


def _plain(d: str) -> str:
    return f'(?:[^"{re.escape(d)}][^{re.escape(d)}]*)?'


def _token_pattern(d: str) -> str:
    return f"{re.escape(d)}({_QUOTED}|{_plain(d)})"


def _line_pattern(d: str) -> str:
    field = f"(?:{_QUOTED}|{_plain(d)})"
    return f"^{field}(?:{re.escape(d)}{field})*$"


def detect_delimiter(header: Column) -> Column:
    """The candidate delimiter occurring most in the header text (ties in list order)."""
    counts = [F.length(header) - F.length(F.replace(header, F.lit(d), F.lit(""))) for d in DELIMITERS]
    expr = None
    for i, d in enumerate(DELIMITERS):
        cond = F.lit(True)
        for j in range(len(DELIMITERS)):
            if j < i:
                cond = cond & (counts[i] > counts[j])
            elif j > i:
                cond = cond & (counts[i] >= counts[j])
        expr = F.when(cond, F.lit(d)) if expr is None else expr.when(cond, F.lit(d))
    return expr


def split_fields(line: Column, delim: Column) -> Column:
    """Raw field tokens of a line (quotes kept) split on the given delimiter."""
    expr = None
    for d in DELIMITERS:
        tokens = F.regexp_extract_all(F.concat(F.lit(d), line), F.lit(_token_pattern(d)), 1)
        expr = F.when(delim == d, tokens) if expr is None else expr.when(delim == d, tokens)
    return expr


def well_formed(line: Column, delim: Column) -> Column:
    """True when the line splits into plain or properly quoted fields."""
    expr = None
    for d in DELIMITERS:
        ok = line.rlike(_line_pattern(d))
        expr = F.when(delim == d, ok) if expr is None else expr.when(delim == d, ok)
    return F.coalesce(expr, F.lit(False))


def _unquoted(tok: Column) -> Column:
    """Field text: surrounding quotes stripped, doubled inner quotes undone, empty is NULL."""
    body = F.substring(tok, F.lit(2), F.length(tok) - 2)
    v = F.when(tok.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(tok)
    return F.when(v != "", v)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: delimiter, header names (trimmed, lower-cased) and field count.

    Files are identified by ``file_name``; a file's header is its line 1.
    """
    h = lines.where(F.col("line_number") == 1).select("file_name", F.col("line").alias("_header"))
    # A file listed twice (a repeated line) keeps one header.
    h = h.groupBy("file_name").agg(F.min("_header").alias("_header"))
    delim = detect_delimiter(F.col("_header"))
    h = h.withColumn("delimiter", delim)
    toks = split_fields(F.col("_header"), F.col("delimiter"))
    names = F.transform(toks, lambda t: F.lower(F.trim(F.coalesce(_unquoted(t), F.lit("")))))
    return h.select("file_name", "delimiter", names.alias("header_names"),
                    F.size(toks).alias("header_fields"), "_header")


def parse_lines(lines: DataFrame, fields: Sequence[str] = SALES_FIELDS,
                headers: DataFrame | None = None) -> DataFrame:
    """Split the data lines (line_number > 1) of every file by its own header.

    Returns ``source_file, line_number, modified_at``, one raw text column per
    requested field (NULL when absent or empty) and ``_ok``: the line is well
    formed and has as many fields as its header.
    """
    headers = headers if headers is not None else file_headers(lines)
    data = lines.where(F.col("line_number") > 1)
    j = data.join(headers.drop("_header"), "file_name", "inner")
    toks = split_fields(F.col("line"), F.col("delimiter"))
    j = j.withColumn("_toks", toks).withColumn(
        "_ok", well_formed(F.col("line"), F.col("delimiter")) & (F.size("_toks") == F.col("header_fields")))
    cols = []
    for f in fields:
        pos = F.array_position(F.col("header_names"), F.lit(f))
        tok = F.when(pos > 0, F.get(F.col("_toks"), (pos - 1).cast("int")))
        cols.append(_unquoted(tok).alias(f))
    return j.select(F.col("file_name").alias("source_file"), "line_number", "modified_at",
                    "line", *cols, "_ok")


def type_sales(parsed: DataFrame) -> DataFrame:
    """Cast raw sales fields: quantity INT, price DECIMAL(12,2), sale_date DATE (NULL when unparsable)."""
    return parsed.select(
        "source_file", "line_number", "transaction_id", "customer_name", "product_name",
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("price").try_cast("decimal(12,2)").alias("price"),
        parse_iso_date(F.col("sale_date")).alias("sale_date"),
        "payment_method", "email")


def scan_sales(lines: DataFrame, quarantine: bool = False) -> DataFrame:
    """Typed sales rows of every well-formed data line; with ``quarantine`` the
    rejected lines instead (file, line number and text)."""
    parsed = parse_lines(lines)
    if quarantine:
        return parsed.where(~F.col("_ok")).select("source_file", "line_number", "line")
    return type_sales(parsed.where(F.col("_ok")))
