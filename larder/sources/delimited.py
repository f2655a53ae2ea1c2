"""Delimited text files of one kind, read by column name.

Files are read as lines in as many parts as Spark likes, also when a quoted value holds line breaks:
whether a line starts inside a quoted value follows from a small state that is carried from line to
line and from part to part. A stray quote thus spoils its own record and no more.
"""

from __future__ import annotations

import csv
import re
import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import stored


def ends_open(line: Column, delimiter: str) -> Column:
    """Whether a quoted value that begins in ``line`` is still open at its end."""
    d = re.escape(delimiter)
    quoted = r'"[^"]*+(?:""[^"]*+)*+'
    return line.rlike(rf'^(?:(?:{quoted}"[^{d}]*+|(?!")[^{d}]*+){d})*+{quoted}$')


def carried_state(rows: DataFrame, partition: list[str], order: str) -> DataFrame:
    """Add ``before`` and ``after``: arrays with the state (0 or 1) around each row, if the first row
    of its partition starts with 0 and if it starts with 1.

    ``if_0`` and ``if_1`` say what a row makes of each state. A row that gives one result for both sets
    the state; after it, only the rows that swap the states count.
    """
    window = Window.partitionBy(*partition).orderBy(order)
    upto = window.rowsBetween(Window.unboundedPreceding, 0)
    swaps = rows.withColumn("swaps", F.sum(F.when((F.col("if_0") == 1) & (F.col("if_1") == 0), 1).otherwise(0)).over(upto))
    fixed = F.when(F.col("if_0") == F.col("if_1"), F.struct(F.col("if_0").alias("state"), F.col("swaps").alias("swaps")))
    found = swaps.withColumn("fixed", F.last(fixed, ignorenulls=True).over(upto))
    state = lambda start: F.when(F.col("fixed").isNull(), (F.col("swaps") + start) % 2).otherwise(
        (F.col("fixed.state") + F.col("swaps") - F.col("fixed.swaps")) % 2).cast("int")
    found = found.withColumn("after", F.array(state(0), state(1)))
    start = F.array(F.lit(0), F.lit(1))
    return found.withColumn("before", F.coalesce(F.lag("after").over(window), start)).drop("swaps", "fixed")


def numbered_records(lines: DataFrame, delimiter: str, skip_lines: int) -> tuple[DataFrame, DataFrame]:
    """Headers (``file``, ``header``) and records (``file``, ``line_number``, ``record``) of stored text lines."""
    part = ["file", "part"]
    parts = lines.groupBy(*part).agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = lines.join(parts.select(*part, "first_id", "lines_before"), part).select(
        *part, (F.col("lines_before") + F.col("id") - F.col("first_id") + 1).alias("line_number"), "line")
    headers = numbered.where(F.col("line_number") == skip_lines + 1).select("file", F.ltrim("line", F.lit("﻿")).alias("header"))

    data = numbered.where(F.col("line_number") > skip_lines + 1).withColumns({
        "if_0": ends_open(F.col("line"), delimiter).cast("int"),
        "if_1": ends_open(F.concat(F.lit('"'), "line"), delimiter).cast("int")})
    data = stored(carried_state(data, part, "line_number"), "delimited-lines")
    # What each part makes of either state is what its last line leaves.
    ends = data.groupBy(*part).agg(F.max_by("after", "line_number").alias("after"))
    ends = carried_state(ends.select(*part, F.get("after", F.lit(0)).alias("if_0"), F.get("after", F.lit(1)).alias("if_1")), ["file"], "part")
    data = data.join(ends.select(*part, F.get("before", F.lit(0)).alias("start")), part)
    inside = lambda side: F.get(side, F.col("start")) == 1
    data = data.select("file", "part", "line_number", "line", inside("before").alias("continues"), inside("after").alias("goes_on"))
    single = data.where("NOT continues AND NOT goes_on").select("file", "line_number", F.col("line").alias("record"))
    several = data.where("continues OR goes_on")
    begins = F.when(~F.col("continues"), F.col("line_number"))
    first = F.last(begins, ignorenulls=True).over(Window.partitionBy("file").orderBy("line_number"))
    joined = several.withColumn("first", first).groupBy("file", "first").agg(F.sort_array(F.collect_list(F.struct("line_number", "line"))).alias("lines"))
    return headers, single.unionByName(joined.select("file", F.col("first").alias("line_number"), F.array_join("lines.line", "\n").alias("record")))


def layout_names(header: str, wanted: list[str], delimiter: str) -> list[str]:
    """Column names in ``header``; an error if a wanted one is missing or stands there twice."""
    names = next(csv.reader([header.rstrip("\r")], delimiter=delimiter), [])
    for name in wanted:
        if names.count(name) != 1:
            raise ValueError(f"column {name!r} stands {names.count(name)} times in the header {header!r}")
    return names


def parse_records(records: DataFrame, names: list[str], delimiter: str) -> DataFrame:
    """``values``, an array of the record's texts (NULL for empty ones), and ``broken``: a wrong number
    of values, or a quoted value that never ends."""
    fields = [f"v{i}" for i in range(len(names))]
    schema = ", ".join(f"{f} string" for f in [*fields, "wrong"])
    record = F.regexp_replace("record", r"\r$", "")
    options = {"sep": delimiter, "quote": '"', "escape": '"', "maxCharsPerColumn": "-1", "maxColumns": str(len(names) + 100),
               "columnNameOfCorruptRecord": "wrong", "mode": "PERMISSIVE"}
    parsed = records.where(record != "").withColumn("parsed", F.from_csv(record, schema, options))
    texts = F.array(*[F.when(F.col(f"parsed.{f}") != "", F.col(f"parsed.{f}")) for f in fields])
    open_quote = ends_open(record, delimiter)
    return parsed.withColumns({"values": texts, "broken": F.col("parsed.wrong").isNotNull() | open_quote}).drop("parsed")


def read_delimited(spark: SparkSession, path: str, columns: Mapping[str, str], delimiter: str = ",", skip_lines: int = 0) -> tuple[DataFrame, DataFrame]:
    """The chosen ``columns`` (name to type) of all records below ``path``, and the broken records.

    Each file starts with ``skip_lines`` lines of notes and a header, and its values are found by the
    header's names, so files may order their columns differently. Quoted values keep delimiters, quotes,
    line breaks and white space; NULL and empty text both become NULL, as does text that is not of the
    column's type. Lines without any character hold no record. Broken records come with ``file``,
    ``line_number`` and ``record``. A missing path, or a header that lacks a column, is an error.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    lines = stored(text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                               F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")), "delimited-text")
    headers, records = numbered_records(lines, delimiter, skip_lines)
    tagged = records.join(headers, "file")
    good, bad = [], []
    for header in sorted(r["header"] for r in headers.select("header").distinct().collect()):
        names = layout_names(header, list(columns), delimiter)
        parsed = parse_records(tagged.where(F.col("header") == header), names, delimiter)
        good.append(parsed.where("NOT broken").select(
            *[F.get("values", F.lit(names.index(c))).try_cast(kind).alias(c) for c, kind in columns.items()]))
        bad.append(parsed.where("broken").select("file", "line_number", "record"))
    if not good:
        return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in columns.items())), records
    return reduce(DataFrame.union, good), reduce(DataFrame.union, bad)


def scan_delimited(spark: SparkSession, path: str, columns: Mapping[str, str], delimiter: str = ",", skip_lines: int = 0) -> DataFrame:
    """As ``read_delimited``, with a warning for each file that has broken records, which are skipped."""
    rows, broken = read_delimited(spark, path, columns, delimiter, skip_lines)
    for file in broken.groupBy("file").agg(F.count("*").alias("n"), F.min("line_number").alias("first")).toLocalIterator():
        warnings.warn(f"{file['n']} broken records skipped in {file['file']}, the first in line {file['first']}", stacklevel=2)
    return rows
