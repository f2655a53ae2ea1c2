"""Folders of CSV files whose headers differ, read as one table."""

from __future__ import annotations

import csv
import warnings
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def headers_of(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Column names of each file below ``folder``. Warns of files without a readable first line.

    The first line is found in the split that starts the file, which one task reads in order.
    """
    source = spark.read.option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true")
    first = (source.text(folder).where("_metadata.file_block_start = 0")
             .groupBy(F.col("_metadata.file_path").alias("path")).agg(F.first("value").alias("header")))
    found = {unquote(r.path): next(csv.reader([r.header.lstrip("﻿")]), []) for r in first.collect()}
    read = {p.replace(":///", ":/") for p, names in found.items() if names}  # the two lists write local paths differently
    for path in sorted(p for p in map(unquote, source.text(folder).inputFiles()) if p.replace(":///", ":/") not in read):
        warnings.warn(f"no header can be read in {path}; the file is skipped", stacklevel=3)
    return {path: names for path, names in found.items() if names}


def scan_csv_folder(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """All records below ``folder``, aligned by column name, with ``source_file``.

    Columns are the union of all headers, as text; one that a file lacks is NULL there, and
    empty text is NULL. Files of equal headers are read together. A file that breaks after its
    first line, such as a truncated archive, fails the read, as its other records would be lost.
    """
    layouts = defaultdict(list)
    for path, names in headers_of(spark, folder).items():
        layouts[tuple(names)].append(path)
    if not layouts:
        return spark.createDataFrame([], "source_file string")
    options = {"sep": sep, "header": True, "quote": '"', "escape": '"', "multiLine": True, "ignoreCorruptFiles": False, "enforceSchema": True}

    def read(names: tuple[str, ...], paths: list[str]) -> DataFrame:
        rows = spark.read.schema(", ".join(f"`{n.replace('`', '``')}` string" for n in names)).options(**options).csv(paths)
        column = lambda name: F.col(f"`{name.replace('`', '``')}`")
        return rows.select(*[F.when(column(n) != "", column(n)).alias(n) for n in names], F.col("_metadata.file_name").alias("source_file"))

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [read(*layout) for layout in sorted(layouts.items())])
