"""Readers for files on any Hadoop-compatible path, and relational sources.

* ``landing_lines_from_folder``: dropped text files as the table of lines the
  landing parser reads (``file_name, line_number, line, modified_at``);
* ``folder_inventory``: size, change time and data rows of every file;
* ``sql_query`` and ``jdbc_table``: parameterised SQL over registered views and
  partitioned reads of a database table.
"""

from __future__ import annotations

from typing import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "file_name STRING, line_number INT, line STRING, modified_at TIMESTAMP_NTZ"



def _split_files(root: str, encoding: str):
    prefix = root.rstrip("/") + "/"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content, modified in zip(pdf["path"], pdf["content"], pdf["modificationTime"]):
                name = path.split(prefix, 1)[1] if prefix in path else path
                text = bytes(content).decode(encoding, errors="replace")
                when = pd.Timestamp(modified).tz_localize(None)
                for i, line in enumerate(text.splitlines(), start=1):
                    out.append((name, i, line, when))
            yield pd.DataFrame(out, columns=["file_name", "line_number", "line", "modified_at"])
    return run


def landing_lines_from_folder(spark: SparkSession, folder: str, pattern: str = "*",
                              encoding: str = "utf-8") -> DataFrame:
    """Every file under ``folder`` as numbered text lines (file names relative to the folder).

    A file is read whole by one task (its line numbers need its start), which
    suits the many small files that stores drop.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    root = folder[len("file:"):] if folder.startswith("file:") else folder
    return (files.select(F.regexp_replace("path", "^file:", "").alias("path"), "content", "modificationTime")
            .mapInPandas(_split_files(root, encoding), LINES_SCHEMA))


def folder_inventory(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row per file: name, extension, size in bytes, change time and data rows (lines - 1).

    Sizes and times come from the file listing; lines are counted by a text
    scan that reads only line boundaries.
    """
    meta = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder).drop("content"))
    lines = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(folder)
             .select(F.col("_metadata.file_path").alias("path")).groupBy("path")
             .agg(F.count(F.lit(1)).alias("lines")))
    out = meta.join(lines, "path", "left")
    prefix = folder.rstrip("/") + "/"
    name = F.regexp_replace(F.regexp_replace("path", "^file:", ""), "^" + prefix.replace("file:", ""), "")
    return out.select(name.alias("file_name"), F.lower(F.substring_index("path", ".", -1)).alias("extension"),
                      F.col("length").alias("size_bytes"), F.col("modificationTime").cast("timestamp_ntz")
                      .alias("modified_at"),
                      F.greatest(F.coalesce("lines", F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("data_rows"))


def sql_query(spark: SparkSession, text: str, views: Mapping[str, DataFrame] | None = None,
              args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL with bound named parameters (``:name``) over the given DataFrames
    registered as temporary views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))


def jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
               columns: Sequence[str] | None = None, where: str | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 8) -> DataFrame:
    """A database table read in parallel ranges of a numeric column; the column
    list and the predicate are sent to the database."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", partitions))
    df = r.load()
    if where:
        df = df.where(F.expr(where))
    if columns:
        df = df.select(*[c for c in columns if c in df.columns] or df.columns)
    return df
