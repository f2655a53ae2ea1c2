"""Comparison of two copies of a table that names the key ranges in which they differ.

Both copies are reduced to one fingerprint per range of keys, whatever the order of their rows. Only the
ranges whose fingerprints differ are compared row by row, so equal copies cost two scans and no join of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_text(columns: Sequence[str]) -> Column:
    """All values of a row as text, in which NULL differs from every value."""
    return F.to_json(F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def range_fingerprints(rows: DataFrame, key: str, columns: Sequence[str], range_size: int) -> DataFrame:
    """Per range of keys its number of rows and a fingerprint, to which every row adds a hash of its own."""
    start = F.floor(F.col(key) / range_size) * range_size
    text = row_text([key, *columns])
    hashes = [F.bit_xor(F.xxhash64(text)), F.sum(F.xxhash64(F.lit("second"), text).cast("decimal(38,0)"))]
    return rows.groupBy(start.alias("range_start")).agg(F.count("*").alias("n"), F.struct(*hashes).alias("fingerprint"))


def compare_copies(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str], range_size: int = 100) -> DataFrame:
    """One row per range of ``range_size`` keys with a row in either table (``key`` is a whole number and unique).

    ``missing_rows`` are only in the source, ``extra_rows`` only in the target, and ``changed_rows`` differ in
    a column, where NULL equals only NULL. ``matches`` tells whether there are none of these.
    """
    left = range_fingerprints(source, key, columns, range_size).withColumnsRenamed({"n": "source_rows", "fingerprint": "source_print"})
    right = range_fingerprints(target, key, columns, range_size).withColumnsRenamed({"n": "target_rows", "fingerprint": "target_print"})
    ranges = left.join(right, "range_start", "full").withColumn("same", F.col("source_print").eqNullSafe(F.col("target_print")))
    unequal = ranges.where("NOT same").select("range_start")
    start = (F.floor(F.col(key) / range_size) * range_size).alias("range_start")
    rows = lambda df, name: df.select(start, F.col(key).alias("key"), row_text(columns).alias(name)).join(unequal, "range_start", "left_semi")
    pairs = rows(source, "source_row").join(rows(target, "target_row"), ["range_start", "key"], "full")
    found = pairs.groupBy("range_start").agg(
        F.count_if(F.col("target_row").isNull()).alias("missing_rows"), F.count_if(F.col("source_row").isNull()).alias("extra_rows"),
        F.count_if(F.col("source_row") != F.col("target_row")).alias("changed_rows"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return ranges.join(found, "range_start", "left").select(
        F.col("range_start").cast("bigint"), *map(count, ["source_rows", "target_rows", "missing_rows", "extra_rows", "changed_rows"]), F.col("same").alias("matches"))
