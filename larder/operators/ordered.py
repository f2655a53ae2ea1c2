"""Fills that follow a global row order, without moving the table into one task.

A window with an ORDER BY but no PARTITION BY sends every row to one task.
Instead the rows are cut into contiguous ranges of the order ("buckets", Spark's
range partitions of the whole order key), each range is
scanned by its own window, and the values that must cross a range boundary (the last known
value before a range, the first known value after it, the number of rows
before it) come from one small table with one row per range. That table is
bounded by the number of ranges, so it is safe to broadcast.

Two shuffles (by range, then by bucket), whatever the size of the table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import stored


def _default_parts(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ordering(order_cols: Sequence[str], descending_first: bool = False) -> list[Column]:
    first = F.col(order_cols[0])
    return [first.desc_nulls_last() if descending_first else first.asc_nulls_first(),
            *[F.col(c).asc_nulls_first() for c in order_cols[1:]]]


def with_order_bucket(df: DataFrame, order_cols: Sequence[str], parts: int | None = None,
                      descending_first: bool = False) -> DataFrame:
    """Add ``_bucket``: an integer that never decreases along the order of ``order_cols``
    (NULL least; the first column descending when ``descending_first``).

    Spark deals the rows to ranges of the whole key, so heavy ties in the first column are
    split by the later ones. The dealt rows are stored: the range bounds come from a sample,
    and every pass over the result has to see the same ones.
    """
    ranges = df.repartitionByRange(parts or _default_parts(df), *_ordering(order_cols, descending_first))
    return stored(ranges.withColumn("_bucket", F.spark_partition_id()), "ordered-ranges")


def last_known(df: DataFrame, value: str, order_cols: Sequence[str], parts: int | None = None) -> DataFrame:
    """Replace ``value``, where it is NULL, by that of the nearest row before it in the global order
    of ``order_cols`` (of sortable types) that has one."""
    b = with_order_bucket(df, order_cols, parts)
    ends = b.groupBy("_bucket").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order_cols))).alias("_end"))
    # One row per range, so both this window and the broadcast stay small.
    before = ends.select("_bucket", F.last("_end", ignorenulls=True).over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    w = Window.partitionBy("_bucket").orderBy(*_ordering(order_cols)).rowsBetween(Window.unboundedPreceding, 0)
    scanned = b.withColumn(value, F.last(value, ignorenulls=True).over(w))
    return scanned.join(F.broadcast(before), "_bucket", "left").withColumn(value, F.coalesce(value, "_before")).drop("_bucket", "_before")


def _shifted(name: str) -> Column:
    """struct(pos, value) with a bucket-local position moved to a global one."""
    return F.when(F.col(name).isNotNull(),
                  F.struct((F.col("_offset") + F.col(f"{name}.pos")).alias("pos"),
                           F.col(f"{name}.value").alias("value")))


def ordered_neighbors(df: DataFrame, value: str, order_cols: Sequence[str],
                      parts: int | None = None) -> DataFrame:
    """Add, for every row in the global order of ``order_cols``:

    * ``_pos``:  its 1-based position in the whole table;
    * ``_prev``: struct(pos, value) of the nearest row at or before it whose value is not NULL;
    * ``_next``: struct(pos, value) of the nearest such row at or after it.
    """
    spark = df.sparkSession
    b = with_order_bucket(df, order_cols, parts)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_lpos").alias("pos"), F.col(value).alias("value")))

    # Both scans use growing frames (unbounded preceding to the current row),
    # which Spark evaluates in one pass; the backward scan runs in reverse order.
    # A frame reaching to unbounded following would be re-aggregated per row.
    w = Window.partitionBy("_bucket").orderBy(*order)
    back = Window.partitionBy("_bucket").orderBy(*[F.col(c).desc_nulls_last() for c in order_cols])
    scanned = (b.withColumn("_lpos", F.row_number().over(w))
               .withColumn("_lprev", F.last(known, ignorenulls=True)
                           .over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_lnext", F.last(known, ignorenulls=True)
                           .over(back.rowsBetween(Window.unboundedPreceding, 0))))

    # One row per bucket: its row count and its first and last known value with
    # their local positions. Bounded by the number of buckets.
    lp = F.when(F.col(value).isNotNull(), F.col("_lpos"))
    kv = F.struct(F.col("_lpos").alias("pos"), F.col(value).alias("value"))
    edges = scanned.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(kv, lp).alias("_last"),
        F.min_by(kv, lp).alias("_first"))
    nb = parts or _default_parts(df)
    all_b = spark.range(0, nb + 1).select(F.col("id").cast("int").alias("_bucket"))
    t = all_b.join(edges, "_bucket", "left").fillna(0, ["_n"])
    wt = Window.orderBy("_bucket")
    t = t.withColumn("_offset", F.coalesce(F.sum("_n").over(wt.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0)))
    t = (t.withColumn("_gl", _shifted("_last")).withColumn("_gf", _shifted("_first"))
         .withColumn("_prev_in", F.last("_gl", ignorenulls=True)
                     .over(wt.rowsBetween(Window.unboundedPreceding, -1)))
         .withColumn("_next_in", F.last("_gf", ignorenulls=True)
                     .over(Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)))
         .select("_bucket", "_offset", "_prev_in", "_next_in"))

    out = scanned.join(F.broadcast(t), "_bucket", "left")
    return (out.withColumn("_pos", F.col("_offset") + F.col("_lpos"))
            .withColumn("_prev", F.coalesce(_shifted("_lprev"), F.col("_prev_in")))
            .withColumn("_next", F.coalesce(_shifted("_lnext"), F.col("_next_in")))
            .drop("_bucket", "_lpos", "_lprev", "_lnext", "_offset", "_prev_in", "_next_in"))


def fill_forward_backward(df: DataFrame, value: str, order_cols: Sequence[str],
                          ffill_as: str, bfill_as: str, parts: int | None = None) -> DataFrame:
    """Carry the previous known value forward and the next known value backward
    along the global order; NULLs at the edges stay NULL."""
    n = ordered_neighbors(df, value, order_cols, parts)
    return (n.withColumn(ffill_as, F.col("_prev.value"))
            .withColumn(bfill_as, F.col("_next.value"))
            .drop("_pos", "_prev", "_next"))


def interpolate_linear(df: DataFrame, value: str, order_cols: Sequence[str],
                       filled_as: str, parts: int | None = None) -> DataFrame:
    """Linear interpolation by row position along the global order.

    A NULL between two known values gets the straight-line value between them;
    NULLs after the last known value take that value; NULLs before the first
    known value stay NULL.
    """
    n = ordered_neighbors(df, value, order_cols, parts)
    p, q = F.col("_prev"), F.col("_next")
    frac = (F.col("_pos") - p["pos"]).cast("double") / (q["pos"] - p["pos"]).cast("double")
    between = p["value"] + (q["value"] - p["value"]) * frac
    filled = (F.when(F.col(value).isNotNull(), F.col(value).cast("double"))
              .when(p.isNotNull() & q.isNotNull(), between.cast("double"))
              .when(p.isNotNull(), p["value"].cast("double")))
    return n.withColumn(filled_as, filled).drop("_pos", "_prev", "_next")


def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str = "row_number",
                      descending_first: bool = False, parts: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the order of ``order_cols`` over the
    whole table (the first column descending when ``descending_first``; ties in
    the listed columns must be broken by them), without an unpartitioned window."""
    b = with_order_bucket(df, order_cols, parts, descending_first)
    w = Window.partitionBy("_bucket").orderBy(*_ordering(order_cols, descending_first))
    local = b.withColumn("_lpos", F.row_number().over(w))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wt = Window.orderBy("_bucket")
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(wt.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_lpos")).cast("int"))
            .drop("_bucket", "_lpos", "_offset"))
