"""Exact quantiles without gathering a column's values in one task.

``percentile`` and ``percentile_disc`` merge a map of every distinct value into
a single buffer for a global aggregate. Here the distinct values are counted by
a grouped aggregate (spread by value), cut into contiguous ranges, and each
range computes cumulative counts with its own window; one small table of range
totals turns them into global ranks. The values at the wanted ranks are picked
by a final aggregate that keeps one value per rank.

Without groups the result is a one-row DataFrame, meant to be cross-joined
back (a one-row broadcast); with groups it has one row per group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.ordered import with_order_bucket


def _ranked(values: DataFrame, parts: int | None, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct values with their rank range [_start, _end) (0-based) within their
    group and the group's total ``_n``.

    The ranges are cut on the whole key (groups, value), so one group holding
    most of the rows is still spread over several ranges.
    """
    keys = [*groups, "v"]
    b = with_order_bucket(values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")), keys, parts)
    w = Window.partitionBy("_bucket", *groups).orderBy("v")
    local = b.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = b.groupBy("_bucket", *groups).agg(F.sum("_c").alias("_bc"))
    wt = Window.partitionBy(*groups).orderBy("_bucket") if groups else Window.orderBy("_bucket")
    offsets = totals.select("_bucket", *groups,
                            F.coalesce(F.sum("_bc").over(wt.rowsBetween(Window.unboundedPreceding, -1)),
                                       F.lit(0)).alias("_off"),
                            F.sum("_bc").over(wt.rowsBetween(Window.unboundedPreceding,
                                                             Window.unboundedFollowing)).alias("_n"))
    if not groups:
        g = local.join(F.broadcast(offsets), "_bucket")
    else:
        # The offsets grow with the groups, so the join strategy is left to
        # Spark; NULL is a group of its own (null-safe keys).
        o = offsets.select(F.col("_bucket").alias("_ob"), *[F.col(k).alias(f"_og{i}") for i, k in enumerate(groups)],
                           "_off", "_n")
        cond = F.col("_bucket") == F.col("_ob")
        for i, k in enumerate(groups):
            cond = cond & local[k].eqNullSafe(F.col(f"_og{i}"))
        g = local.join(o, cond)
    return g.select(*groups, "v", (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_start"),
                    (F.col("_off") + F.col("_cum")).alias("_end"), "_n")


def _at_rank(rank: Column) -> Column:
    return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col("v")))


def _interpolated(r: DataFrame, probs: Sequence[float], prefix: str, groups: Sequence[str] = ()) -> DataFrame:
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [_at_rank(lo).alias(f"_lo{i}"), _at_rank(hi).alias(f"_hi{i}"),
                 F.max(h - lo).alias(f"_f{i}")]
    one = r.groupBy(*groups).agg(*aggs) if groups else r.agg(*aggs)
    return one.select(*groups, *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}"))
                                 .alias(f"{prefix}{i}") for i in range(len(probs))])


def exact_quantiles(df: DataFrame, column: str | Column, probs: Sequence[float], parts: int | None = None,
                    prefix: str = "q") -> DataFrame:
    """Linearly interpolated quantiles (as ``percentile`` computes them) of the
    non-NULL values, one column ``<prefix><i>`` per probability, NULL when there
    are no values."""
    c = F.col(column) if isinstance(column, str) else column
    values = df.select(c.cast("double").alias("v")).where(F.col("v").isNotNull())
    return _interpolated(_ranked(values, parts), probs, prefix)


def exact_group_quantiles(df: DataFrame, groups: Sequence[str], column: str, probs: Sequence[float],
                          parts: int | None = None, prefix: str = "q") -> DataFrame:
    """Per group, the linearly interpolated quantiles of the non-NULL values of
    ``column`` (one row per group that has any), as ``percentile`` grouped by
    ``groups`` would give them, without holding a group's values in one task."""
    values = (df.select(*groups, F.col(column).cast("double").alias("v"))
              .where(F.col("v").isNotNull()))
    return _interpolated(_ranked(values, parts, list(groups)), probs, prefix, list(groups))


def exact_upper_median(df: DataFrame, column: str, parts: int | None = None) -> DataFrame:
    """The upper median (for an even count, the larger middle value) as a one-row
    DataFrame with column ``median_upper`` in the column's own type."""
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    r = _ranked(values, parts)
    k = F.floor(F.col("_n") / 2)
    return r.agg(_at_rank(k).alias("median_upper"))
