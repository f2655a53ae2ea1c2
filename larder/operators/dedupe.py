"""Duplicate removal by key with an explicit row order.

Rows of a key are compared by a tuple of ordering columns in which NULL sorts
lowest; the remaining columns break any tie left, so the choice is
deterministic. The pick is an aggregate (``max``/``min`` of a struct), not a
window: Spark combines each key map-side before the shuffle, so a key that
holds a large share of the rows costs no more than one row per input
partition in the exchange.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _packed(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    rest = [c for c in df.columns if c not in keys and c not in order]
    return F.struct(*[F.col(c) for c in list(order) + rest])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL least). Columns unchanged."""
    return keep_per_key(df, keys, order, keep="last")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order`` (NULL least). Columns unchanged."""
    return keep_per_key(df, keys, order, keep="first")


def keep_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 keep: str = "last") -> DataFrame:
    """Remove duplicate keys, keeping the ``last``, the ``first`` or (``none``) no row of
    each group of repeated keys. A NULL key forms its own group."""
    keys = list(keys)
    packed = _packed(df, keys, order)
    if keep == "last":
        picked = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    elif keep == "first":
        picked = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    elif keep == "none":
        picked = (df.groupBy(*keys)
                  .agg(F.max(packed).alias("_row"), F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") == 1))
    else:
        raise ValueError(f"keep must be 'last', 'first' or 'none', not {keep!r}")
    return picked.select(*keys, "_row.*").select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows kept once (a hash aggregate on all columns)."""
    return df.dropDuplicates()
