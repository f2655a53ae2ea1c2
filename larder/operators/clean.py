"""Cleaning operators: missing values, ranges, outliers, text standardisation,
recoding, phone numbers and clamping.

Column statistics (mean, median, mode, quartiles) are computed by one global
aggregate and joined back as a one-row broadcast; per-group statistics by a
grouped aggregate joined back on the group key.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import text as T


def _one_row_join(df: DataFrame, stats: DataFrame) -> DataFrame:
    return df.crossJoin(F.broadcast(stats))


def half_up_mean_cents(c: Column) -> Column:
    """Aggregate: exact mean of a money column rounded half-up (away from zero) to cents."""
    cents = F.sum((c * 100).cast("bigint"))
    n = F.count(c)
    q = (F.abs(cents) * 2 + n).cast("bigint")
    whole = F.when(n > 0, F.signum(cents).cast("bigint") * F.floor(q / (n * 2)).cast("bigint"))
    return (whole.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def handle_missing_values(df: DataFrame, strategies: Mapping[str, str],
                          order_by: Sequence[str] | None = None) -> DataFrame:
    """Fill or drop NULLs per column, strategies applied in the given order:
    ``drop``, ``mean``, ``median``, ``mode`` (smallest of tied modes),
    ``constant:VALUE``, ``ffill`` and ``bfill`` (these need ``order_by``).

    Medians and modes are computed from per-value counts spread over the
    cluster, never from one buffer of all values."""
    for column, strategy in strategies.items():
        c = F.col(column)
        dtype = df.schema[column].dataType
        if strategy == "drop":
            df = df.dropna(subset=[column])
        elif strategy in ("mean", "median", "mode"):
            if strategy == "mean":
                stats = df.agg(F.avg(c).alias("_fill"))
            elif strategy == "median":
                from larder.operators.quantiles import exact_quantiles
                stats = exact_quantiles(df, column, [0.5]).select(F.col("q0").alias("_fill"))
            else:
                counts = df.where(c.isNotNull()).groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
                stats = counts.agg(F.min_by("_v", F.struct((-F.col("_k")).alias("k"), F.col("_v"))).alias("_fill"))
            df = _one_row_join(df, stats).withColumn(column, F.coalesce(c, F.col("_fill").cast(dtype))).drop("_fill")
        elif strategy.startswith("constant:"):
            value = strategy.split(":", 1)[1]
            df = df.withColumn(column, F.coalesce(c, F.lit(value).cast(dtype)))
        elif strategy in ("ffill", "bfill"):
            if not order_by:
                raise ValueError(f"{strategy} needs order_by")
            from larder.operators.ordered import fill_forward_backward
            df = fill_forward_backward(df, column, order_by, "_ff", "_bf")
            df = df.withColumn(column, F.col("_ff" if strategy == "ffill" else "_bf")).drop("_ff", "_bf")
        else:
            raise ValueError(f"unknown missing-value strategy {strategy!r}")
    return df


def fill_with_group_median(df: DataFrame, column: str, group: str, round_cents: bool = True) -> DataFrame:
    """Fill NULLs of ``column`` with the interpolated median of its group (NULL if the
    group has no values; rows without a group stay unfilled), rounded half-up to cents when ``round_cents``.

    The medians come from distributed ranks, so a group holding most of the
    rows is not gathered into one task."""
    from larder.operators.quantiles import exact_group_quantiles
    q = F.col("q0")
    med = exact_group_quantiles(df, [group], column, [0.5]).select(
        group, (F.round(q.cast("decimal(24,3)"), 2).cast("decimal(22,2)") if round_cents else q).alias("_gmed"))
    dtype = df.schema[column].dataType
    return (df.join(med, group, "left")
            .withColumn(column, F.coalesce(F.col(column), F.col("_gmed").cast(dtype))).drop("_gmed"))


def filter_by_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Keep rows within inclusive, optional bounds; a NULL fails any bound given."""
    c = F.col(column)
    cond = F.lit(True)
    if min_value is not None:
        cond = cond & (c >= F.lit(min_value))
    if max_value is not None:
        cond = cond & (c <= F.lit(max_value))
    return df.where(F.coalesce(cond, F.lit(False)))


def remove_outliers(df: DataFrame, column: str, method: str = "iqr", threshold: float | None = None) -> DataFrame:
    """Drop outliers of a numeric column; NULL values are dropped.

    * ``iqr``: keep [Q1 - t*IQR, Q3 + t*IQR] with interpolated quartiles (t = 1.5),
      computed from distributed ranks;
    * ``zscore``: keep |x - mean| / sample std <= t (t = 3); a zero or undefined
      deviation keeps no rows.
    The input DataFrame is not changed.
    """
    x = F.col(column).cast("double")
    if method == "iqr":
        t = 1.5 if threshold is None else threshold
        from larder.operators.quantiles import exact_quantiles
        stats = exact_quantiles(df, x, [0.25, 0.75]).select(F.array("q0", "q1").alias("_q"))
        lo = F.col("_q")[0] - t * (F.col("_q")[1] - F.col("_q")[0])
        hi = F.col("_q")[1] + t * (F.col("_q")[1] - F.col("_q")[0])
        keep = (x >= lo) & (x <= hi)
        drop = ["_q"]
    elif method == "zscore":
        t = 3.0 if threshold is None else threshold
        stats = df.agg(F.avg(x).alias("_mu"), F.stddev_samp(x).alias("_sd"))
        keep = (F.col("_sd") > 0) & (F.abs(x - F.col("_mu")) / F.col("_sd") <= t)
        drop = ["_mu", "_sd"]
    elif method == "range":
        raise ValueError("use filter_by_range for fixed bounds")
    else:
        raise ValueError(f"unknown outlier method {method!r}")
    return _one_row_join(df, stats).where(F.coalesce(keep, F.lit(False))).drop(*drop)


_TEXT_OPS = {
    "lowercase": F.lower,
    "uppercase": F.upper,
    "strip": T.strip_ws,
    "remove_whitespace": lambda c: F.regexp_replace(c, r"(?U)\s+", ""),
    "remove_special": lambda c: F.regexp_replace(c, r"[^A-Za-z0-9\s]", ""),
}


def standardize_text(df: DataFrame, column: str, operations: Sequence[str]) -> DataFrame:
    """Apply text operations in order: lowercase, uppercase, strip,
    remove_whitespace, remove_special (keeps ASCII letters, digits, white space)."""
    c = F.col(column)
    for op in operations:
        if op not in _TEXT_OPS:
            raise ValueError(f"unknown text operation {op!r}")
        c = _TEXT_OPS[op](c)
    return df.withColumn(column, c)


def replace_values(df: DataFrame, column: str, replacements: Mapping[str, str]) -> DataFrame:
    """Exact-match recoding of a column; other values stay."""
    c = F.col(column)
    expr = None
    for old, new in replacements.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    return df.withColumn(column, expr.otherwise(c) if expr is not None else c)


def clean_phone_numbers(df: DataFrame, column: str, country_code: str = "7") -> DataFrame:
    """Phone numbers to '+<country><number>' (see ``functions.text.clean_phone``)."""
    return df.withColumn(column, T.clean_phone(F.col(column), country_code))


def clamp_values(df: DataFrame, column: str, lower=None, upper=None) -> DataFrame:
    """Values below ``lower`` become ``lower`` (above ``upper`` become ``upper``); NULL stays."""
    c = F.col(column)
    if lower is not None:
        c = F.when(c < F.lit(lower), F.lit(lower).cast(df.schema[column].dataType)).otherwise(c)
    if upper is not None:
        c = F.when(c > F.lit(upper), F.lit(upper).cast(df.schema[column].dataType)).otherwise(c)
    return df.withColumn(column, c)
