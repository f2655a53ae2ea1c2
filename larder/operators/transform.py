"""Reshaping and feature operators: casts, derived columns, bins, scaling,
splitting and merging columns, category codes, grouping, pivot and unpivot.

Statistics needed by a row expression (min, max, mean, deviation) come from a
one-row aggregate that is cross-joined back; a one-row table is always
broadcast, so the detail rows never move.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import col_of, join_names, strip_ws

_TYPE_NAMES = {
    "int": "bigint", "integer": "bigint", "float": "double", "double": "double",
    "str": "string", "string": "string", "datetime": "timestamp_ntz", "timestamp": "timestamp_ntz",
    "date": "date", "bool": "boolean", "boolean": "boolean",
}


def _to_bool(c: Column) -> Column:
    t = F.lower(strip_ws(c.cast("string")))
    return (F.when(t.isin("true", "t", "yes", "y", "1", "1.0"), F.lit(True))
            .when(t.isin("false", "f", "no", "n", "0", "0.0"), F.lit(False)))


def convert_types(df: DataFrame, type_mapping: Mapping[str, str]) -> DataFrame:
    """Cast columns by a mapping of name -> 'int' | 'float' | 'str' | 'datetime' |
    'date' | 'bool'. Unparsable values become NULL; a fractional value cast to int
    becomes NULL for that row only; unknown columns are skipped."""
    exprs = {}
    for name, kind in type_mapping.items():
        if name not in df.columns:
            continue
        target = _TYPE_NAMES.get(kind.lower())
        if target is None:
            raise ValueError(f"unknown type {kind!r} for column {name!r}")
        c = F.col(name)
        if target == "bigint":
            d = c.cast("string").try_cast("decimal(38,10)")
            exprs[name] = F.when(d == F.floor(d), d.try_cast("bigint"))
        elif target == "boolean":
            exprs[name] = _to_bool(c)
        else:
            exprs[name] = c.try_cast(target)
    return df.withColumns(exprs) if exprs else df


def add_columns(df: DataFrame, columns: Mapping[str, Column | Callable[[DataFrame], Column]]) -> DataFrame:
    """Add computed columns; a value is a Column or a function of the DataFrame."""
    return df.withColumns({k: (v(df) if callable(v) and not isinstance(v, Column) else v)
                           for k, v in columns.items()})


def categorize_numeric(df: DataFrame, column: str, new_column: str, bins: Sequence[float],
                       labels: Sequence[str], right: bool = True) -> DataFrame:
    """Label values by bins. Right-closed by default: (b0, b1], (b1, b2], ... with the
    lowest edge included; ``right=False`` gives [b0, b1), ... with the top edge
    included. Values outside all bins, and NULL, give NULL."""
    if len(labels) != len(bins) - 1:
        raise ValueError("need one label fewer than bin edges")
    c = F.col(column)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = F.lit(bins[i]), F.lit(bins[i + 1])
        if right:
            cond = ((c > lo) | ((c == lo) & F.lit(i == 0))) & (c <= hi)
        else:
            cond = (c >= lo) & ((c < hi) | ((c == hi) & F.lit(i == len(labels) - 1)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(new_column, expr)


def _stats_join(df: DataFrame, stats: DataFrame) -> DataFrame:
    return df.crossJoin(F.broadcast(stats))


def normalize_minmax(df: DataFrame, column: str, new_column: str | None = None) -> DataFrame:
    """(x - min) / (max - min); NULL everywhere when the column is constant."""
    new_column = new_column or column
    x = F.col(column).cast("double")
    stats = df.agg(F.min(x).alias("_mn"), F.max(x).alias("_mx"))
    out = _stats_join(df, stats)
    scaled = F.when(F.col("_mx") > F.col("_mn"),
                    (x - F.col("_mn")) / (F.col("_mx") - F.col("_mn")))
    return out.withColumn(new_column, scaled).drop("_mn", "_mx")


def normalize_zscore(df: DataFrame, column: str, new_column: str | None = None) -> DataFrame:
    """(x - mean) / sample std; NULL everywhere when the deviation is 0 or undefined."""
    new_column = new_column or column
    x = F.col(column).cast("double")
    stats = df.agg(F.avg(x).alias("_mu"), F.stddev_samp(x).alias("_sd"))
    out = _stats_join(df, stats)
    z = F.when(F.col("_sd") > 0, (x - F.col("_mu")) / F.col("_sd"))
    return out.withColumn(new_column, z).drop("_mu", "_sd")


def split_column(df: DataFrame, column: str, separator: str, new_columns: Sequence[str]) -> DataFrame:
    """Split text on a literal separator into the named columns; parts are trimmed
    of white space, spare parts dropped, missing parts NULL."""
    import re as _re
    parts = F.split(F.col(column), _re.escape(separator))
    return df.withColumns({name: strip_ws(F.get(parts, i)) for i, name in enumerate(new_columns)})


def merge_columns(df: DataFrame, columns: Sequence[str], new_column: str, separator: str = " ") -> DataFrame:
    """Join column values as text with a separator, skipping NULLs (all NULL gives NULL)."""
    return df.withColumn(new_column, join_names(*[F.col(c).cast("string") for c in columns], sep=separator))


def encode_categories(df: DataFrame, column: str, code_column: str, normalize: Callable[[Column], Column] | None = None,
                      one_hot: bool | Sequence[str] = False, prefix: str | None = None) -> DataFrame:
    """Integer label per distinct (normalised) value, numbered from 0 in sorted
    order; NULL stays NULL. Optionally one 0/1 flag column per value.

    The distinct values are numbered by a distributed global row number (range
    buckets and an offsets table), then joined back. ``one_hot`` may name the
    values that get a flag column; True gives one to every distinct value, whose names are
    then read to the driver, as they become part of the schema.
    """
    from larder.operators.ordered import global_row_number
    normalize = normalize or (lambda c: c)
    keyed = df.withColumn("_cat", normalize(F.col(column)))
    values = keyed.where(F.col("_cat").isNotNull()).select("_cat").distinct()
    codes = global_row_number(values, ["_cat"], "_rn").select("_cat", (F.col("_rn") - 1).cast("int").alias(code_column))
    out = keyed.join(codes, "_cat", "left")
    if one_hot:
        names = [r["_cat"] for r in codes.orderBy("_cat").collect()] if one_hot is True else one_hot
        prefix = prefix or f"{column}_"
        out = out.withColumns({f"{prefix}{v}": (F.col("_cat") == F.lit(v)).cast("int") for v in names})
    return out.drop("_cat")


_AGG = {
    "sum": F.sum, "mean": F.avg, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count,
    "std": F.stddev_samp, "median": F.median, "nunique": F.count_distinct, "first": F.first,
}


def aggregate_data(df: DataFrame, group_by: Sequence[str], aggregations: Mapping[str, str | Sequence[str]],
                   drop_null_keys: bool = True) -> DataFrame:
    """Group and aggregate; results are named ``<column>_<function>``. Rows with a
    NULL key are dropped; a sum over no values is 0."""
    if drop_null_keys:
        df = df.dropna(subset=list(group_by))
    exprs = []
    for name, funcs in aggregations.items():
        for fn in ([funcs] if isinstance(funcs, str) else funcs):
            e = _AGG[fn](F.col(name))
            if fn == "sum":
                e = F.coalesce(e, F.lit(0).cast(df.schema[name].dataType))
            exprs.append(e.alias(f"{name}_{fn}"))
    return df.groupBy(*group_by).agg(*exprs)


def pivot_data(df: DataFrame, index: Sequence[str] | str, columns: str, values: str,
               pivot_values: Sequence[str], aggfunc: str = "sum") -> DataFrame:
    """Long to wide: one row per index, one column per listed pivot value; empty cells 0.

    The pivot values are an argument, so no pass over the data is needed to find them.
    """
    index = [index] if isinstance(index, str) else list(index)
    fn = _AGG[aggfunc]
    exprs = [F.coalesce(fn(F.when(F.col(columns) == F.lit(v), F.col(values))),
                        F.lit(0).cast(df.schema[values].dataType)).alias(v) for v in pivot_values]
    return df.groupBy(*index).agg(*exprs)


def unpivot_data(df: DataFrame, ids: Sequence[str], value_columns: Mapping[str, Column],
                 attribute: str = "attribute", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and attribute (NULL values kept)."""
    cols = df.select(*ids, *[c.cast("string").alias(k) for k, c in value_columns.items()])
    return cols.unpivot(list(ids), list(value_columns), attribute, value)


__all__ = [
    "convert_types", "add_columns", "categorize_numeric", "normalize_minmax", "normalize_zscore",
    "split_column", "merge_columns", "encode_categories", "aggregate_data", "pivot_data", "unpivot_data",
    "col_of",
]
