"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_views(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(f"{base}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, base: str, sql: str, digits: int = 6):
    con = duck_views(base)
    want = rows_of_duck(con, sql, digits)
    got = rows_of_spark(df, digits)
    cols = list(df.columns)
    names = [d[0] for d in con.execute(sql).description]
    assert names == cols, f"columns differ: spark {cols} duckdb {names}"
    if got != want:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:5]
        only_w = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only spark: {only_g}; only duckdb: {only_w}")
