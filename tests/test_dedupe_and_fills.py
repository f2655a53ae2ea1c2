"""Ordered picks and fills against brute-force results on built rows."""

import random

import pandas as pd

from larder.operators.dedupe import keep_per_key
from larder.operators.ordered import fill_forward_backward, interpolate_linear


def test_keep_last_first_none_with_null_keys_and_ties(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, None), (1, 2, "b"), (None, 5, "x"), (None, 1, "y"), (2, 3, "z")],
        "k int, t int, v string")
    last = {r["k"]: (r["t"], r["v"]) for r in keep_per_key(df, ["k"], ["t", "v"], "last").collect()}
    first = {r["k"]: (r["t"], r["v"]) for r in keep_per_key(df, ["k"], ["t", "v"], "first").collect()}
    none = {r["k"] for r in keep_per_key(df, ["k"], ["t", "v"], "none").collect()}
    assert last == {1: (2, "b"), None: (5, "x"), 2: (3, "z")}
    assert first == {1: (1, "a"), None: (1, "y"), 2: (3, "z")}
    assert none == {2}


def _random_series(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = rnd.randint(0, n // 3)
        v = None if rnd.random() < 0.6 else float(rnd.randint(0, 100))
        rows.append((ts, i, v))
    return rows


def test_fill_forward_backward_matches_pandas(spark):
    rows = _random_series(400, 7) + [(-1, -1, None), (10_000, 10_000, None)]
    df = spark.createDataFrame(rows, "ts long, id long, v double")
    got = fill_forward_backward(df, "v", ["ts", "id"], "ff", "bf", parts=5).toPandas()
    want = pd.DataFrame(rows, columns=["ts", "id", "v"]).sort_values(["ts", "id"])
    want["ff"] = want["v"].ffill()
    want["bf"] = want["v"].bfill()
    m = got.merge(want, on=["ts", "id"], suffixes=("", "_w"))
    assert len(m) == len(rows)
    assert (m["ff"].fillna(-1) == m["ff_w"].fillna(-1)).all()
    assert (m["bf"].fillna(-1) == m["bf_w"].fillna(-1)).all()


def test_interpolation_matches_pandas(spark):
    rows = [(k, i, v) for k, i, v in _random_series(300, 11)]
    rows = [(r, i, v) for r, (_, i, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "ts long, id long, v double")
    got = interpolate_linear(df, "v", ["ts", "id"], "f", parts=4).toPandas().sort_values("ts")
    want = pd.DataFrame(rows, columns=["ts", "id", "v"]).sort_values("ts")
    want["f"] = want["v"].interpolate(method="linear", limit_direction="forward")
    assert ((got["f"].fillna(-1).values - want["f"].fillna(-1).values) ** 2).max() < 1e-9


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, "a", "ab", "b", "ё", "B", "zz"]), rnd.randint(0, 5), i) for i in range(300)]
    df = spark.createDataFrame(rows, "s string, n int, id int")
    from larder.operators.ordered import global_row_number
    got = {r["id"]: r["rn"] for r in global_row_number(df, ["s", "id"], "rn", parts=4).collect()}
    key = lambda r: (r[0] is not None, (r[0] or "").encode("utf-8"), r[2])
    want = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == want
    got = {r["id"]: r["rn"] for r in global_row_number(df, ["n", "id"], "rn", descending_first=True,
                                                       parts=3).collect()}
    want = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[2])))}
    assert got == want


def test_heavy_tie_in_first_order_column_is_split(spark):
    rows = [(0, i, None if i % 3 else float(i)) for i in range(300)] + [(t, 1000 + t, None) for t in range(1, 200)]
    df = spark.createDataFrame(rows, "ts long, id long, v double")
    from larder.operators.ordered import with_order_bucket
    b = with_order_bucket(df, ["ts", "id"], parts=6)
    tied = b.where("ts = 0").select("_bucket").distinct().count()
    assert tied > 1
    got = fill_forward_backward(df, "v", ["ts", "id"], "ff", "bf", parts=6).toPandas()
    want = pd.DataFrame(rows, columns=["ts", "id", "v"]).sort_values(["ts", "id"])
    want["ff"] = want["v"].ffill()
    want["bf"] = want["v"].bfill()
    m = got.merge(want, on=["ts", "id"], suffixes=("", "_w"))
    assert (m["ff"].fillna(-1) == m["ff_w"].fillna(-1)).all() and (m["bf"].fillna(-1) == m["bf_w"].fillna(-1)).all()
