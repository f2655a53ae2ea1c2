"""Distributed exact quantiles against the single-buffer aggregates and brute force."""

import random

import pytest
from pyspark.sql import functions as F

from larder.operators.quantiles import exact_group_quantiles, exact_quantiles, exact_upper_median
from larder.sources.tables import read_table


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_quantiles_match_percentile(spark, sf001, parts):
    o = read_table(spark, sf001, "shop_orders")
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = exact_quantiles(o, "total_amount", probs, parts=parts).first()
    want = o.agg(F.percentile(F.col("total_amount").cast("double"), probs).alias("p")).first()["p"]
    assert [round(got[f"q{i}"], 6) for i in range(len(probs))] == [round(x, 6) for x in want]


def test_upper_median_and_empty(spark):
    rnd = random.Random(3)
    for n in [1, 2, 5, 8, 51]:
        vals = [rnd.randint(0, 9) for _ in range(n)] + [None]
        df = spark.createDataFrame([(v,) for v in vals], "x int")
        s = sorted(v for v in vals if v is not None)
        assert exact_upper_median(df, "x", parts=4).first()["median_upper"] == s[len(s) // 2]
    empty = spark.createDataFrame([], "x double")
    assert exact_quantiles(empty, "x", [0.5]).first()["q0"] is None
    assert exact_upper_median(empty, "x").first()["median_upper"] is None


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_group_quantiles_match_grouped_percentile(spark, parts):
    rnd = random.Random(11)
    # one hot group with most rows, small groups, a group of NULLs only, a NULL group key
    rows = [("hot", rnd.randint(0, 40)) for _ in range(600)]
    rows += [(f"g{k}", rnd.choice([None, rnd.randint(-5, 5)])) for k in range(30) for _ in range(rnd.randint(1, 6))]
    rows += [("nulls", None), ("nulls", None), (None, 7), (None, 3)]
    df = spark.createDataFrame(rows, "g string, x int")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(probs))]
           for r in exact_group_quantiles(df, ["g"], "x", probs, parts=parts).collect()}
    want = {r["g"]: r["p"] for r in df.where("x IS NOT NULL").groupBy("g")
            .agg(F.percentile(F.col("x").cast("double"), probs).alias("p")).collect()}
    assert got.keys() == want.keys() and "nulls" not in got
    for g, qs in want.items():
        assert [round(v, 6) for v in got[g]] == [round(v, 6) for v in qs]
