"""Table operators on small built frames, odd rows included.

Customer rows below are made up for the test.
"""

import datetime as dt

import pytest

from larder.operators.clean import (clamp_values, fill_with_group_median, filter_by_range, handle_missing_values,
                                    remove_outliers, replace_values, standardize_text)
from larder.operators.transform import (aggregate_data, categorize_numeric, convert_types, encode_categories,
                                        normalize_minmax, normalize_zscore, pivot_data, split_column)
from larder.operators.validate import email_rule, range_rule, referential_rule, validation_report
from larder.plans import quality
from larder.plans.quality import classify_and_repair, quality_report_of, weighted_quality


def test_convert_types_per_row_failures(spark):
    df = spark.createDataFrame([("1", "2.5", "yes", "2024-01-02 03:04:05"), ("28.0", "x", "0", "bad"),
                                ("1.5", None, "maybe", None)], "a string, b string, c string, d string")
    out = convert_types(df, {"a": "int", "b": "float", "c": "bool", "d": "datetime", "missing": "int"}).collect()
    assert [r["a"] for r in out] == [1, 28, None]
    assert [r["b"] for r in out] == [2.5, None, None]
    assert [r["c"] for r in out] == [True, False, None]
    assert out[0]["d"] == dt.datetime(2024, 1, 2, 3, 4, 5) and out[1]["d"] is None
    with pytest.raises(ValueError):
        convert_types(df, {"a": "complex"})


def test_bins_right_and_left_closed(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (100.5,), (10000.0,), (10001.0,), (-1.0,), (None,)], "x double")
    right = [r["c"] for r in categorize_numeric(df, "x", "c", [0, 100, 500, 1000, 10000],
                                                ["s", "m", "l", "xl"]).collect()]
    left = [r["c"] for r in categorize_numeric(df, "x", "c", [0, 100, 500, 1000, 10000],
                                               ["s", "m", "l", "xl"], right=False).collect()]
    assert right == ["s", "s", "m", "xl", None, None, None]
    assert left == ["s", "m", "m", "xl", None, None, None]


def test_scaling_constant_and_single_value(spark):
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert all(r["y"] is None for r in normalize_minmax(const, "x", "y").collect())
    one = spark.createDataFrame([(5.0,), (None,)], "x double")
    assert all(r["y"] is None for r in normalize_zscore(one, "x", "y").collect())
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    assert [r["y"] for r in normalize_minmax(df, "x", "y").collect()] == [0.0, 1.0, None]


def test_split_aggregate_and_pivot(spark):
    df = spark.createDataFrame([("a , b,c,d", 1), ("x", 2), (None, 3)], "s string, n int")
    parts = split_column(df, "s", ",", ["p1", "p2", "p3"]).collect()
    assert (parts[0]["p1"], parts[0]["p2"], parts[0]["p3"]) == ("a", "b", "c")
    assert (parts[1]["p1"], parts[1]["p2"]) == ("x", None) and parts[2]["p1"] is None
    g = spark.createDataFrame([("k", 1, None), ("k", 2, None), (None, 5, 1)], "g string, a int, b int")
    out = aggregate_data(g, ["g"], {"a": ["sum", "mean"], "b": "sum"}).collect()
    assert len(out) == 1 and out[0]["a_sum"] == 3 and out[0]["a_mean"] == 1.5 and out[0]["b_sum"] == 0
    p = pivot_data(spark.createDataFrame([("m1", "x", 1), ("m1", "y", 2), ("m2", "x", 3)],
                                         "m string, s string, v int"), "m", "s", "v", ["x", "y", "z"])
    assert {r["m"]: (r["x"], r["y"], r["z"]) for r in p.collect()} == {"m1": (1, 2, 0), "m2": (3, 0, 0)}


def test_encode_categories_with_flags(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id int, c string")
    out = {r["id"]: r for r in encode_categories(df, "c", "code", one_hot=True).collect()}
    assert (out[1]["code"], out[2]["code"], out[3]["code"]) == (1, 0, None)
    assert out[1]["c_b"] == 1 and out[2]["c_b"] == 0
    named = encode_categories(df, "c", "code", one_hot=["b", "z"])
    assert named.columns == ["id", "c", "code", "c_b", "c_z"]
    assert {r["id"]: (r["c_b"], r["c_z"]) for r in named.collect()} == {1: (1, 0), 2: (0, 0), 3: (None, None), 4: (1, 0)}


def test_missing_value_strategies_in_order(spark):
    df = spark.createDataFrame([(1, 10.0, "x"), (2, None, None), (3, 30.0, "y"), (4, None, "y")],
                               "id int, v double, t string")
    med = handle_missing_values(df, {"v": "median", "t": "mode"}).orderBy("id").collect()
    assert [r["v"] for r in med] == [10.0, 20.0, 30.0, 20.0] and med[1]["t"] == "y"
    const = handle_missing_values(df, {"t": "constant:none", "v": "drop"}).orderBy("id").collect()
    assert [r["id"] for r in const] == [1, 3]
    ff = handle_missing_values(df, {"v": "ffill"}, order_by=["id"]).orderBy("id").collect()
    assert [r["v"] for r in ff] == [10.0, 10.0, 30.0, 30.0]
    with pytest.raises(ValueError):
        handle_missing_values(df, {"v": "guess"})


def test_group_median_ranges_clamp_and_text(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None), (None, None)],
                               "g string, p double")
    out = fill_with_group_median(df, "p", "g", round_cents=False).collect()
    assert sorted((r["g"] or "", r["p"] if r["p"] is not None else -1) for r in out) == \
        [("", -1), ("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", -1)]
    r = spark.createDataFrame([(-5,), (0,), (120,), (121,), (None,)], "a int")
    assert [x["a"] for x in filter_by_range(r, "a", 0, 120).collect()] == [0, 120]
    assert [x["a"] for x in clamp_values(r, "a", lower=0).collect()] == [0, 0, 120, 121, None]
    t = spark.createDataFrame([("  Ab C!é ",)], "s string")
    assert standardize_text(t, "s", ["strip", "lowercase", "remove_special"]).first()["s"] == "ab c"
    assert replace_values(t, "s", {"  Ab C!é ": "x"}).first()["s"] == "x"


def test_outliers_do_not_change_input_and_zero_deviation_keeps_nothing(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]] + [(None,)], "x double")
    kept = [r["x"] for r in remove_outliers(df, "x", "iqr").collect()]
    assert kept == [1.0, 2.0, 3.0, 4.0] and df.count() == 6
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert remove_outliers(same, "x", "zscore").count() == 0


def test_validation_report_and_reference_rule(spark):
    df = spark.createDataFrame([("a@b.example", 20), ("bad", 150), (None, None)], "email string, age int")
    rep = {r["rule"]: r for r in validation_report(df, {"email": email_rule("email"),
                                                         "age": range_rule("age", 0, 120)}).collect()}
    assert (rep["email"]["valid_count"], rep["age"]["valid_count"], rep["all"]["valid_count"]) == (1, 1, 1)
    assert rep["all"]["pass_rate"] == pytest.approx(1 / 3)
    empty = validation_report(df.limit(0), {"email": email_rule("email")}).collect()
    assert all(r["pass_rate"] == 0.0 for r in empty)
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert [r["_ref_ok"] for r in referential_rule(child, "k", parent, "k").orderBy("k").collect()] == \
        [False, True, False]


def test_repair_states(spark):
    rows = [(1, "good@mail.example", 30), (2, "  Mixed@Mail.Example ", None), (3, "no-at-sign", 40),
            (4, "ok@mail.example", 150), (5, None, 25), (6, "x@bad", None)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string, age int")
    got = {r["customer_id"]: r for r in classify_and_repair(df).collect()}
    assert got[1]["state"] == "clean" and got[1]["errors"] == [] and got[1]["fixes"] == []
    assert got[2]["state"] == "fixed" and got[2]["errors"] == ["age_missing", "email_format"]
    assert got[2]["fixes"] == ["age", "email"] and got[2]["email"] == "mixed@mail.example"
    assert got[3]["state"] == "quarantined" and got[3]["errors"] == ["email_invalid"]
    assert got[4]["state"] == "quarantined" and got[4]["age"] == 150.0
    assert got[5]["state"] == "quarantined"
    assert got[6]["errors"] == ["age_missing", "email_format", "email_invalid"] and got[6]["email"] == "x@bad"


def test_empty_table_rates_are_zero(spark):
    df = spark.createDataFrame([], "customer_id bigint, email string, phone string, age int, city string")
    w = weighted_quality(df).first()
    assert (w["completeness"], w["uniqueness"], w["validity"], w["grade"]) == (0.0, 0.0, 0.0, "BAD")
    q = {(r["metric"], r["column_name"]): r["value"] for r in quality_report_of(df).collect()}
    assert q[("rows", None)] == 0.0 and q[("completeness", "email")] == 0.0


def test_profile_top_values_and_medians_by_brute_force(spark):
    import random
    from collections import Counter
    from statistics import median
    rnd = random.Random(5)
    # many distinct text values with tied counts, a heavy value, NULLs
    words = [f"w{rnd.randint(0, 400)}" for _ in range(1500)] + ["heavy"] * 40 + [None] * 7
    nums = [rnd.choice([None, rnd.randint(-50, 50)]) for _ in words]
    df = spark.createDataFrame(list(zip(words, nums)), "t string, x int")
    got = {r["column_name"]: r for r in quality.data_profile_of(df, top=5).collect()}
    counts = Counter(w for w in words if w is not None)
    want_top = [w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]]
    assert got["t"]["top_values"] == want_top and got["t"]["distinct"] == len(counts)
    assert got["x"]["median"] == median([v for v in nums if v is not None])
