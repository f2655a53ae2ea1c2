"""Slowly changing dimensions, as-of lookups, calendars and upserts.

Customers and cities below are made up for the test.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from larder.operators.warehouse import (OPEN_END, apply_daily_batch, apply_timestamp_batch, asof_lookup,
                                        daily_dimension, date_dimension, insert_if_absent, time_dimension,
                                        timestamp_dimension, upsert, version_overlaps)
from larder.plans.inputs import CUSTOMER_TRACKED, CUSTOMER_VERSION
from larder.plans.warehouse import CUSTOMER_TIE, DIM_COLUMNS
from larder.sources.tables import read_table

SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, phone string, city string, "
          "country string, last_updated timestamp_ntz")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_golden_move_and_order_lookup(spark):
    ex = rows(spark, [(1, "A", "B", "a@x.example", None, "Alpha", "C", ts("2025-01-01 09:00")),
                      (1, "A", "B", "a@x.example", None, "Beta", "C", ts("2025-06-15 10:00"))])
    dim = daily_dimension(ex, "customer_id", CUSTOMER_TRACKED, "last_updated", CUSTOMER_TIE)
    got = {(r["city"], r["effective_date"], r["expiration_date"], r["is_current"]) for r in dim.collect()}
    assert got == {("Alpha", dt.date(2025, 1, 1), dt.date(2025, 6, 14), False),
                   ("Beta", dt.date(2025, 6, 15), OPEN_END, True)}
    facts = spark.createDataFrame([(10, 1, dt.date(2025, 6, 1)), (11, 1, dt.date(2025, 6, 20)),
                                   (12, 1, dt.date(2025, 6, 14)), (13, 1, dt.date(2025, 6, 15))],
                                  "order_id int, customer_id bigint, d date")
    j = asof_lookup(facts, dim, "customer_id", F.col("d"), "effective_date", "expiration_date")
    assert {r["order_id"]: r["city"] for r in j.collect()} == {10: "Alpha", 11: "Beta", 12: "Alpha", 13: "Beta"}


@pytest.mark.parametrize("closed_end", [True, False])
def test_versions_of_a_hot_key_match_a_search_of_all(spark, closed_end):
    rng = random.Random(1)
    dim, facts = [], [(0, None, 5, {}), (1, 7, None, {}), (2, 99, 5, {})]
    for key in (6, 7, 8):
        days = sorted(rng.sample(range(10, 900), 200 if key == 7 else 5))
        for k, day in enumerate(days):
            end = days[k + 1] - (1 if closed_end else 0) if k + 1 < len(days) else (10_000 if closed_end else None)
            if k % 7 != 3:  # a gap without a valid version
                dim.append((key, f"{key}-{k}", day, end))
    dim.append((None, "lost", 1, 10_000))
    facts += [(k, rng.choice([6, 7, 7, 7, 8]), rng.choice([500, rng.randrange(1000)]), {"a": k}) for k in range(3, 2000)]
    args = (spark.createDataFrame(facts, "id int, key int, day int, more map<string,int>"), spark.createDataFrame(dim, "key int, version string, first int, last int"))
    want = {f[0]: next((v for k, v, a, b in dim if k == f[1] and f[2] is not None and k is not None and a <= f[2]
                        and (b is None or f[2] < b + closed_end)), None) for f in facts}
    found = asof_lookup(*args, "key", F.col("day"), "first", "last", closed_end).collect()
    assert len(found) == len(facts) and {r.id: r.version for r in found} == want and found[0].more is not None
    inner = asof_lookup(*args, "key", F.col("day"), "first", "last", closed_end, how="inner").collect()
    assert {r.id: r.version for r in inner} == {k: v for k, v in want.items() if v}


def test_null_equals_empty_untracked_and_same_day_changes(spark):
    ex = rows(spark, [
        (1, "A", None, "a@x.example", None, "Alpha", "C", ts("2025-01-01 09:00")),
        (1, "A", "", "a@x.example", None, "Alpha", "C", ts("2025-01-02 09:00")),      # NULL -> '' is no change
        (1, "A", "", "a@x.example", None, "Gamma", "C", ts("2025-01-03 08:00")),      # first change that day
        (1, "A", "", "a@x.example", None, "Delta", "C", ts("2025-01-03 18:00")),      # last of the day wins
        (2, "B", "B", "b@x.example", "1", "Alpha", "C", ts("2025-01-01 09:00")),
    ])
    dim = daily_dimension(ex, "customer_id", CUSTOMER_TRACKED, "last_updated", CUSTOMER_TIE)
    v1 = sorted((r["effective_date"], r["city"]) for r in dim.where("customer_id = 1").collect())
    assert v1 == [(dt.date(2025, 1, 1), "Alpha"), (dt.date(2025, 1, 3), "Delta")]


def _batches(extracts):
    days = sorted(r[0] for r in extracts.select(F.to_date("last_updated")).distinct().collect())
    return days


def test_daily_batches_one_by_one_equal_set_based(spark, tiny):
    ex = read_table(spark, tiny, "customer_extracts").select("customer_id", *CUSTOMER_TRACKED, "last_updated")
    want = daily_dimension(ex, "customer_id", CUSTOMER_TRACKED, "last_updated", CUSTOMER_TIE).select(*DIM_COLUMNS)
    from larder.operators.dedupe import latest_per_key
    dim = spark.createDataFrame([], want.schema)
    days = _batches(ex)[:25]
    for d in days:
        batch = latest_per_key(ex.where(F.to_date("last_updated") == F.lit(d)), ["customer_id"], CUSTOMER_VERSION)
        dim, _ = apply_daily_batch(dim, batch, d, "customer_id", CUSTOMER_TRACKED)
        dim = spark.createDataFrame(dim.collect(), want.schema)
    upto = ex.where(F.to_date("last_updated") <= F.lit(days[-1]))
    want = daily_dimension(upto, "customer_id", CUSTOMER_TRACKED, "last_updated", CUSTOMER_TIE).select(*DIM_COLUMNS)
    assert rows_of(dim) == rows_of(want)
    again, stats = apply_daily_batch(dim, latest_per_key(ex.where(F.to_date("last_updated") == F.lit(days[-1])),
                                                         ["customer_id"], CUSTOMER_VERSION),
                                     days[-1], "customer_id", CUSTOMER_TRACKED)
    assert rows_of(again) == rows_of(dim)
    assert {r["action"] for r in stats.collect()} <= {"unchanged"}
    with pytest.raises(ValueError):
        apply_daily_batch(dim, spark.createDataFrame([], ex.schema), days[0] - dt.timedelta(days=1),
                          "customer_id", CUSTOMER_TRACKED)


def test_timestamp_batches_equal_set_based_and_rerun(spark):
    ex = rows(spark, [
        (1, "A", "B", None, "1", "Alpha", "C", ts("2025-01-01 09:00")),
        (1, "A", "B", "a@x.example", "1", "Alpha", "C", ts("2025-01-05 09:00")),     # NULL -> value is a change
        (1, "A", "B", "a@x.example", "1", "Alpha", "C", ts("2025-01-07 09:00")),     # no change
        (2, "Z", None, None, None, None, None, ts("2025-01-05 11:00")),
    ])
    want = timestamp_dimension(ex, "customer_id", CUSTOMER_TRACKED, "last_updated", CUSTOMER_TIE)
    cols = ["customer_id", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current"]
    dim = spark.createDataFrame([], want.select(*cols).schema)
    for d in ["2025-01-01", "2025-01-05", "2025-01-07", "2025-01-05"]:
        batch = ex.where(F.to_date("last_updated") == F.lit(d))
        dim, _ = apply_timestamp_batch(dim, batch, "customer_id", CUSTOMER_TRACKED, "last_updated")
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    assert rows_of(dim.select(*cols)) == rows_of(want.select(*cols))
    assert dim.where("is_current").groupBy("customer_id").count().where("count != 1").count() == 0


def test_version_overlaps_sweep_matches_pairs(spark):
    d = spark.createDataFrame([
        (1, dt.date(2025, 1, 1), dt.date(2025, 1, 10)), (1, dt.date(2025, 1, 5), dt.date(2025, 1, 6)),
        (1, dt.date(2025, 1, 10), dt.date(2025, 1, 12)), (1, dt.date(2025, 1, 13), dt.date(2025, 1, 20)),
        (2, dt.date(2025, 1, 1), dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 1), dt.date(2025, 1, 2)),
    ], "k int, effective_date date, expiration_date date")
    got = {r["k"]: r["overlaps"] for r in version_overlaps(d, "k").collect()}
    assert got == {1: 2, 2: 1}


def test_calendar_dimensions(spark):
    d = {r["full_date"]: r for r in date_dimension(spark, dt.date(2020, 1, 1), dt.date(2030, 12, 31)).collect()}
    assert len(d) == 4018
    r = d[dt.date(2024, 12, 29)]
    assert (r["date_key"], r["day_of_week"], r["day_name"], r["week_of_year"], r["is_weekend"]) == \
        (20241229, 0, "Sunday", 52, True)
    t = {r["time_key"]: r for r in time_dimension(spark).collect()}
    assert len(t) == 1440 and t[2359]["time_of_day"] == "Night" and t[1800]["is_business_hours"]
    assert t[600]["time_of_day"] == "Morning" and not t[1900]["is_business_hours"]


def test_upsert_and_insert_if_absent_are_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    once = upsert(target, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    assert rows_of(once) == rows_of(twice) == [(1, "a"), (2, "B"), (3, "c")]
    ins = insert_if_absent(target, batch, ["k"])
    assert rows_of(insert_if_absent(ins, batch, ["k"])) == [(1, "a"), (2, "b"), (3, "c")]
