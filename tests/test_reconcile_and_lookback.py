"""Comparison of table copies by key range, and extraction of events that arrive late."""

import datetime as dt

import pytest

from larder.operators.reconcile import compare_copies
from larder.plans.documents import nested_lines
from larder.plans.incremental import events_with_lookback, month_starts

SCHEMA = "id bigint, a string, b int"


def differing(spark, source, target):
    found = compare_copies(spark.createDataFrame(source, SCHEMA), spark.createDataFrame(target, SCHEMA), "id", ["a", "b"], 10)
    return {r.range_start: tuple(r)[1:] for r in found.collect() if not r.matches}


def test_each_difference_shows_in_its_range_only(spark):
    rows = [(i, "x", 1) for i in range(100)]
    assert differing(spark, rows, rows[::-1]) == {}
    assert differing(spark, rows, [r if r[0] != 57 else (57, "x", 2) for r in rows]) == {50: (10, 10, 0, 0, 1, False)}
    # A NULL is no value, and values must not slip from one column or row to another.
    assert differing(spark, [(1, None, 2), (2, "a", None)], [(1, "2", None), (2, None, None)]) == {0: (2, 2, 0, 0, 2, False)}
    assert differing(spark, [(1, "a", 1), (2, "b", 1)], [(1, "b", 1), (2, "a", 1)]) == {0: (2, 2, 0, 0, 2, False)}
    assert differing(spark, [(-5, "a", 1), (30, "a", 1)], [(31, "a", 1)]) == {-10: (1, 0, 1, 0, 0, False), 30: (1, 1, 1, 1, 0, False)}


def test_an_order_with_very_many_lines_is_cut_into_full_parts(spark):
    lines = spark.range(2500).selectExpr("id AS item_id", "IF(id < 2490, 7, id) AS order_id", "id AS product_id", "1 AS quantity",
                                         "CAST(1 AS DECIMAL(10,2)) AS unit_price", "CAST(1 AS DECIMAL(12,2)) AS total_price")
    parts = {r.part_no: r for r in nested_lines(lines.repartition(6), 1000).where("order_id = 7").collect()}
    assert [len(parts[n].lines) for n in (1, 2, 3)] == [1000, 1000, 490]
    assert [line.item_id for n in (1, 2, 3) for line in parts[n].lines] == list(range(2490))
    assert {p.line_count for p in parts.values()} == {2490}


def test_late_events_are_taken_once_and_a_stopped_run_is_repeated(spark, scratch):
    day = lambda month, n: dt.datetime(2024, month, n)
    # Made-up events: (id, event time, arrival). "late" precedes the first run's mark, "lost" by more than the lookback.
    events = [("a", day(1, 5), day(1, 5)), ("b", day(1, 30), day(1, 30)), ("late", day(1, 28), day(2, 2)), ("lost", day(1, 2), day(2, 3)),
              ("c", day(2, 20), day(2, 20)), ("c", day(2, 20), day(2, 20))]
    rows = [(e, 1, "login", when, arrived) for e, when, arrived in events]
    spark.createDataFrame(rows, "event_id string, user_id bigint, event_type string, event_timestamp timestamp_ntz, created_at timestamp_ntz").write.parquet(
        f"{scratch}/in/site_events.parquet")
    cutoffs = month_starts(day(1, 5), day(2, 20))
    assert cutoffs == [day(2, 1), day(3, 1)]
    target = f"{scratch}/out"
    events_with_lookback(spark, f"{scratch}/in", cutoffs=cutoffs[:1], target=target)
    # A run that stopped before it moved the mark has left half a batch.
    spark.createDataFrame(rows[:1], "event_id string, user_id bigint, event_type string, event_timestamp timestamp_ntz, created_at timestamp_ntz").write.parquet(
        f"{target}/extract/batch_no=2")
    with pytest.warns(UserWarning, match="1 events came too late"):
        taken = events_with_lookback(spark, f"{scratch}/in", cutoffs=cutoffs, target=target)
    assert sorted((r.event_id, r.batch_no) for r in taken.collect()) == [("a", 1), ("b", 1), ("c", 2), ("late", 2)]
