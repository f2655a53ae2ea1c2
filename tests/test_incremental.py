"""High-water-mark extraction and streaming ingestion: batches add up to the
source, restarts neither lose nor repeat rows."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from larder.plans.inputs import ORDER_VERSION
from larder.plans.incremental import events_incremental_stream, order_status_stream
from larder.sources.tables import read_table
from larder.streaming.incremental import MarkStore, extract_increment, run_increments
from larder.streaming.streams import file_stream, ingest_unique_events, maintain_latest_state, read_sink, read_state

CUTS = [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 9, 1), dt.datetime(2030, 1, 1)]


def test_batches_add_up_and_rerun_repeats_nothing(spark, sf001, scratch):
    orders = read_table(spark, sf001, "shop_orders")
    log = run_increments(spark, lambda: orders, "updated_at", "shop_orders", scratch, CUTS)
    assert log[1]["rows"] == 0
    assert spark.read.parquet(f"{scratch}/log").count() == len(CUTS)
    store = MarkStore(spark, f"{scratch}/marks")
    assert store.get("shop_orders").run_no == 4
    # a repeated last run (as after a crash before the mark was stored) rewrites its own batch
    store_before = store.get("shop_orders")
    extract_increment(orders, "updated_at", MarkStore(spark, f"{scratch}/other_marks"), "shop_orders",
                      f"{scratch}/extract", CUTS[0], 1)
    back = spark.read.parquet(f"{scratch}/extract")
    assert back.count() == orders.count()
    assert back.drop("batch_no").exceptAll(orders).count() == 0
    assert store.get("shop_orders") == store_before


def test_same_cutoffs_again_keep_extracted_rows(spark, scratch):
    rows = spark.createDataFrame([(i, dt.datetime(2024, i, 1)) for i in range(1, 10)], "id int, updated_at timestamp_ntz")
    for _ in range(2):
        run_increments(spark, lambda: rows, "updated_at", "rows", scratch, CUTS)
        assert sorted(r.id for r in spark.read.parquet(f"{scratch}/extract").collect()) == list(range(1, 10))


def _split_files(spark, df, folder, n):
    df.repartition(n).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_event_stream_restart_and_duplicates(spark, sf001, scratch):
    events = read_table(spark, sf001, "site_events")
    src = f"{scratch}/landing"
    os.makedirs(src)
    staged = f"{scratch}/staged"
    files = _split_files(spark, events, staged, 4)
    for f in files[:2]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    stream = file_stream(spark, src, events.schema, files_per_batch=1)
    q = ingest_unique_events(stream, "event_id", f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    for f in files[2:]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    stream = file_stream(spark, src, events.schema, files_per_batch=1)
    q = ingest_unique_events(stream, "event_id", f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    got = read_sink(spark, f"{scratch}/out")
    assert got.count() == events.select("event_id").distinct().count()
    assert got.groupBy("event_id").count().where("count > 1").count() == 0


def test_event_stream_with_redelivery_horizon(spark, sf001, scratch):
    events = read_table(spark, sf001, "site_events")
    src = f"{scratch}/landing"
    os.makedirs(src)
    staged = f"{scratch}/staged"
    # every event delivered twice, the copies in time order across files
    twice = events.unionByName(events)
    for f in _split_files(spark, twice.repartitionByRange(4, "event_timestamp").sortWithinPartitions("event_timestamp"),
                          staged, 4):
        os.link(f"{staged}/{f}", f"{src}/{f}")
    stream = file_stream(spark, src, events.schema, files_per_batch=1)
    q = ingest_unique_events(stream, "event_id", f"{scratch}/out", f"{scratch}/ckpt",
                             event_time="event_timestamp", redelivery_horizon="36500 days")
    q.awaitTermination()
    got = read_sink(spark, f"{scratch}/out")
    assert got.count() == events.select("event_id").distinct().count()
    assert got.groupBy("event_id").count().where("count > 1").count() == 0
    with pytest.raises(ValueError):
        ingest_unique_events(stream, "event_id", f"{scratch}/out2", f"{scratch}/ckpt2", redelivery_horizon="1 day")


def test_order_state_ignores_arrival_order(spark, sf001, scratch):
    orders = read_table(spark, sf001, "shop_orders")
    src = f"{scratch}/changes"
    os.makedirs(src)
    staged = f"{scratch}/staged"
    newest_first = orders.orderBy(F.col("updated_at").desc())
    files = _split_files(spark, newest_first.coalesce(1).sortWithinPartitions(F.col("updated_at").desc()),
                         staged, 1)
    newest_first.repartitionByRange(5, F.col("updated_at").desc()).write.mode("overwrite").parquet(staged + "2")
    files = sorted(f for f in os.listdir(staged + "2") if f.endswith(".parquet"))
    for f in files:
        os.link(f"{staged}2/{f}", f"{src}/{f}")
    stream = file_stream(spark, src, orders.schema, files_per_batch=1)
    q = maintain_latest_state(stream, ["order_id"], ORDER_VERSION, f"{scratch}/state", f"{scratch}/ckpt")
    q.awaitTermination()
    got = read_state(spark, f"{scratch}/state", ["order_id"], ORDER_VERSION)
    from larder.plans.inputs import latest_orders
    want = latest_orders(spark, sf001)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


@pytest.mark.parametrize("job,table", [(events_incremental_stream, "site_events"), (order_status_stream, "shop_orders")])
def test_streams_read_a_table_of_part_files(spark, tiny, scratch, job, table):
    read_table(spark, tiny, table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    parts, whole = job(spark, scratch), job(spark, tiny)
    assert parts.count() == whole.count() and parts.exceptAll(whole).count() == 0
