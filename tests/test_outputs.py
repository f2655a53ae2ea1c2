"""Jobs that write: repair outputs, split outputs, history reruns, partitioned
reloads, snapshots and step counts reconcile with their inputs."""

import datetime as dt
import os


from larder.operators.dedupe import latest_per_key
from larder.operators.stats import StepLog
from larder.plans import quality, warehouse
from larder.plans.cleaning import clean_customer_table
from larder.plans.inputs import CUSTOMER_VERSION_WITH_AGE
from larder.sources.tables import read_table


def test_repair_outputs_add_up(spark, sf001, scratch):
    cur = latest_per_key(read_table(spark, sf001, "customer_extracts"), ["customer_id"], CUSTOMER_VERSION_WITH_AGE)
    repaired = quality.classify_and_repair(cur)
    counts = quality.write_repair_outputs(repaired, scratch, dt.date(2025, 1, 1))
    clean = spark.read.parquet(f"{scratch}/clean").count()
    quarantined = spark.read.parquet(f"{scratch}/quarantine/run_date=2025-01-01").count()
    audit = spark.read.parquet(f"{scratch}/audit/run_date=2025-01-01")
    assert clean + quarantined == cur.count() == audit.count()
    assert counts.get("quarantined", 0) == quarantined
    fixed = audit.where("state = 'fixed'")
    assert fixed.where("size(fixes) = 0").count() == 0


def test_order_split_outputs(spark, sf001, scratch):
    checked = quality.validate_orders_split(spark, sf001)
    quality.write_order_split(checked, scratch)
    v = spark.read.parquet(f"{scratch}/valid").count()
    i = spark.read.parquet(f"{scratch}/invalid")
    assert v + i.count() == checked.count() and i.where("size(errors) = 0").count() == 0


def test_history_rerun_replaces_its_rows(spark, sf001, scratch):
    path = f"{scratch}/history"
    rows = quality.quality_history_append(spark, sf001, dt.date(2025, 1, 1))
    quality.append_quality_history(rows, path)
    quality.append_quality_history(quality.quality_history_append(spark, sf001, dt.date(2025, 1, 2)), path)
    quality.append_quality_history(rows, path)
    h = spark.read.parquet(path)
    assert h.count() == 6 and h.groupBy("run_date").count().where("count != 3").count() == 0


def test_partitioned_reload_replaces_only_loaded_months(spark, sf001, scratch):
    df = warehouse.orders_for_partitioned_load(spark, sf001)
    path, log = f"{scratch}/fact", f"{scratch}/log"
    entry = warehouse.load_partitioned(df, path, log)
    assert entry["records_loaded"] == df.count()
    june = df.where("order_month = '2024-06'")
    warehouse.load_partitioned(june, path, log)
    back = spark.read.parquet(path)
    assert back.count() == df.count()
    assert spark.read.parquet(log).count() == 2
    months = sorted(d for d in os.listdir(path) if d.startswith("order_month="))
    assert months == sorted(f"order_month={r[0]}" for r in df.select("order_month").distinct().collect())


def test_snapshots_never_overwrite(spark, sf001, scratch):
    a = warehouse.write_snapshot(warehouse.orders_upsert(spark, sf001), f"{scratch}/orders")
    b = warehouse.write_snapshot(spark.read.parquet(a), f"{scratch}/orders")
    assert a != b and spark.read.parquet(a).count() == spark.read.parquet(b).count()


def test_step_log_reconciles(spark, sf001):
    log = StepLog()
    out = clean_customer_table(read_table(spark, sf001, "customer_extracts"), log)
    n = out.count()
    steps = log.report()
    assert steps[0]["rows_in"] == read_table(spark, sf001, "customer_extracts").count()
    assert steps[-1]["rows_out"] == n
    assert all(s["removed"] >= 0 for s in steps)
