"""Runs that write: staged dimension loads, exports with read-back checks and upserts."""

import datetime as dt

from pyspark.sql import functions as F

from larder.operators.warehouse import daily_dimension, timestamp_dimension
from larder.plans import extracts, runs
from larder.plans.inputs import CUSTOMER_TRACKED
from larder.plans.warehouse import CUSTOMER_TIE, DIM_COLUMNS
from larder.sources.tables import read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _days(spark, base, n):
    ex = read_table(spark, base, "customer_extracts")
    return [r[0] for r in ex.select(F.to_date("last_updated").alias("d")).distinct().orderBy("d").limit(n).collect()]


def test_staged_loads_match_set_based_and_rerun_is_unchanged(spark, tiny, scratch):
    days = _days(spark, tiny, 6)
    for kind in ["timestamp", "daily"]:
        root = f"{scratch}/{kind}"
        log = runs.load_customer_dimension(spark, tiny, root, days, kind=kind)
        again = runs.load_customer_dimension(spark, tiny, root, days[-1:], kind=kind)
        assert set(again[0]) - {"batch", "snapshot", "rows", "seconds"} <= {"unchanged"}
        ex = read_table(spark, tiny, "customer_extracts").where(F.to_date("last_updated") <= F.lit(days[-1]))
        if kind == "timestamp":
            want = timestamp_dimension(ex, "customer_id", CUSTOMER_TRACKED, "last_updated", CUSTOMER_TIE)
            cols = ["customer_id", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current"]
        else:
            want = daily_dimension(ex, "customer_id", CUSTOMER_TRACKED, "last_updated", CUSTOMER_TIE)
            cols = DIM_COLUMNS
        got = spark.read.parquet(again[0]["snapshot"]).select(*cols)
        assert rows_of(got) == rows_of(want.select(*cols))
        assert log[0].get("inserted", 0) > 0


def test_exports_check_what_they_wrote(spark, sf001, scratch):
    a = runs.export_crawled_users(spark, sf001, f"{scratch}/users.json", overwrite=True)
    assert a["rows"] > 0
    runs.export_crawled_users(spark, sf001, f"{scratch}/users.json", overwrite=False)
    assert spark.read.json(f"{scratch}/users.json").count() == a["rows"]
    m = runs.export_merged_users(spark, sf001, f"{scratch}/merged")
    assert m["rows"] == m["keys"]
    c = runs.export_orders_csv(spark, sf001, f"{scratch}/orders_csv")
    assert c["rows"] == c["source_rows"]


def test_daily_analytics_upsert_is_idempotent(spark, sf001, scratch):
    p1 = runs.upsert_daily_analytics(spark, sf001, f"{scratch}/analytics")
    p2 = runs.upsert_daily_analytics(spark, sf001, f"{scratch}/analytics")
    assert p1 != p2 and rows_of(spark.read.parquet(p1)) == rows_of(spark.read.parquet(p2))


def test_daily_extract_and_step_report(spark, sf001, scratch):
    r = runs.write_daily_extract(spark, sf001, scratch, dt.date(2024, 6, 15))
    assert r["categories"] >= 1
    steps = runs.clean_customers_run(spark, sf001, f"{scratch}/clean")
    assert steps[-1]["rows_out"] == spark.read.parquet(f"{scratch}/clean").count()


def test_more_runs(spark, sf001, scratch):
    m = runs.monthly_orders_run(spark, sf001, f"{scratch}/monthly")
    assert m["details"] > m["monthly"] > 0
    steps = runs.clean_orders_run(spark, sf001, f"{scratch}/orders")
    assert [s["step"] for s in steps] == ["input", "dedupe", "negative", "orphans"]
    assert runs.clean_products_run(spark, sf001, f"{scratch}/products")[-1]["rows_out"] > 0
    s = runs.clean_sales_run(spark, sf001, f"{scratch}/sales")
    assert 0 < s["score"]["quality_score"] <= 1
    assert spark.read.parquet(f"{scratch}/sales/validation").count() == 4
    f = runs.facts_run(spark, sf001, f"{scratch}/facts")
    fb = read_table(spark, sf001, "feedback").count()
    assert f["fact_feedback"] + f["fact_feedback_quarantine"] == fb
    lines = read_table(spark, sf001, "order_lines").join(
        read_table(spark, sf001, "shop_orders").select("order_id").distinct(), "order_id", "left_semi").count()
    assert f["fact_orders"] + f["fact_orders_quarantine"] == lines
    n1 = runs.append_raw_staging(spark, sf001, f"{scratch}/raw")
    assert runs.append_raw_staging(spark, sf001, f"{scratch}/raw") == 2 * n1
    from larder.plans import warehouse
    o = warehouse.orders_upsert(spark, sf001)
    p1 = runs.upsert_orders_snapshot(spark, o, f"{scratch}/orders_table")
    p2 = runs.upsert_orders_snapshot(spark, o, f"{scratch}/orders_table")
    assert rows_of(spark.read.parquet(p1)) == rows_of(spark.read.parquet(p2))
    c = warehouse.customers_insert_if_absent(spark, sf001)
    q1 = runs.insert_customers_snapshot(spark, c, f"{scratch}/customers")
    q2 = runs.insert_customers_snapshot(spark, c, f"{scratch}/customers")
    assert spark.read.parquet(q1).count() == spark.read.parquet(q2).count()


def test_schema_findings_merge_writes_and_stats(spark, sf001, scratch):
    from larder.operators.validate import schema_findings
    df = read_table(spark, sf001, "customer_extracts")
    found = schema_findings(df, ["customer_id", "email", "loyalty_tier"], {"age": "int", "email": "bigint"})
    assert {(f["column"], f["severity"]) for f in found} == {("loyalty_tier", "error"), ("email", "warning")}
    outcomes = {r["source"]: (r["records"], r["status"])
                for r in extracts.multi_source_merge(spark, sf001, target=f"{scratch}/merged").collect()}
    merged = spark.read.parquet(f"{scratch}/merged")
    assert merged.count() == outcomes["total"][0]
    assert {r["source"] for r in merged.select("source").distinct().collect()} == {"database", "documents", "api",
                                                                                   "files"}
    runs.write_forecast_summary(spark, sf001, f"{scratch}/forecast")
    assert spark.read.json(f"{scratch}/forecast").count() > 0
    stats = runs.timed_extraction_stats(spark, sf001)
    assert stats["rows"] == read_table(spark, sf001, "site_events").count() and len(stats["columns"]) == 11


def test_failing_source_is_reported_not_raised(spark, sf001, scratch):
    frames = extracts.source_frames(spark, sf001)
    frames["api"] = lambda: read_table(spark, f"{sf001}/missing-folder", "api_responses")
    merged, errors = extracts.merge_sources(spark, frames, dt.datetime(2025, 1, 1), f"{scratch}/merged")
    out = {r["source"]: r["status"] for r in extracts.source_outcomes(spark, merged, errors).collect()}
    assert out["api"] == "error" and out["database"] == "success" and out["total"] == "success"
