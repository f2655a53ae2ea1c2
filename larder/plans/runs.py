"""Scheduled runs that write: each function performs one job's writes into a
target folder and returns what a run log would record (counts, seconds).

The read-only job functions in the other ``plans`` modules give the results;
these runs add staging, snapshots, exports and their read-back checks.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.dedupe import latest_per_key
from larder.operators.stats import StepLog, column_null_stats
from larder.operators.warehouse import apply_daily_batch, apply_timestamp_batch, upsert
from larder.plans import extracts, reports
from larder.plans.cleaning import clean_customer_table
from larder.plans.inputs import CUSTOMER_TRACKED, CUSTOMER_VERSION, DEFAULT_AS_OF
from larder.plans.warehouse import DIM_COLUMNS, write_snapshot
from larder.sources.sinks import read_csv, reconcile, write_csv, write_json_lines
from larder.sources.tables import read_table


def _latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest snapshot folder under ``root`` (names sort by time)."""
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root) \
            .select(F.regexp_extract("path", r"(.*/snapshot=[^/]+)/", 1).alias("s")).distinct()
    except AnalysisException:
        return None
    row = listing.where("s != ''").agg(F.max("s").alias("s")).first()
    return row["s"] if row and row["s"] else None


def clean_customers_run(spark: SparkSession, base: str, out: str) -> list[dict]:
    """Write the cleaned customer table; return rows in, out and removed per step."""
    log = StepLog()
    clean_customer_table(read_table(spark, base, "customer_extracts"), log).write.mode("overwrite").parquet(out)
    return log.report()


def export_crawled_users(spark: SparkSession, base: str, path: str, overwrite: bool = False) -> dict:
    """Write the crawled user records as JSON lines (kept when the target exists,
    unless ``overwrite``) and check the written output against the record count."""
    users = extracts.api_user_extract(spark, base)
    expected = users.count()
    write_json_lines(users, path, overwrite)
    return reconcile(spark, path, "json", expected_rows=expected if overwrite else None)


def export_merged_users(spark: SparkSession, base: str, path: str) -> dict:
    """Write the merged users and check: non-empty, expected count, unique email."""
    users = extracts.user_source_merge(spark, base)
    expected = users.count()
    users.write.mode("overwrite").parquet(path)
    return reconcile(spark, path, "parquet", expected, ["email"], ["email", "full_name", "source"])


def export_orders_csv(spark: SparkSession, base: str, path: str) -> dict:
    """Export order versions to CSV and compare the read-back count with the source."""
    orders = read_table(spark, base, "shop_orders")
    write_csv(orders, path)
    back = read_csv(spark, path, orders.schema).count()
    expected = orders.count()
    if back != expected:
        raise ValueError(f"{back} rows read back, {expected} written")
    return {"rows": back, "source_rows": expected}


def write_daily_extract(spark: SparkSession, base: str, root: str,
                        run_date: dt.date = reports.DEFAULT_RUN_DATE) -> dict:
    """Write the run day's orders to ``root/extract/run_date=<d>`` and the summary as JSON."""
    from larder.plans.inputs import latest_orders
    day = latest_orders(spark, base, whole_rows=True).where(F.to_date("order_date") == F.lit(run_date))
    day.write.mode("overwrite").parquet(f"{root}/extract/run_date={run_date.isoformat()}")
    summary = reports.daily_extract_summary(spark, base, run_date)
    summary.coalesce(1).write.mode("overwrite").json(f"{root}/summary/run_date={run_date.isoformat()}")
    return {"orders": day.count(), "categories": summary.count()}


def upsert_daily_analytics(spark: SparkSession, base: str, table_root: str) -> str:
    """Upsert the daily business figures into the analytics table by day; writes a
    new snapshot and returns its path."""
    rows = reports.daily_business_analytics(spark, base)
    current = _latest_snapshot(spark, table_root)
    merged = upsert(spark.read.parquet(current), rows, ["order_day"]) if current else rows
    return write_snapshot(merged, table_root)


def write_forecast_summary(spark: SparkSession, base: str, path: str) -> None:
    """Write the per-city forecast summary as JSON."""
    extracts.forecast_summary(spark, base).write.mode("overwrite").json(path)


def timed_extraction_stats(spark: SparkSession, base: str, table: str = "site_events") -> dict:
    """Column statistics of an extracted batch with rows per second of the pass."""
    started = time.time()
    stats = column_null_stats(read_table(spark, base, table)).collect()
    seconds = time.time() - started
    rows = stats[0]["rows"] if stats else 0
    return {"rows": rows, "seconds": seconds, "rows_per_second": rows / seconds if seconds else None,
            "columns": [r.asDict() for r in stats]}


def load_customer_dimension(spark: SparkSession, base: str, root: str, days: list[dt.date] | None = None,
                            kind: str = "timestamp") -> list[dict]:
    """Apply daily batches of customer extracts to the customer dimension.

    Per batch: the staging table is truncated and reloaded with the day's latest
    row per customer; the batch is merged (``kind`` ``timestamp`` or ``daily``);
    a new dimension snapshot is written; inserted, updated and unchanged keys,
    rows and seconds are logged. Rerunning a batch changes nothing.
    """
    extracts_df = read_table(spark, base, "customer_extracts")
    if days is None:
        days = [r[0] for r in extracts_df.select(F.to_date("last_updated").alias("d")).distinct()
                .orderBy("d").collect()]
    log = []
    for d in days:
        started = time.time()
        staging = latest_per_key(extracts_df.where(F.to_date("last_updated") == F.lit(d)), ["customer_id"],
                                 CUSTOMER_VERSION).select("customer_id", *CUSTOMER_TRACKED, "last_updated")
        staging.write.mode("overwrite").parquet(f"{root}/staging")
        staged = spark.read.parquet(f"{root}/staging")
        current = _latest_snapshot(spark, f"{root}/dimension")
        if kind == "timestamp":
            cols = ["customer_id", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current"]
            empty = spark.createDataFrame([], "customer_id BIGINT, " + ", ".join(f"{c} STRING" for c in
                                                                                  CUSTOMER_TRACKED)
                                          + ", valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN")
            dim = spark.read.parquet(current).select(*cols) if current else empty
            new_dim, stats = apply_timestamp_batch(dim, staged, "customer_id", CUSTOMER_TRACKED, "last_updated")
        else:
            empty = spark.createDataFrame([], "customer_key STRING, customer_id BIGINT, " + ", ".join(
                f"{c} STRING" for c in CUSTOMER_TRACKED) + ", effective_date DATE, expiration_date DATE, "
                "is_current BOOLEAN")
            dim = spark.read.parquet(current).select(*DIM_COLUMNS) if current else empty
            new_dim, stats = apply_daily_batch(dim, staged, d, "customer_id", CUSTOMER_TRACKED)
        path = write_snapshot(new_dim, f"{root}/dimension")
        counts = {r["action"]: r["keys"] for r in stats.collect()}
        log.append({"batch": d.isoformat(), "snapshot": path, "rows": spark.read.parquet(path).count(),
                    "seconds": time.time() - started, **counts})
    return log


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write a job's result as Parquet and return the rows written (read back)."""
    df.write.mode(mode).parquet(path)
    return spark_rows(df.sparkSession, path)


def spark_rows(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet table, read back."""
    return spark.read.parquet(path).count()


def monthly_orders_run(spark: SparkSession, base: str, root: str) -> dict:
    """Write the order-line detail table and the monthly report."""
    from larder.plans import transforms
    return {"details": write_table(transforms.order_line_detail_table(spark, base), f"{root}/details"),
            "monthly": write_table(transforms.monthly_orders(spark, base), f"{root}/monthly")}


def clean_orders_run(spark: SparkSession, base: str, out: str) -> list[dict]:
    """Write the cleaned order table; the step report shows rows removed as negative and as orphans."""
    from larder.plans.cleaning import clean_order_table
    log = StepLog()
    clean_order_table(read_table(spark, base, "shop_orders"), read_table(spark, base, "customer_extracts"),
                      log).write.mode("overwrite").parquet(out)
    return log.report()


def clean_products_run(spark: SparkSession, base: str, out: str) -> list[dict]:
    """Write the cleaned product table; return rows in, out and removed per step."""
    from larder.plans.cleaning import clean_product_table
    log = StepLog()
    clean_product_table(read_table(spark, base, "products"), log).write.mode("overwrite").parquet(out)
    return log.report()


def clean_sales_run(spark: SparkSession, base: str, root: str) -> dict:
    """Write the cleaned sales table, its validation report and its quality score."""
    from larder.plans.cleaning import clean_sales_table, sales_quality_score, sales_validation_report
    log = StepLog()
    clean_sales_table(read_table(spark, base, "landing_lines"), log).write.mode("overwrite").parquet(f"{root}/sales")
    cleaned = spark.read.parquet(f"{root}/sales")
    sales_validation_report(cleaned).write.mode("overwrite").parquet(f"{root}/validation")
    score = sales_quality_score(cleaned).first().asDict()
    return {"steps": log.report(), "score": score}


def facts_run(spark: SparkSession, base: str, root: str) -> dict:
    """Write order and feedback facts, with facts lacking a valid customer version quarantined."""
    from larder.plans import warehouse
    return {"fact_orders": write_table(warehouse.fact_orders(spark, base), f"{root}/fact_orders"),
            "fact_orders_quarantine": write_table(warehouse.fact_orders_quarantine(spark, base),
                                                  f"{root}/quarantine/fact_orders"),
            "fact_feedback": write_table(warehouse.fact_feedback(spark, base), f"{root}/fact_feedback"),
            "fact_feedback_quarantine": write_table(warehouse.fact_feedback_quarantine(spark, base),
                                                    f"{root}/quarantine/fact_feedback")}


def upsert_orders_snapshot(spark: SparkSession, batch: DataFrame, root: str, keys=("order_id",)) -> str:
    """Upsert a batch into the newest snapshot of an order table; writes a new snapshot."""
    current = _latest_snapshot(spark, root)
    merged = upsert(spark.read.parquet(current), batch, list(keys)) if current else batch
    return write_snapshot(merged, root)


def insert_customers_snapshot(spark: SparkSession, source: DataFrame, root: str, keys=("customer_id",)) -> str:
    """Insert customers not yet in the newest snapshot; writes a new snapshot."""
    from larder.operators.warehouse import insert_if_absent
    current = _latest_snapshot(spark, root)
    merged = insert_if_absent(spark.read.parquet(current), source, list(keys)) if current else source
    return write_snapshot(merged, root)


def append_raw_staging(spark: SparkSession, base: str, path: str, extracted_at: dt.datetime = DEFAULT_AS_OF) -> int:
    """Append this extraction's rows to the raw staging table."""
    extracts.raw_staging_land(spark, base, extracted_at).write.mode("append").parquet(path)
    return spark_rows(spark, path)
