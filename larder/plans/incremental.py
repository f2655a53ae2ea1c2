"""Incremental and streaming jobs: high-water-mark extraction of orders and
payments, deduplicating event ingestion and a current-state order table.

Each job runs in a fresh folder under the session's checkpoint root, performs
its runs, and returns what a downstream reader sees: the written batches or
the final state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import ntz_literal
from larder.plans.inputs import LATEST_ORDERS_CTE, ORDER_VERSION
from larder.session import work_dir
from larder.sources.documents import normalize_payment_docs, unreadable_docs
from larder.sources.tables import read_table, table_path
from larder.streaming.incremental import run_increments
from larder.streaming.lookback import report_late, run_with_lookback
from larder.streaming.streams import (file_stream, ingest_unique_events, maintain_latest_state, read_sink,
                                      read_state)

# Run cutoffs of the scheduled extractions, quarterly through the activity year.
# One more run then takes everything left, up to the greatest time in the source.
DEFAULT_CUTOFFS = [dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1), dt.datetime(2024, 10, 1),
                   dt.datetime(2025, 1, 1)]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status", "payment_method",
                 "shipping_address", "delivery_date", "created_at", "updated_at"]


def to_the_end(rows: DataFrame, ts: str, cutoffs: list[dt.datetime]) -> list[dt.datetime]:
    """The cutoffs, and the greatest time of the rows where that is later."""
    last = rows.agg(F.max(ts)).first()[0]
    return [*cutoffs, last] if last is not None and last > cutoffs[-1] else cutoffs


def orders_watermark_extract(spark: SparkSession, base: str, cutoffs: list[dt.datetime] | None = None) -> DataFrame:
    """Changed order rows extracted run after run by a stored mark on updated_at."""
    root = work_dir(spark, "orders_watermark")
    cutoffs = cutoffs or to_the_end(read_table(spark, base, "shop_orders"), "updated_at", DEFAULT_CUTOFFS)
    run_increments(spark, lambda: read_table(spark, base, "shop_orders"), "updated_at", "shop_orders", root, cutoffs)
    back = spark.read.parquet(f"{root}/extract")
    return back.select(F.col("batch_no").cast("int"), *ORDER_COLUMNS)


def _batch_case(col: str, cutoffs) -> str:
    parts = " ".join(f"WHEN {col} <= TIMESTAMP '{c}' THEN {k}" for k, c in enumerate(cutoffs, start=1))
    return f"CASE {parts} WHEN {col} IS NOT NULL THEN {len(cutoffs) + 1} END"


ORDERS_BY_BATCH_SQL = f"""
SELECT * FROM (SELECT ({_batch_case("updated_at", DEFAULT_CUTOFFS)})::INTEGER AS batch_no, {", ".join(ORDER_COLUMNS)}
               FROM shop_orders) WHERE batch_no IS NOT NULL
"""


def payments_watermark_extract(spark: SparkSession, base: str, cutoffs: list[dt.datetime] | None = None) -> DataFrame:
    """Exported payment documents extracted by export time, normalised, unreadable ones quarantined."""
    root = work_dir(spark, "payments_watermark")
    cutoffs = cutoffs or to_the_end(read_table(spark, base, "payment_docs"), "exported_at", DEFAULT_CUTOFFS)
    run_increments(spark, lambda: read_table(spark, base, "payment_docs"), "exported_at", "payment_docs", root,
                   cutoffs, transform=normalize_payment_docs, rejects=unreadable_docs)
    back = spark.read.parquet(f"{root}/extract")
    return back.select(F.col("batch_no").cast("int"), "oid", "order_id", "amount", "currency", "payment_date",
                       "status", "method", "card_token", "created_at", "updated_at", "exported_at")


def _payments_sql() -> str:
    from larder.plans.extracts import PAYMENT_DOCS_CTE
    return f"""
WITH {PAYMENT_DOCS_CTE}
SELECT * FROM (SELECT ({_batch_case("exported_at", DEFAULT_CUTOFFS)})::INTEGER AS batch_no, oid, order_id, amount,
  currency, payment_date, status, method, card_token, created_at, updated_at, exported_at FROM norm)
WHERE batch_no IS NOT NULL
"""


PAYMENTS_BY_BATCH_SQL = _payments_sql()

EVENT_STREAM_COLUMNS = ["event_id", "user_id", "event_type", "event_timestamp", "page", "session_id", "product_id",
                        "created_at"]


def table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The files of a table as a stream, whether it is a single file or a folder of them.

    A stream's path is a folder or a pattern; this pattern matches just the table.
    """
    path = table_path(base, name)
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema)


def events_incremental_stream(spark: SparkSession, base: str) -> DataFrame:
    """Site events ingested as a stream with redelivered events dropped; returns the sink's content."""
    root = work_dir(spark, "events_stream")
    events = table_stream(spark, base, "site_events")
    q = ingest_unique_events(events, "event_id", f"{root}/events", f"{root}/checkpoint")
    q.awaitTermination()
    return read_sink(spark, f"{root}/events").select(*EVENT_STREAM_COLUMNS)


UNIQUE_EVENTS_SQL = f"""
SELECT {", ".join(EVENT_STREAM_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn
  FROM site_events) WHERE rn = 1
"""

ORDER_STATE_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status", "payment_method",
                       "updated_at"]


def order_status_stream(spark: SparkSession, base: str) -> DataFrame:
    """The current-state order table kept up to date from a stream of order change rows."""
    root = work_dir(spark, "order_state")
    changes = table_stream(spark, base, "shop_orders")
    q = maintain_latest_state(changes, ["order_id"], ORDER_VERSION, f"{root}/state", f"{root}/checkpoint")
    q.awaitTermination()
    return read_state(spark, f"{root}/state", ["order_id"], ORDER_VERSION).select(*ORDER_STATE_COLUMNS)


ORDER_STATE_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT {", ".join(ORDER_STATE_COLUMNS)} FROM latest_orders
"""


EVENT_FIELDS = ["event_id", "user_id", "event_type", "event_timestamp", "created_at"]


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Midnights of the first days of months later than ``first``, through the first one later than ``last``."""
    starts, year, month = [], first.year, first.month
    while not starts or starts[-1] <= last:
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)
        starts.append(dt.datetime(year, month, 1))
    return starts


def events_with_lookback(spark: SparkSession, base: str, lookback: dt.timedelta = dt.timedelta(days=7), cutoffs: list[dt.datetime] | None = None,
                         target: str | None = None) -> DataFrame:
    """Site events extracted by event time, month after month; late arrivals are still taken, each event once.

    Run k sees the events that arrived by its cutoff. Batches, marks and the events that came too late for
    every run are kept in ``target``, where a repeated call takes up the work.
    """
    root = target or work_dir(spark, "events_lookback")
    events = read_table(spark, base, "site_events").select(*EVENT_FIELDS)
    first, last = events.agg(F.min("created_at"), F.max("created_at")).first()
    if first is None:
        return events.select(F.lit(0).alias("batch_no"), *EVENT_FIELDS)
    cutoffs = cutoffs or month_starts(first, last)
    arrived = lambda run: events.where(F.col("created_at") <= ntz_literal(cutoffs[run - 1]))
    taken = run_with_lookback(spark, arrived, range(1, len(cutoffs) + 1), "event_id", "event_timestamp", root, lookback)
    report_late(events, taken, "event_id", work_dir(spark, "late_events"))
    return taken.select("batch_no", *EVENT_FIELDS)
