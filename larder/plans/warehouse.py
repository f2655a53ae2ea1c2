"""Warehouse jobs: customer dimensions (daily and timestamp versions), facts,
calendar dimensions, snapshot loads and customer segmentation.
"""

from __future__ import annotations

import datetime as dt
import warnings
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text as T
from larder.functions.dates import date_key, month_text, time_key
from larder.operators.dedupe import earliest_per_key, latest_per_key
from larder.operators.warehouse import (asof_lookup, daily_dimension, date_dimension, insert_if_absent, missing_keys,
                                        rfm_scores, surrogate_key, time_dimension, timestamp_dimension, upsert,
                                        version_overlaps)
from larder.plans.inputs import (CUSTOMER_TRACKED, CUSTOMER_VERSION, DEFAULT_AS_OF, LATEST_ORDERS_CTE,
                                 ORDER_VERSION, as_timestamp, latest_orders, latest_products)
from larder.session import work_dir
from larder.sources.published import PublishedTables
from larder.sources.tables import read_table

CUSTOMER_TIE = CUSTOMER_VERSION[1:]
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)
DIM_COLUMNS = ["customer_key", "customer_id", *CUSTOMER_TRACKED, "effective_date", "expiration_date", "is_current"]


def customer_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The daily-versioned customer dimension built from every batch of extracts."""
    return daily_dimension(read_table(spark, base, "customer_extracts"), "customer_id", CUSTOMER_TRACKED,
                           "last_updated", CUSTOMER_TIE)


def scd2_merge_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily-versioned customer dimension with closed ranges ending 9999-12-31."""
    return customer_dimension(spark, base).select(*DIM_COLUMNS)


_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in CUSTOMER_VERSION)
_TRACK = ", ".join(CUSTOMER_TRACKED)
_NORM = ", ".join(f"coalesce({c}, '')" for c in CUSTOMER_TRACKED)
DAILY_ROWS_CTE = f"""daily AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, last_updated::DATE AS d, row_number() OVER (PARTITION BY customer_id, last_updated::DATE
      ORDER BY {_DESC}, age DESC NULLS LAST, gender DESC NULLS LAST, registration_date DESC NULLS LAST) AS _rn
    FROM customer_extracts) WHERE _rn = 1)"""
CUSTOMER_DIMENSION_CTE = f"""{DAILY_ROWS_CTE},
ch AS (SELECT *, lag(row({_NORM})) OVER (PARTITION BY customer_id ORDER BY d) AS prev, row({_NORM}) AS cur FROM daily),
st AS (SELECT * FROM ch WHERE prev IS NULL OR prev IS DISTINCT FROM cur),
dim AS (SELECT md5(customer_id::VARCHAR || '|' || d::VARCHAR) AS customer_key, customer_id, {_TRACK},
          d AS effective_date,
          coalesce((lead(d) OVER (PARTITION BY customer_id ORDER BY d) - INTERVAL 1 DAY)::DATE, DATE '9999-12-31')
            AS expiration_date,
          lead(d) OVER (PARTITION BY customer_id ORDER BY d) IS NULL AS is_current
        FROM st)"""

CUSTOMER_DIMENSION_SQL = f"WITH {CUSTOMER_DIMENSION_CTE}\nSELECT * FROM dim"


def warehouse_scd2_load(spark: SparkSession, base: str) -> DataFrame:
    """Timestamp-versioned customer dimension after every daily batch of extracts."""
    return timestamp_dimension(read_table(spark, base, "customer_extracts"), "customer_id", CUSTOMER_TRACKED,
                               "last_updated", CUSTOMER_TIE).select(
        "customer_id", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current")


_RAW = ", ".join(CUSTOMER_TRACKED)
TIMESTAMP_DIMENSION_SQL = f"""
WITH {DAILY_ROWS_CTE},
ch AS (SELECT *, lag(row({_RAW})) OVER (PARTITION BY customer_id ORDER BY d) AS prev, row({_RAW}) AS cur FROM daily),
st AS (SELECT * FROM ch WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT customer_id, {_TRACK}, last_updated AS valid_from,
       lead(last_updated) OVER (PARTITION BY customer_id ORDER BY d) AS valid_to,
       lead(last_updated) OVER (PARTITION BY customer_id ORDER BY d) IS NULL AS is_current
FROM st
"""


def scd2_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: versions, current versions, overlapping version pairs and a verdict."""
    dim = customer_dimension(spark, base)
    counts = dim.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"),
                                            F.count_if("is_current").alias("current_versions"))
    out = counts.join(version_overlaps(dim, "customer_id"), "customer_id", "left").fillna(0, ["overlaps"])
    return out.select("customer_id", "versions", "current_versions", "overlaps",
                      ((F.col("current_versions") == 1) & (F.col("overlaps") == 0)).alias("ok"))


SCD2_INTEGRITY_SQL = f"""
WITH {CUSTOMER_DIMENSION_CTE},
pairs AS (SELECT a.customer_id, count(*) AS overlaps FROM dim a JOIN dim b ON a.customer_id = b.customer_id
          AND a.effective_date < b.effective_date AND b.effective_date <= a.expiration_date GROUP BY 1),
c AS (SELECT customer_id, count(*) AS versions, count_if(is_current) AS current_versions FROM dim GROUP BY 1)
SELECT c.customer_id, versions, current_versions, coalesce(p.overlaps, 0) AS overlaps,
       current_versions = 1 AND coalesce(p.overlaps, 0) = 0 AS ok
FROM c LEFT JOIN pairs p ON c.customer_id = p.customer_id
"""


def changed_customers(spark: SparkSession, base: str) -> DataFrame:
    """Every version of customers with more than one version, labelled Current or Historical."""
    dim = customer_dimension(spark, base)
    multi = dim.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("customer_id")
    return dim.join(multi, "customer_id", "left_semi").select(
        "customer_id", "city", "email", "effective_date", "expiration_date",
        F.when(F.col("is_current"), "Current").otherwise("Historical").alias("version_type"))


CHANGED_CUSTOMERS_SQL = f"""
WITH {CUSTOMER_DIMENSION_CTE}
SELECT customer_id, city, email, effective_date, expiration_date,
       CASE WHEN is_current THEN 'Current' ELSE 'Historical' END AS version_type
FROM dim WHERE customer_id IN (SELECT customer_id FROM dim GROUP BY 1 HAVING count(*) >= 2)
"""


# --- facts ------------------------------------------------------------------------------

def order_facts(spark: SparkSession, base: str, with_unmatched: bool = False) -> DataFrame:
    """Order lines of known orders with the customer version valid on the order date.

    With ``with_unmatched`` the facts without a valid version are kept too (their
    version columns NULL), for quarantine. The version is looked up once per order.
    """
    o = latest_orders(spark, base).select("order_id", "customer_id", "order_date", "status", "payment_method")
    dim = customer_dimension(spark, base).select("customer_key", "customer_id", "city", "effective_date",
                                                 "expiration_date", "is_current")
    orders = asof_lookup(o, dim, "customer_id", F.to_date(o["order_date"]), "effective_date",
                         "expiration_date", closed_end=True, how="left" if with_unmatched else "inner")
    return read_table(spark, base, "order_lines").join(orders, "order_id")


def fact_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order facts with customer version, product, date and time keys."""
    f = order_facts(spark, base)
    products = latest_products(spark, base).select("product_id", F.lit(True).alias("_known"))
    f = f.join(products, "product_id", "left")
    return f.select(
        "item_id", "order_id", "customer_id", F.col("effective_date").alias("customer_effective_date"),
        "customer_key", "product_id",
        F.when(F.col("_known"), surrogate_key(F.lit("product"), F.col("product_id"))).alias("product_key"),
        date_key("order_date").alias("date_key"), time_key("order_date").alias("time_key"), "quantity",
        "unit_price", (F.col("quantity") * F.col("unit_price")).cast("decimal(22,2)").alias("total_amount"),
        F.lower(T.strip_ws("status")).alias("order_status"), "payment_method")


def fact_orders_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose customer has no version valid on the order date."""
    return order_facts(spark, base, with_unmatched=True).where(F.col("customer_key").isNull()) \
        .select("item_id", "order_id", "customer_id", "order_date")


FACTS_CTE = f"""{LATEST_ORDERS_CTE}, {CUSTOMER_DIMENSION_CTE},
facts AS (SELECT l.*, o.customer_id, o.order_date, o.status, o.payment_method, dim.customer_key, dim.city,
            dim.effective_date, dim.is_current
          FROM order_lines l JOIN latest_orders o ON l.order_id = o.order_id
          JOIN dim ON o.customer_id = dim.customer_id AND o.order_date::DATE BETWEEN dim.effective_date
            AND dim.expiration_date)"""

ORDER_FACTS_SQL = f"""
WITH {FACTS_CTE}
SELECT item_id, order_id, customer_id, effective_date AS customer_effective_date, customer_key, product_id,
       CASE WHEN product_id IN (SELECT product_id FROM products) THEN md5('product|' || product_id::VARCHAR) END
         AS product_key,
       (year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INTEGER AS date_key,
       (hour(order_date) * 100 + minute(order_date))::INTEGER AS time_key, quantity, unit_price,
       (quantity * unit_price)::DECIMAL(22,2) AS total_amount,
       lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS order_status, payment_method
FROM facts
"""


def fact_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Feedback facts with the customer version valid on the feedback date."""
    fb = read_table(spark, base, "feedback")
    dim = customer_dimension(spark, base).select("customer_key", "customer_id", "effective_date", "expiration_date")
    f = asof_lookup(fb, dim, "customer_id", F.to_date(fb["created_at"]), "effective_date", "expiration_date",
                    closed_end=True, how="inner")
    return f.select("feedback_id", "customer_id", F.col("effective_date").alias("customer_effective_date"),
                    "order_id", "rating", F.col("type").alias("category"),
                    F.length("comment").cast("int").alias("comment_length"), date_key("created_at").alias("date_key"),
                    F.lit(None).cast("double").alias("sentiment_score"))


FEEDBACK_FACTS_SQL = f"""
WITH {CUSTOMER_DIMENSION_CTE}
SELECT f.feedback_id, f.customer_id, dim.effective_date AS customer_effective_date, f.order_id, f.rating,
       f.type AS category, length(f.comment)::INTEGER AS comment_length,
       (year(f.created_at) * 10000 + month(f.created_at) * 100 + day(f.created_at))::INTEGER AS date_key,
       NULL::DOUBLE AS sentiment_score
FROM feedback f JOIN dim ON f.customer_id = dim.customer_id
  AND f.created_at::DATE BETWEEN dim.effective_date AND dim.expiration_date
"""


def revenue_by_historical_city(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Orders, revenue and mean order revenue by the city the customer lived in at order time."""
    f = order_facts(spark, base).where(F.year("order_date") == year)
    out = f.groupBy("city").agg(F.count_distinct("order_id").alias("orders"),
                                F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0))
                                .cast("decimal(38,2)").alias("revenue"))
    return out.withColumn("avg_order_revenue", (F.col("revenue") / F.col("orders")).cast("double"))


REVENUE_BY_HISTORICAL_CITY_SQL = f"""
WITH {FACTS_CTE}
SELECT city, count(DISTINCT order_id) AS orders, coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS revenue,
       (coalesce(sum(quantity * unit_price), 0) / count(DISTINCT order_id))::DOUBLE AS avg_order_revenue
FROM facts WHERE year(order_date) = 2024 GROUP BY city
"""


def top_cities(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with most revenue from facts tied to a current customer version."""
    from pyspark.sql import Window
    f = order_facts(spark, base).where(F.col("is_current") & F.col("city").isNotNull())
    per = f.groupBy("city").agg(F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0))
                                .cast("decimal(38,2)").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    top = per.orderBy(F.col("revenue").desc(), F.col("city").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("city").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "city", "revenue", "orders")


TOP_CITIES_SQL = f"""
WITH {FACTS_CTE},
c AS (SELECT city, coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS revenue, count(DISTINCT order_id) AS orders
      FROM facts WHERE is_current AND city IS NOT NULL GROUP BY city)
SELECT (row_number() OVER (ORDER BY revenue DESC, city))::INTEGER AS rank, city, revenue, orders
FROM c ORDER BY revenue DESC, city LIMIT 10
"""


# --- calendar -------------------------------------------------------------------------------

def dim_date(spark: SparkSession, base: str, start: dt.date = dt.date(2020, 1, 1),
             end: dt.date = dt.date(2030, 12, 31)) -> DataFrame:
    """Calendar dimension from ``start`` to ``end``, both inclusive; warns of order days outside it."""
    dim = date_dimension(spark, start, end)
    gaps = missing_keys(dim, "date_key", read_table(spark, base, "shop_orders").select(date_key("order_date").alias("k")), "k")
    if gaps:
        warnings.warn(f"{gaps} order days have no calendar row", stacklevel=2)
    return dim


DATE_DIMENSION_SQL = """
WITH d AS (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS full_date)
SELECT (year(full_date) * 10000 + month(full_date) * 100 + day(full_date))::INTEGER AS date_key, full_date,
       dayofweek(full_date)::INTEGER AS day_of_week, strftime(full_date, '%A') AS day_name,
       day(full_date)::INTEGER AS day_of_month, dayofyear(full_date)::INTEGER AS day_of_year,
       weekofyear(full_date)::INTEGER AS week_of_year, month(full_date)::INTEGER AS month,
       strftime(full_date, '%B') AS month_name, quarter(full_date)::INTEGER AS quarter, year(full_date)::INTEGER AS year,
       dayofweek(full_date) IN (0, 6) AS is_weekend, false AS is_holiday, year(full_date)::INTEGER AS fiscal_year,
       quarter(full_date)::INTEGER AS fiscal_quarter
FROM d
"""


def dim_time(spark: SparkSession, base: str) -> DataFrame:
    """Time-of-day dimension, one row per minute; every order minute is checked to have a row."""
    dim = time_dimension(spark)
    orders = read_table(spark, base, "shop_orders")
    gaps = missing_keys(dim, "time_key", orders.select(time_key("order_date").alias("k")), "k")
    if gaps:
        raise ValueError(f"{gaps} order minutes have no time row")
    return dim


TIME_DIMENSION_SQL = """
SELECT (h * 100 + m)::INTEGER AS time_key, h::INTEGER AS hour, m::INTEGER AS minute,
       CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN h BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END AS time_of_day,
       h BETWEEN 9 AND 18 AS is_business_hours
FROM (SELECT i // 60 AS h, i % 60 AS m FROM range(1440) t(i))
"""


# --- snapshot loads ------------------------------------------------------------------------

def customers_insert_if_absent(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The customer target after inserting customers first seen at or after ``cutoff``."""
    c = read_table(spark, base, "customer_extracts").select("customer_id", *CUSTOMER_TRACKED, "last_updated")
    target = latest_per_key(c.where(F.col("last_updated") < as_timestamp(cutoff)), ["customer_id"], CUSTOMER_VERSION)
    source = earliest_per_key(c.where(F.col("last_updated") >= as_timestamp(cutoff)), ["customer_id"],
                              CUSTOMER_VERSION)
    return insert_if_absent(target, source, ["customer_id"])


_CUST_COLS = f"customer_id, {_TRACK}, last_updated"
_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_VERSION)
CUSTOMERS_AFTER_INSERT_SQL = f"""
WITH t AS (SELECT {_CUST_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_DESC}) AS rn
           FROM customer_extracts WHERE last_updated < TIMESTAMP '{DEFAULT_CUTOFF}') WHERE rn = 1),
s AS (SELECT {_CUST_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_ASC}) AS rn
      FROM customer_extracts WHERE last_updated >= TIMESTAMP '{DEFAULT_CUTOFF}') WHERE rn = 1)
SELECT * FROM t UNION ALL SELECT * FROM s WHERE customer_id NOT IN (SELECT customer_id FROM t)
"""

ORDER_TABLE_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status", "payment_method",
                       "updated_at"]


def orders_upsert(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF, ids_per_part: int = 1_000_000,
                  target: str | None = None) -> DataFrame:
    """The order table after upserting the batch of versions changed after ``cutoff``.

    The table is kept in ranges of order ids below ``target`` (by default a new folder), and only those
    that the batch touches are written anew.
    """
    o = read_table(spark, base, "shop_orders").select("order_id", *ORDER_VERSION)
    part = F.floor(F.col("order_id") / ids_per_part).alias("id_range")
    latest = lambda rows: latest_per_key(rows, ["order_id"], ORDER_VERSION).select(*ORDER_TABLE_COLUMNS, part)
    table = PublishedTables(spark, target or work_dir(spark, "order-table"))
    table.upsert("orders", latest(o.where(F.col("updated_at") <= as_timestamp(cutoff))), ["order_id"], "id_range")
    table.upsert("orders", latest(o.where(F.col("updated_at") > as_timestamp(cutoff))), ["order_id"], "id_range")
    return table.read("orders").select(*ORDER_TABLE_COLUMNS)


ORDERS_AFTER_UPSERT_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT {", ".join(ORDER_TABLE_COLUMNS)} FROM latest_orders
"""


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new snapshot folder under ``root`` (never over the path being read)."""
    path = f"{root.rstrip('/')}/snapshot={time.time_ns():020d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def orders_for_partitioned_load(spark: SparkSession, base: str) -> DataFrame:
    """Latest order versions shaped for the monthly-partitioned fact table."""
    o = latest_orders(spark, base)
    return o.select("order_id", "customer_id", F.to_date("order_date").alias("order_date"),
                    F.col("total_amount").alias("order_amount"), "status", month_text("order_date").alias("order_month"))


def load_partitioned(df: DataFrame, path: str, log_path: str, table: str = "fact_orders",
                     partition: str = "order_month") -> dict:
    """Write ``df`` partitioned by month, replacing only the months it loads, and
    append rows, seconds and rows per second to a load log."""
    from pyspark.sql import Observation
    obs = Observation("load")
    started = time.time()
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
    seconds = time.time() - started
    rows = obs.get.get("rows", 0)
    entry = {"table_name": table, "records_loaded": rows, "load_duration_seconds": seconds,
             "records_per_second": rows / seconds if seconds > 0 else None}
    df.sparkSession.createDataFrame(
        [(table, rows, seconds, entry["records_per_second"])],
        "table_name STRING, records_loaded BIGINT, load_duration_seconds DOUBLE, records_per_second DOUBLE") \
        .withColumn("load_timestamp", F.current_timestamp()).write.mode("append").parquet(log_path)
    return entry


def orders_partitioned_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the latest order versions into a month-partitioned table and read it back."""
    root = work_dir(spark, "orders_partitioned_load")
    df = orders_for_partitioned_load(spark, base)
    load_partitioned(df, f"{root}/fact_orders", f"{root}/load_log")
    back = spark.read.parquet(f"{root}/fact_orders")
    return back.select("order_id", "customer_id", "order_date", "order_amount", "status",
                       F.col("order_month").cast("string"))


PARTITIONED_ORDERS_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT order_id, customer_id, order_date::DATE AS order_date, total_amount AS order_amount, status,
       strftime(order_date, '%Y-%m') AS order_month
FROM latest_orders
"""


# --- segmentation -------------------------------------------------------------------------

def rfm_segments(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores and a segment per customer."""
    return rfm_scores(latest_orders(spark, base), as_of)


RFM_CTE = f"""{LATEST_ORDERS_CTE},
per AS (SELECT customer_id, (DATE '{DEFAULT_AS_OF.date()}' - max(order_date)::DATE)::INTEGER AS recency,
          count(*)::INTEGER AS frequency, coalesce(sum(total_amount), 0)::DECIMAL(38,2) AS monetary
        FROM latest_orders WHERE customer_id IS NOT NULL GROUP BY 1),
e AS (SELECT quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(frequency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS fe,
             quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS me FROM per),
s AS (SELECT per.*, (5 - len(list_filter(re, lambda x: x < recency)))::INTEGER AS r_score,
        (1 + len(list_filter(fe, lambda x: x < frequency)))::INTEGER AS f_score,
        (1 + len(list_filter(me, lambda x: x < monetary::DOUBLE)))::INTEGER AS m_score FROM per, e),
rfm AS (SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score,
          (r_score + f_score + m_score)::INTEGER AS rfm_total,
          CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions' WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
               WHEN r_score + f_score + m_score >= 7 THEN 'Potential' WHEN r_score + f_score + m_score >= 5 THEN 'At Risk'
               ELSE 'Lost' END AS segment FROM s)"""

RFM_SEGMENTS_SQL = f"WITH {RFM_CTE}\nSELECT * FROM rfm"


def segment_revenue(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers and revenue per RFM segment."""
    r = rfm_segments(spark, base, as_of)
    return r.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                    F.sum("monetary").cast("decimal(38,2)").alias("revenue"))


SEGMENT_REVENUE_SQL = f"""
WITH {RFM_CTE}
SELECT segment, count(*) AS customers, sum(monetary)::DECIMAL(38,2) AS revenue FROM rfm GROUP BY segment
"""


FACT_ORDERS_QUARANTINE_SQL = f"""
WITH {LATEST_ORDERS_CTE}, {CUSTOMER_DIMENSION_CTE}
SELECT l.item_id, l.order_id, o.customer_id, o.order_date
FROM order_lines l JOIN latest_orders o ON l.order_id = o.order_id
WHERE NOT EXISTS (SELECT 1 FROM dim WHERE dim.customer_id = o.customer_id
                  AND o.order_date::DATE BETWEEN dim.effective_date AND dim.expiration_date)
"""


def fact_feedback_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Feedback whose customer has no version valid on the feedback date."""
    fb = read_table(spark, base, "feedback")
    dim = customer_dimension(spark, base).select("customer_key", "customer_id", "effective_date", "expiration_date")
    f = asof_lookup(fb, dim, "customer_id", F.to_date(fb["created_at"]), "effective_date", "expiration_date",
                    closed_end=True, how="left")
    return f.where(F.col("customer_key").isNull()).select("feedback_id", "customer_id", "created_at")
