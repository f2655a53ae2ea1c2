"""Report jobs: order statistics, run logs, top-k lists and daily business KPIs.

Grouped figures are hash aggregates with map-side combining, so a hot key (the
wholesale customer, the busiest account) is pre-aggregated before the shuffle.
Top-k lists use ``orderBy().limit()`` (a per-partition top-k, never a full sort).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import text as T
from larder.functions.dates import micros_between, month_text
from larder.operators.dedupe import latest_per_key
from larder.operators.ordered import global_row_number
from larder.operators.quantiles import exact_upper_median
from larder.plans.inputs import (CURRENT_CUSTOMERS_CTE, DEFAULT_AS_OF, LATEST_ORDERS_CTE, LATEST_PRODUCTS_CTE,
                                 as_timestamp, current_customers, latest_orders, latest_products)
from larder.plans.transforms import ORDER_STATUSES
from larder.sources.tables import read_table

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
DEFAULT_RUN_DATE = dt.date(2024, 6, 15)


def _ts(v: dt.datetime) -> str:
    return f"TIMESTAMP '{v}'"


# --- order amount statistics --------------------------------------------------------

def amount_statistics(values: DataFrame, column: str = "total_amount") -> DataFrame:
    """count, sum, mean, min, max, range, upper median and population std of a money column.

    The upper median comes from distributed ranks (``exact_upper_median``), so
    no task holds every distinct amount.
    """
    x = F.col(column)
    one = values.agg(
        F.count(x).alias("n"), F.coalesce(F.sum(x), F.lit(0)).cast("decimal(38,2)").alias("total"),
        F.avg(x).cast("double").alias("mean"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
        F.stddev_pop(x.cast("double")).alias("std_pop"))
    med = exact_upper_median(values, column)
    return one.crossJoin(F.broadcast(med)).select(
        "n", "total", "mean", "min_value", "max_value",
        (F.col("max_value") - F.col("min_value")).cast("decimal(11,2)").alias("value_range"),
        F.col("median_upper").cast("decimal(10,2)").alias("median_upper"), "std_pop")


def summary_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of the amounts of the latest order versions."""
    return amount_statistics(latest_orders(spark, base).select("total_amount"))


ORDER_AMOUNT_STATISTICS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
v AS (SELECT total_amount AS x FROM latest_orders WHERE total_amount IS NOT NULL),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n FROM v)
SELECT (SELECT count(*) FROM v) AS n, coalesce((SELECT sum(x) FROM v), 0)::DECIMAL(38,2) AS total,
       (SELECT avg(x::DOUBLE) FROM v) AS mean, (SELECT min(x) FROM v) AS min_value, (SELECT max(x) FROM v) AS max_value,
       (SELECT (max(x) - min(x))::DECIMAL(11,2) FROM v) AS value_range,
       (SELECT x FROM r WHERE rn = n // 2 + 1) AS median_upper,
       (SELECT stddev_pop(x::DOUBLE) FROM v) AS std_pop
"""


# --- run log ---------------------------------------------------------------------------

def load_throughput(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    hours: int = 24) -> DataFrame:
    """Loads per target table in the last ``hours`` before ``as_of`` with mean, max and min rows per second."""
    log = read_table(spark, base, "run_log").dropDuplicates()
    loads = log.where(F.col("table_name").isNotNull() & (F.col("status") == "success")
                      & (F.col("duration_seconds") > 0) & F.col("records_processed").isNotNull()
                      & (F.col("started_at") > as_timestamp(as_of - dt.timedelta(hours=hours)))
                      & (F.col("started_at") <= as_timestamp(as_of)))
    rate = F.col("records_processed") / F.col("duration_seconds")
    return loads.groupBy("table_name").agg(F.count(F.lit(1)).alias("load_count"), F.avg(rate).alias("avg_rate"),
                                           F.max(rate).alias("max_rate"), F.min(rate).alias("min_rate"))


LOAD_THROUGHPUT_SQL = f"""
SELECT table_name, count(*) AS load_count, avg(records_processed / duration_seconds) AS avg_rate,
       max(records_processed / duration_seconds) AS max_rate, min(records_processed / duration_seconds) AS min_rate
FROM (SELECT DISTINCT * FROM run_log)
WHERE table_name IS NOT NULL AND status = 'success' AND duration_seconds > 0 AND records_processed IS NOT NULL
  AND started_at > {_ts(DEFAULT_AS_OF - dt.timedelta(hours=24))} AND started_at <= {_ts(DEFAULT_AS_OF)}
GROUP BY table_name
"""


def run_log_summary(spark: SparkSession, base: str) -> DataFrame:
    """Runs, successes, failures, mean duration and records per job, task and day."""
    runs = read_table(spark, base, "run_log").dropDuplicates(["run_id"])
    return runs.groupBy("dag_id", "task_id", F.to_date("execution_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"), F.avg("duration_seconds").alias("avg_duration"),
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("bigint").alias("records"))


RUN_LOG_SUMMARY_SQL = """
SELECT dag_id, task_id, execution_date::DATE AS run_date, count(*) AS runs, count_if(status = 'success') AS successes,
       count_if(status = 'failed') AS failures, avg(duration_seconds) AS avg_duration,
       coalesce(sum(records_processed), 0)::BIGINT AS records
FROM (SELECT DISTINCT * FROM run_log) GROUP BY ALL
"""


# --- customers ---------------------------------------------------------------------------

def top_email_domains(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` email domains with the most customers."""
    cur = current_customers(spark, base)
    counts = (cur.select(T.email_domain("email").alias("domain")).where(F.col("domain").isNotNull())
              .groupBy("domain").agg(F.count(F.lit(1)).alias("customers")))
    top = counts.orderBy(F.col("customers").desc(), F.col("domain").asc()).limit(k)
    w = Window.orderBy(F.col("customers").desc(), F.col("domain").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "domain", "customers")


TOP_EMAIL_DOMAINS_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
e AS (SELECT lower({_TRIM.format("email")}) AS e FROM current_customers),
d AS (SELECT nullif(regexp_extract(e, '@([^@]*)$', 1), '') AS domain FROM e WHERE contains(e, '@')),
c AS (SELECT domain, count(*) AS customers FROM d WHERE domain IS NOT NULL GROUP BY domain)
SELECT (row_number() OVER (ORDER BY customers DESC, domain))::INTEGER AS rank, domain, customers
FROM c ORDER BY customers DESC, domain LIMIT 5
"""


def orders_per_user(spark: SparkSession, base: str, min_orders: int = 0) -> DataFrame:
    """Orders, money spent and last order per customer, customers without orders included."""
    customers = read_table(spark, base, "customer_extracts").select("customer_id").distinct()
    orders = latest_orders(spark, base)
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"),
                                            F.sum("total_amount").alias("spent"),
                                            F.max("order_date").alias("last_order"))
    out = customers.join(per, "customer_id", "left").select(
        "customer_id", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("spent", F.lit(0)).cast("decimal(38,2)").alias("total_spent"), "last_order")
    return out.where(F.col("order_count") >= min_orders)


ORDERS_PER_USER_SQL = f"""
WITH {LATEST_ORDERS_CTE},
c AS (SELECT DISTINCT customer_id FROM customer_extracts),
p AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS s, max(order_date) AS last_order
      FROM latest_orders GROUP BY customer_id)
SELECT c.customer_id, coalesce(p.n, 0)::BIGINT AS order_count, coalesce(p.s, 0)::DECIMAL(38,2) AS total_spent,
       p.last_order
FROM c LEFT JOIN p ON c.customer_id = p.customer_id
"""


# --- events ----------------------------------------------------------------------------

def filtered_row_count(spark: SparkSession, base: str, predicate: str = "event_type = 'purchase'") -> DataFrame:
    """Number of site events matching a SQL predicate (NULL counts as false)."""
    ev = read_table(spark, base, "site_events")
    return ev.where(predicate).agg(F.count("*").alias("row_count"))


FILTERED_ROW_COUNT_SQL = "SELECT count_if(coalesce(event_type = 'purchase', false)) AS row_count FROM site_events"


def event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per event type as written, most frequent first."""
    ev = read_table(spark, base, "site_events")
    return (ev.where(F.col("event_type").isNotNull()).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.col("events").desc(), F.col("event_type").asc()))


EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS events FROM site_events WHERE event_type IS NOT NULL
GROUP BY event_type ORDER BY events DESC, event_type
"""


def unique_events(spark: SparkSession, base: str) -> DataFrame:
    """Site events with redelivered copies removed (rows sharing an event_id are identical)."""
    return read_table(spark, base, "site_events").dropDuplicates(["event_id"])


def event_daily_aggregate(spark: SparkSession, base: str, start: dt.date | None = None,
                          end: dt.date | None = None) -> DataFrame:
    """Events, viewing time and distinct users per day and event type in a date range."""
    ev = read_table(spark, base, "site_events")
    if start is not None:
        ev = ev.where(F.col("event_date") >= F.lit(start.isoformat()))
    if end is not None:
        ev = ev.where(F.col("event_date") <= F.lit(end.isoformat()))
    return ev.dropDuplicates(["event_id"]).groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("view_duration_seconds"), F.lit(0)).cast("bigint").alias("total_duration"),
        F.count_distinct("user_id").alias("users"))


EVENT_DAILY_AGGREGATE_SQL = """
SELECT event_date, event_type, count(*) AS events, coalesce(sum(view_duration_seconds), 0)::BIGINT AS total_duration,
       count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM site_events) GROUP BY event_date, event_type
"""


def traffic_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Daily page views, unique visitors, buyers and conversion.

    Two grouped passes: per (day, user) first, then per day, so distinct counts
    need no expansion and a hot account is combined map-side.
    """
    ev = unique_events(spark, base)
    t = F.lower(T.strip_ws("event_type"))
    per_user = ev.groupBy(F.to_date("event_timestamp").alias("day"), "user_id").agg(
        F.count_if(t.isin("page_view", "product_view")).alias("pv"),
        F.max((t == "purchase").cast("int")).alias("bought"))
    per_day = per_user.groupBy("day").agg(
        F.coalesce(F.sum("pv"), F.lit(0)).cast("bigint").alias("page_views"),
        F.count("user_id").alias("visitors"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("bought") == 1)).alias("buyers"))
    return per_day.withColumn("conversion", F.when(F.col("visitors") > 0, F.col("buyers") / F.col("visitors"))
                              .otherwise(F.lit(0.0)))


TRAFFIC_KPIS_SQL = f"""
WITH e AS (SELECT event_timestamp::DATE AS day, user_id, lower({_TRIM.format("event_type")}) AS t
           FROM (SELECT DISTINCT * FROM site_events)),
d AS (SELECT day, count_if(t IN ('page_view', 'product_view')) AS page_views, count(DISTINCT user_id) AS visitors,
        count(DISTINCT CASE WHEN t = 'purchase' THEN user_id END) AS buyers FROM e GROUP BY day)
SELECT day, page_views, visitors, buyers, CASE WHEN visitors > 0 THEN buyers / visitors ELSE 0.0 END AS conversion
FROM d
"""


def approx_daily_unique_visitors(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Exact events and approximate distinct visitors per day and event type.

    A HyperLogLog sketch (DataSketches, 2^lg_k buckets, about 0.8% standard
    error at the default) per group: exact for small groups, bounded memory for
    large ones, and mergeable, so each group's sketch is combined map-side.
    """
    ev = read_table(spark, base, "site_events")
    return ev.groupBy(F.to_date("event_timestamp").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_visitors"))


# --- orders ------------------------------------------------------------------------------

def latest_orders_top(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, n: int = 100,
                      days: int = 30) -> DataFrame:
    """The newest ``n`` orders of the last ``days`` days before ``as_of``, ranked."""
    o = latest_orders(spark, base)
    o = o.where((F.col("order_date") > as_timestamp(as_of - dt.timedelta(days=days)))
                & (F.col("order_date") <= as_timestamp(as_of)))
    top = o.orderBy(F.col("order_date").desc(), F.col("order_id").desc()).limit(n)
    w = Window.orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "order_id", "customer_id", "order_date",
                      "total_amount", "status")


LATEST_ORDERS_TOP_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT (row_number() OVER (ORDER BY order_date DESC, order_id DESC))::INTEGER AS rank, order_id, customer_id,
       order_date, total_amount, status
FROM latest_orders
WHERE order_date > {_ts(DEFAULT_AS_OF - dt.timedelta(days=30))} AND order_date <= {_ts(DEFAULT_AS_OF)}
ORDER BY order_date DESC, order_id DESC LIMIT 100
"""


def trailing_kpis(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Revenue and mean rating per day over the ``days`` days up to ``as_of``, with the window total."""
    end = as_of.date()
    start = end - dt.timedelta(days=days - 1)
    cal = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    o = latest_orders(spark, base).where(F.col("order_date") <= as_timestamp(as_of))
    rev = (o.where(F.to_date("order_date").between(F.lit(start), F.lit(end)))
           .groupBy(F.to_date("order_date").alias("day")).agg(F.sum("total_amount").alias("revenue")))
    fb = read_table(spark, base, "feedback").where(F.col("created_at") <= as_timestamp(as_of))
    rating = (fb.where(F.to_date("created_at").between(F.lit(start), F.lit(end)))
              .groupBy(F.to_date("created_at").alias("day")).agg(F.avg("rating").alias("avg_rating")))
    out = cal.join(rev, "day", "left").join(rating, "day", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)"))
    total = out.agg(F.sum("revenue").cast("decimal(38,2)").alias("window_revenue"))
    return out.crossJoin(F.broadcast(total)).select("day", "revenue", "avg_rating", "window_revenue")


TRAILING_KPIS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
cal AS (SELECT (DATE '{DEFAULT_AS_OF.date()}' - INTERVAL (29 - i) DAY)::DATE AS day FROM range(30) t(i)),
r AS (SELECT order_date::DATE AS day, sum(total_amount) AS revenue FROM latest_orders
      WHERE order_date <= {_ts(DEFAULT_AS_OF)} GROUP BY 1),
f AS (SELECT created_at::DATE AS day, avg(rating) AS avg_rating FROM feedback
      WHERE created_at <= {_ts(DEFAULT_AS_OF)} GROUP BY 1),
o AS (SELECT cal.day, coalesce(r.revenue, 0)::DECIMAL(38,2) AS revenue, f.avg_rating
      FROM cal LEFT JOIN r ON cal.day = r.day LEFT JOIN f ON cal.day = f.day)
SELECT day, revenue, avg_rating, (SELECT sum(revenue) FROM o)::DECIMAL(38,2) AS window_revenue FROM o
"""


def delivery_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Daily deliveries, delivered share and mean delivery minutes from the courier log."""
    d = read_table(spark, base, "deliveries")
    ok_time = (F.col("status") == "delivered") & F.col("delivery_time").isNotNull() \
        & (F.col("delivery_time") >= F.col("pickup_time"))
    minutes = micros_between("pickup_time", "delivery_time") / 60_000_000.0
    out = d.groupBy(F.to_date("pickup_time").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("status") == "delivered").alias("delivered"),
        F.avg(F.when(ok_time, minutes)).alias("avg_minutes"))
    return out.select("day", "deliveries", "delivered", (F.col("delivered") / F.col("deliveries")).alias("success_rate"),
                      "avg_minutes")


DELIVERY_KPIS_SQL = """
SELECT pickup_time::DATE AS day, count(*) AS deliveries, count_if(status = 'delivered') AS delivered,
       count_if(status = 'delivered') / count(*) AS success_rate,
       avg(CASE WHEN status = 'delivered' AND delivery_time IS NOT NULL AND delivery_time >= pickup_time
                THEN epoch_us(delivery_time - pickup_time) / 60000000.0 END) AS avg_minutes
FROM deliveries GROUP BY 1
"""


def product_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog product: units sold, revenue, sales rank and a low-stock flag.

    The sales rank is a distributed global row number, not an unpartitioned window.
    """
    p = latest_products(spark, base).select("product_id", "category", "stock")
    lines = read_table(spark, base, "order_lines")
    per = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(),
                     F.col("quantity") * F.col("unit_price"))).alias("revenue"))
    out = p.join(per, "product_id", "left").select(
        "product_id", "category", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"), "stock")
    ranked = global_row_number(out, ["revenue", "product_id"], "sales_rank", descending_first=True)
    return ranked.select("product_id", "category", "units", "revenue", "sales_rank", "stock",
                         F.coalesce(F.col("stock") < 10, F.lit(False)).alias("low_stock"))


PRODUCT_KPIS_SQL = f"""
WITH {LATEST_PRODUCTS_CTE},
per AS (SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price) AS revenue FROM order_lines GROUP BY 1),
o AS (SELECT p.product_id, p.category, coalesce(per.units, 0)::BIGINT AS units,
        coalesce(per.revenue, 0)::DECIMAL(38,2) AS revenue, p.stock
      FROM latest_products p LEFT JOIN per ON p.product_id = per.product_id)
SELECT product_id, category, units, revenue,
       (row_number() OVER (ORDER BY revenue DESC, product_id))::INTEGER AS sales_rank, stock,
       coalesce(stock < 10, false) AS low_stock
FROM o
"""


def customer_kpis(spark: SparkSession, base: str) -> DataFrame:
    """New against returning customers per month, with their orders and revenue."""
    o = latest_orders(spark, base).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "total_amount", month_text("order_date").alias("order_month"))
    first = o.groupBy("customer_id").agg(F.min("order_month").alias("first_month"))
    t = o.join(first, "customer_id").withColumn(
        "customer_type", F.when(F.col("order_month") == F.col("first_month"), "new").otherwise("returning"))
    return t.groupBy("order_month", "customer_type").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


CUSTOMER_KPIS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
o AS (SELECT customer_id, order_id, total_amount, strftime(order_date, '%Y-%m') AS order_month
      FROM latest_orders WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(order_month) AS first_month FROM o GROUP BY 1)
SELECT order_month, CASE WHEN order_month = first_month THEN 'new' ELSE 'returning' END AS customer_type,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(38,2) AS revenue
FROM o JOIN f USING (customer_id) GROUP BY 1, 2
"""


def enrich_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with the product name and category of their product (left lookup)."""
    p = latest_products(spark, base).select("product_id", "product_name", "category")
    lines = read_table(spark, base, "order_lines")
    return lines.join(p, "product_id", "left").select("item_id", "order_id", "product_id", "quantity", "unit_price",
                                                      "product_name", "category")


ENRICHED_ORDER_LINES_SQL = f"""
WITH {LATEST_PRODUCTS_CTE}
SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.unit_price, p.product_name, p.category
FROM order_lines l LEFT JOIN latest_products p ON l.product_id = p.product_id
"""


def daily_extract_summary(spark: SparkSession, base: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The run day's order count, total and mean, with the week's ordered lines per product category."""
    o = latest_orders(spark, base)
    day = o.where(F.to_date("order_date") == F.lit(run_date)).agg(
        F.count(F.lit(1)).alias("day_order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("day_total"),
        F.count("total_amount").alias("_k"))
    day = day.select(F.lit(run_date).alias("run_date"), "day_order_count", "day_total",
                     F.when(F.col("_k") > 0, F.col("day_total") / F.col("_k")).otherwise(F.lit(0.0))
                     .cast("double").alias("day_mean"))
    week = o.where(F.to_date("order_date").between(F.lit(run_date - dt.timedelta(days=6)), F.lit(run_date)))
    lines = read_table(spark, base, "order_lines").join(week.select("order_id"), "order_id", "left_semi")
    p = latest_products(spark, base).select("product_id", "category")
    cats = lines.join(p, "product_id", "inner").groupBy("category").agg(F.count(F.lit(1)).alias("week_lines"))
    none = day.sparkSession.range(1).select(F.lit(None).cast("string").alias("category"),
                                            F.lit(0).cast("bigint").alias("week_lines"))
    has = cats.agg(F.count(F.lit(1)).alias("_c"))
    cats = cats.unionByName(none.crossJoin(has).where(F.col("_c") == 0).drop("_c"))
    return day.crossJoin(cats).orderBy(F.col("week_lines").desc(), F.col("category").asc_nulls_first())


DAILY_EXTRACT_SUMMARY_SQL = f"""
WITH {LATEST_ORDERS_CTE}, {LATEST_PRODUCTS_CTE},
d AS (SELECT DATE '{DEFAULT_RUN_DATE}' AS run_date, count(*) AS day_order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(38,2) AS day_total,
        CASE WHEN count(total_amount) > 0 THEN (coalesce(sum(total_amount), 0) / count(total_amount))::DOUBLE
             ELSE 0.0 END AS day_mean
      FROM latest_orders WHERE order_date::DATE = DATE '{DEFAULT_RUN_DATE}'),
w AS (SELECT order_id FROM latest_orders
      WHERE order_date::DATE BETWEEN DATE '{DEFAULT_RUN_DATE - dt.timedelta(days=6)}' AND DATE '{DEFAULT_RUN_DATE}'),
c AS (SELECT p.category, count(*) AS week_lines FROM order_lines l JOIN latest_products p ON l.product_id = p.product_id
      WHERE l.order_id IN (SELECT order_id FROM w) GROUP BY p.category),
c2 AS (SELECT * FROM c UNION ALL SELECT NULL, 0 WHERE (SELECT count(*) FROM c) = 0)
SELECT d.*, c2.category, c2.week_lines::BIGINT AS week_lines FROM d, c2
"""


def daily_business_analytics(spark: SparkSession, base: str) -> DataFrame:
    """Per order day: orders, revenue, mean order, status counts, unique and new
    customers, mean rating, units sold, top product and top category."""
    o = latest_orders(spark, base).withColumn("status", F.lower(T.strip_ws("status"))) \
        .withColumn("order_day", F.to_date("order_date"))
    first = (o.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min("order_day").alias("first_day")))
    o2 = o.join(first, "customer_id", "left")
    days = o2.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.count("total_amount").alias("_k"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ORDER_STATUSES],
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct(F.when(F.col("first_day") == F.col("order_day"), F.col("customer_id"))).alias("new_customers"))
    days = days.withColumn("avg_order_value", F.when(F.col("_k") > 0, F.col("total_revenue") / F.col("_k"))
                           .cast("double")).drop("_k")
    rating = (read_table(spark, base, "feedback").groupBy(F.to_date("created_at").alias("order_day"))
              .agg(F.avg("rating").alias("avg_rating")))
    lines = read_table(spark, base, "order_lines").join(o.select("order_id", "order_day"), "order_id")
    units = lines.groupBy("order_day").agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    per_product = lines.groupBy("order_day", "product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("u"))
    top_product = per_product.groupBy("order_day").agg(
        F.max_by("product_id", F.struct(F.col("u"), -F.col("product_id"))).alias("top_product"))
    p = latest_products(spark, base).select("product_id", "category")
    per_cat = (lines.join(p, "product_id").groupBy("order_day", "category")
               .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("u")))
    top_cat = per_cat.groupBy("order_day").agg(
        F.min_by("category", F.struct((-F.col("u")).alias("nu"), F.col("category"))).alias("top_category"))
    out = (days.join(rating, "order_day", "left").join(units, "order_day", "left")
           .join(top_product, "order_day", "left").join(top_cat, "order_day", "left"))
    return out.select("order_day", "total_orders", "total_revenue", "avg_order_value", *ORDER_STATUSES,
                      "unique_customers", "new_customers", "avg_rating", "units_sold", "top_product", "top_category")


DAILY_BUSINESS_ANALYTICS_SQL = f"""
WITH {LATEST_ORDERS_CTE}, {LATEST_PRODUCTS_CTE},
o AS (SELECT *, lower({_TRIM.format("status")}) AS st, order_date::DATE AS order_day FROM latest_orders),
f AS (SELECT customer_id, min(order_day) AS first_day FROM o WHERE customer_id IS NOT NULL GROUP BY 1),
d AS (SELECT order_day, count(*) AS total_orders, coalesce(sum(total_amount), 0)::DECIMAL(38,2) AS total_revenue,
        CASE WHEN count(total_amount) > 0 THEN (coalesce(sum(total_amount), 0) / count(total_amount))::DOUBLE END
          AS avg_order_value,
        {", ".join(f"count_if(st = '{s}') AS {s}" for s in ORDER_STATUSES)},
        count(DISTINCT o.customer_id) AS unique_customers,
        count(DISTINCT CASE WHEN f.first_day = o.order_day THEN o.customer_id END) AS new_customers
      FROM o LEFT JOIN f ON o.customer_id = f.customer_id GROUP BY order_day),
r AS (SELECT created_at::DATE AS order_day, avg(rating) AS avg_rating FROM feedback GROUP BY 1),
l AS (SELECT l.*, o.order_day FROM order_lines l JOIN o ON l.order_id = o.order_id),
u AS (SELECT order_day, sum(quantity)::BIGINT AS units_sold FROM l GROUP BY 1),
pp AS (SELECT order_day, product_id, coalesce(sum(quantity), 0) AS u FROM l GROUP BY 1, 2),
tp AS (SELECT order_day, product_id AS top_product FROM (SELECT *, row_number() OVER
        (PARTITION BY order_day ORDER BY u DESC, product_id) AS rn FROM pp) WHERE rn = 1),
pc AS (SELECT l.order_day, p.category, coalesce(sum(l.quantity), 0) AS u FROM l JOIN latest_products p
        ON l.product_id = p.product_id GROUP BY 1, 2),
tc AS (SELECT order_day, category AS top_category FROM (SELECT *, row_number() OVER
        (PARTITION BY order_day ORDER BY u DESC, category NULLS FIRST) AS rn FROM pc) WHERE rn = 1)
SELECT d.order_day, total_orders, total_revenue, avg_order_value, {", ".join(ORDER_STATUSES)}, unique_customers,
       new_customers, avg_rating, units_sold, top_product, top_category
FROM d LEFT JOIN r USING (order_day) LEFT JOIN u USING (order_day) LEFT JOIN tp USING (order_day)
  LEFT JOIN tc USING (order_day)
"""


def collection_stats(spark: SparkSession, base: str) -> DataFrame:
    """Document count and total JSON size in bytes of the feedback collection."""
    fb = read_table(spark, base, "feedback")
    return fb.agg(F.count(F.lit(1)).alias("documents"),
                  F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*fb.columns)))), F.lit(0))
                  .cast("bigint").alias("total_bytes"))


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per order: paid and refunded amounts from the latest version of each payment
    document, against the order's latest total; payments of unknown orders too.

    state: 'orphan' (payment without a known order), 'unpaid' (no completed
    payment), 'paid' (completed amount equals the total), 'under' or 'over'.
    """
    from larder.sources.documents import normalize_payment_docs
    pays = latest_per_key(normalize_payment_docs(read_table(spark, base, "payment_docs")), ["oid"],
                          ["updated_at", "exported_at"])
    per = pays.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("amount"))), F.lit(0))
        .cast("decimal(38,2)").alias("paid"),
        F.coalesce(F.sum(F.when(F.col("status") == "refunded", F.col("amount"))), F.lit(0))
        .cast("decimal(38,2)").alias("refunded"),
        F.count_if(F.col("status") == "completed").alias("_completed"))
    orders = latest_orders(spark, base).select("order_id", F.col("total_amount").alias("order_total"),
                                               F.lit(True).alias("_known"))
    j = orders.join(per, "order_id", "full_outer")
    state = (F.when(F.col("_known").isNull(), "orphan")
             .when(F.coalesce(F.col("_completed"), F.lit(0)) == 0, "unpaid")
             .when(F.col("paid") == F.col("order_total"), "paid")
             .when(F.col("paid") < F.col("order_total"), "under").otherwise("over"))
    return j.select("order_id", "order_total", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"),
                    F.coalesce("refunded", F.lit(0)).cast("decimal(38,2)").alias("refunded"), state.alias("state"))


def _payment_reconciliation_sql() -> str:
    from larder.plans.extracts import PAYMENT_DOCS_CTE
    return f"""
WITH {LATEST_ORDERS_CTE}, {PAYMENT_DOCS_CTE},
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY oid ORDER BY updated_at DESC NULLS LAST,
        exported_at DESC NULLS LAST, order_id DESC NULLS LAST, amount DESC NULLS LAST) AS rn FROM norm) WHERE rn = 1),
per AS (SELECT order_id, count(*) AS payments,
          coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0)::DECIMAL(38,2) AS paid,
          coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0)::DECIMAL(38,2) AS refunded,
          count_if(status = 'completed') AS completed FROM p GROUP BY order_id),
j AS (SELECT coalesce(o.order_id, per.order_id) AS order_id, o.total_amount AS order_total, o.order_id IS NOT NULL
        AS known, per.payments, per.paid, per.refunded, per.completed
      FROM latest_orders o FULL OUTER JOIN per ON o.order_id = per.order_id)
SELECT order_id, order_total, coalesce(payments, 0)::BIGINT AS payments, coalesce(paid, 0)::DECIMAL(38,2) AS paid,
       coalesce(refunded, 0)::DECIMAL(38,2) AS refunded,
       CASE WHEN NOT known THEN 'orphan' WHEN coalesce(completed, 0) = 0 THEN 'unpaid'
            WHEN paid = order_total THEN 'paid' WHEN paid < order_total THEN 'under' ELSE 'over' END AS state
FROM j
"""


PAYMENT_RECONCILIATION_SQL = _payment_reconciliation_sql()


def session_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per day: sessions, and sessions that viewed a product, added to cart and bought.

    Redelivered events count once; event types are compared trimmed and lower-cased.
    Two grouped passes (per session, then per day), each combined map-side.
    """
    ev = unique_events(spark, base)
    t = F.lower(T.strip_ws("event_type"))
    per = ev.groupBy(F.to_date("event_timestamp").alias("day"), "session_id").agg(
        F.max((t == "product_view").cast("int")).alias("v"), F.max((t == "add_to_cart").cast("int")).alias("c"),
        F.max((t == "purchase").cast("int")).alias("p"))
    return per.groupBy("day").agg(
        F.count("session_id").alias("sessions"), F.count_if(F.col("v") == 1).alias("viewed"),
        F.count_if(F.col("c") == 1).alias("carted"), F.count_if(F.col("p") == 1).alias("bought"))


SESSION_FUNNEL_SQL = f"""
WITH e AS (SELECT event_timestamp::DATE AS day, session_id, lower({_TRIM.format("event_type")}) AS t
           FROM (SELECT DISTINCT * FROM site_events)),
s AS (SELECT day, session_id, bool_or(t = 'product_view') AS v, bool_or(t = 'add_to_cart') AS c,
        bool_or(t = 'purchase') AS p FROM e GROUP BY day, session_id)
SELECT day, count(session_id) AS sessions, count_if(v) AS viewed, count_if(c) AS carted, count_if(p) AS bought
FROM s GROUP BY day
"""
