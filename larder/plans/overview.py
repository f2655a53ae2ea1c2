"""Customers, ratings and deliveries at a glance, and the soundness of the tables behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import micros_between
from larder.functions.text import is_valid_email
from larder.operators.ordered import global_row_number
from larder.plans.inputs import LATEST_ORDERS_CTE, latest_orders
from larder.session import stored, work_dir
from larder.sources.tables import read_table


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Feedback count and share of each rating."""
    counts = read_table(spark, base, "feedback").where("rating IS NOT NULL").groupBy("rating").agg(F.count("*").alias("feedback_count"))
    total = counts.agg(F.sum("feedback_count").alias("total"))
    return counts.crossJoin(F.broadcast(total)).select("rating", "feedback_count", (F.col("feedback_count") / F.col("total")).alias("share"))


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS feedback_count, count(*) / (SELECT count(rating) FROM feedback) AS share
FROM feedback WHERE rating IS NOT NULL GROUP BY rating
"""


def customer_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: country, orders, revenue and its rank, last order and mean rating.

    Orders and feedback are summed per customer before they meet.
    """
    customers = read_table(spark, base, "customer_extracts").groupBy("customer_id").agg(
        F.max(F.struct("last_updated", "country"))["country"].alias("country"))
    orders = latest_orders(spark, base).groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue"), F.max("order_date").alias("last_order"))
    ratings = read_table(spark, base, "feedback").where("rating IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"))
    joined = customers.join(orders, "customer_id", "left").join(ratings, "customer_id", "left")
    known = stored(joined.withColumns({
        "orders": F.coalesce("orders", F.lit(0)), "ratings": F.coalesce("ratings", F.lit(0)),
        "revenue": F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))}), "customer-overview")
    ranked = global_row_number(known, ["revenue", "customer_id"], "revenue_rank", descending_first=True)
    return ranked.select("customer_id", "country", "orders", "revenue", "last_order", F.col("revenue_rank").cast("bigint").alias("revenue_rank"),
                         "ratings", "avg_rating")


CUSTOMER_OVERVIEW_SQL = f"""
WITH {LATEST_ORDERS_CTE},
c AS (SELECT customer_id, country FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY last_updated DESC NULLS LAST, country DESC NULLS LAST) AS n FROM customer_extracts) WHERE n = 1),
o AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS revenue, max(order_date) AS last_order FROM latest_orders GROUP BY 1),
f AS (SELECT customer_id, count(rating) AS ratings, avg(rating) AS avg_rating FROM feedback GROUP BY 1)
SELECT c.customer_id, country, coalesce(orders, 0) AS orders, coalesce(revenue, 0)::DECIMAL(38,2) AS revenue, last_order,
       row_number() OVER (ORDER BY coalesce(revenue, 0) DESC, c.customer_id NULLS FIRST) AS revenue_rank, coalesce(ratings, 0) AS ratings, avg_rating
FROM c LEFT JOIN o ON c.customer_id = o.customer_id LEFT JOIN f ON c.customer_id = f.customer_id
"""


def delivery_facts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Courier deliveries with their order, duration, and whether they met the slot booked before pickup.

    The facts are written to ``target`` (by default a new folder below the checkpoint folder) and read
    back; deliveries of unknown orders go to the table ``unknown_orders`` beside them.
    """
    target = target or work_dir(spark, "delivery-facts")
    deliveries = read_table(spark, base, "deliveries")
    orders = latest_orders(spark, base).select("order_id", "customer_id", "order_date")
    slots = read_table(spark, base, "delivery_slots").select("order_id", "booking_id", "slot_end", "booked_at")
    booked = deliveries.select("order_id", "pickup_time").distinct().join(slots, "order_id").where("booked_at <= pickup_time").groupBy(
        "order_id", "pickup_time").agg(F.max(F.struct("booked_at", "booking_id", "slot_end"))["slot_end"].alias("slot_end"))
    minutes = F.floor(micros_between("pickup_time", "delivery_time") / 60_000_000)
    late_or_not = (F.col("status") == "delivered") & F.col("duration_minutes").isNotNull() & F.col("slot_end").isNotNull()
    facts = deliveries.join(orders, "order_id").join(booked, ["order_id", "pickup_time"], "left").withColumn(
        "duration_minutes", F.when(F.col("delivery_time") >= F.col("pickup_time"), minutes))
    facts.select("delivery_id", "order_id", "customer_id", "courier_id", "order_date",
                 F.date_format("pickup_time", "yyyyMMdd").cast("int").alias("date_key"), "status", "duration_minutes", "slot_end",
                 F.when(late_or_not, F.col("delivery_time") <= F.col("slot_end")).alias("on_time")).write.parquet(f"{target}/facts")
    deliveries.join(orders, "order_id", "left_anti").write.parquet(f"{target}/unknown_orders")
    return spark.read.parquet(f"{target}/facts")


DELIVERY_FACTS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
d AS (SELECT d.*, o.customer_id, o.order_date,
        CASE WHEN delivery_time >= pickup_time THEN (epoch_us(delivery_time) - epoch_us(pickup_time)) // 60000000 END AS duration_minutes,
        (SELECT max(row(booked_at, booking_id, slot_end)) FROM delivery_slots s
         WHERE s.order_id = d.order_id AND s.booked_at <= d.pickup_time)[3] AS slot_end
      FROM deliveries d JOIN latest_orders o ON d.order_id = o.order_id)
SELECT delivery_id, order_id, customer_id, courier_id, order_date, strftime(pickup_time, '%Y%m%d')::INTEGER AS date_key, status, duration_minutes,
       slot_end, CASE WHEN status = 'delivered' AND duration_minutes IS NOT NULL THEN delivery_time <= slot_end END AS on_time
FROM d
"""


def column_quality_grades(spark: SparkSession, base: str) -> DataFrame:
    """Completeness per column, uniqueness of the keys and validity per rule of the customer
    extracts, with grades; all from one pass over the table."""
    rows = read_table(spark, base, "customer_extracts")
    keys = ["customer_id", "email"]
    rules = {"valid_email": is_valid_email("email"), "valid_age": F.coalesce(F.col("age").between(0, 120), F.lit(False))}
    counts = rows.agg(
        F.count("*").alias("rows"), *[F.count(c).alias(f"completeness {c}") for c in rows.columns],
        *[(F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))).alias(f"uniqueness {c}") for c in keys],
        *[F.count_if(rule).alias(f"validity {name}") for name, rule in rules.items()])
    items = [("completeness", c) for c in rows.columns] + [("uniqueness", c) for c in keys] + [("validity", r) for r in rules]
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(i).alias("item"), F.col(f"{m} {i}").cast("double").alias("n")) for m, i in items])
    shares = counts.select("rows", F.inline(entries)).select(
        "metric", "item", F.when(F.col("rows") > 0, F.col("n") / F.col("rows")).otherwise(0.0).alias("value"))
    complete, valid = F.col("metric") == "completeness", F.col("metric") == "validity"
    grade = (F.when(F.col("metric") == "uniqueness", None).when((complete & (F.col("value") == 1)) | (valid & (F.col("value") >= 0.9)), "GOOD")
             .when((complete & (F.col("value") >= 0.8)) | (valid & (F.col("value") >= 0.7)), "WARN").otherwise("BAD"))
    return shares.withColumn("grade", grade)


EXPECTED_COLUMNS = {
    "customer_extracts": {"customer_id": "BIGINT", "email": "STRING", "age": "INT", "registration_date": "DATE", "customer_segment": "STRING"},
    "feedback": {"feedback_id": "STRING", "rating": "DOUBLE", "feedback_date": "DATE"},
    "site_events": {"event_id": "STRING", "event_date": "DATE", "event_timestamp": "TIMESTAMP_NTZ"},
    "deliveries": {"delivery_id": "BIGINT", "pickup_time": "TIMESTAMP_NTZ", "delivery_duration_minutes": "INT"},
}


def schema_findings(spark: SparkSession, base: str, expected: dict[str, dict[str, str]] = EXPECTED_COLUMNS) -> DataFrame:
    """Missing columns, differing types and empty tables, against the layout that loads rely on."""
    findings = []
    for table, columns in expected.items():
        rows = read_table(spark, base, table)
        found = {name: kind.upper() for name, kind in rows.dtypes}
        for name, kind in columns.items():
            if name not in found:
                findings.append((table, name, "missing_column", "error", kind, None))
            elif found[name] != kind:
                findings.append((table, name, "wrong_type", "warning", kind, found[name]))
        if rows.isEmpty():
            findings.append((table, None, "empty_table", "warning", None, None))
    return spark.createDataFrame(
        findings, "table_name string, column_name string, finding string, level string, expected_type string, actual_type string")


RELATIONS = [  # child table and column, parent table and its column
    ("shop_orders", "customer_id", "customer_extracts", "customer_id"), ("site_events", "user_id", "customer_extracts", "customer_id"),
    ("feedback", "customer_id", "customer_extracts", "customer_id"), ("order_lines", "product_id", "products", "product_id"),
    ("site_events", "product_id", "products", "product_id"), ("product_changes", "product_id", "products", "product_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"), ("feedback", "order_id", "shop_orders", "order_id"),
    ("deliveries", "order_id", "shop_orders", "order_id"), ("delivery_slots", "order_id", "shop_orders", "order_id"),
]


def referential_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Per foreign key: rows, NULL keys, orphan rows, distinct orphan keys and pass rate.

    Child rows are counted per key before the join, so a frequent key is one row in it.
    """
    def check(child: str, column: str, parent: str, key: str) -> DataFrame:
        counts = read_table(spark, base, child).groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
        parents = read_table(spark, base, parent).select(F.col(key).alias("key"), F.lit(True).alias("known")).distinct()
        orphan = F.col("key").isNotNull() & F.col("known").isNull()
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
        return counts.join(parents, "key", "left").agg(
            total(F.lit(True)).alias("rows"), total(F.col("key").isNull()).alias("null_rows"), total(orphan).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys")).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "*")

    passed = F.col("rows") - F.col("null_rows") - F.col("orphan_rows")
    return reduce(DataFrame.union, [check(*r) for r in RELATIONS]).withColumn(
        "pass_rate", F.when(F.col("rows") > 0, passed / F.col("rows")).otherwise(0.0))


REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS "rows",
  count_if({column} IS NULL) AS null_rows, count_if({column} IS NOT NULL AND NOT known) AS orphan_rows,
  count(DISTINCT CASE WHEN NOT known THEN {column} END) AS orphan_keys,
  CASE WHEN count(*) = 0 THEN 0 ELSE count_if({column} IS NOT NULL AND known) / count(*) END::DOUBLE AS pass_rate
FROM (SELECT {column}, {column} IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) AS known FROM {child})"""
                                               for child, column, parent, key in RELATIONS)
