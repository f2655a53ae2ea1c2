"""Transform jobs: the monthly order report and column-level reshaping of source tables.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
source tables, and returns a DataFrame. The ``*_SQL`` constants state the same
result in DuckDB SQL over views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import month_text, parse_mixed_date
from larder.functions.text import strip_ws
from larder.operators.dedupe import keep_per_key, latest_per_key
from larder.operators.transform import (add_columns, aggregate_data, categorize_numeric, convert_types,
                                        encode_categories, merge_columns, normalize_minmax, normalize_zscore,
                                        pivot_data, split_column, unpivot_data)
from larder.plans.inputs import LATEST_ORDERS_CTE, ORDER_VERSION, latest_orders
from larder.sources.tables import read_table

ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]
# Bin edges and labels of the order-line report.
AMOUNT_BINS = [0, 100, 500, 1000, 10000]
AMOUNT_LABELS = ["small", "medium", "large", "xlarge"]
QUANTITY_BINS = [0, 1, 3, 10, 100]
QUANTITY_LABELS = ["single", "few", "many", "bulk"]


# The report dates an order by its latest version; of versions changed at once, by the latest date.
DATED_ORDERS_CTE = """dated_orders AS (
  SELECT order_id, order_date, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, order_date DESC NULLS LAST,
      total_amount DESC NULLS LAST) AS _rn FROM shop_orders) WHERE _rn = 1)"""


def order_line_features(spark: SparkSession, base: str) -> DataFrame:
    """Order lines of known orders with typed columns, features and bins.

    Each line takes the order date and total of its order's latest version (ties: the latest order date).
    """
    versions = read_table(spark, base, "shop_orders").select("order_id", "updated_at", "order_date", "total_amount")
    orders = latest_per_key(versions, ["order_id"], ["updated_at", "order_date", "total_amount"]).select(
        "order_id", "order_date", F.col("total_amount").alias("order_total"))
    lines = read_table(spark, base, "order_lines").join(orders, "order_id", "inner")
    lines = convert_types(lines, {"quantity": "int", "order_date": "datetime"})
    lines = add_columns(lines, {
        "total_check": F.col("quantity") * F.col("unit_price"),
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "is_large_order": F.col("order_total") > 1000,
    })
    lines = categorize_numeric(lines, "total_check", "amount_category", AMOUNT_BINS, AMOUNT_LABELS)
    return categorize_numeric(lines, "quantity", "quantity_category", QUANTITY_BINS, QUANTITY_LABELS)


def order_line_details(spark: SparkSession, base: str) -> DataFrame:
    """The feature table with the line total scaled to 0..1 (min-max)."""
    return normalize_minmax(order_line_features(spark, base), "total_check", "total_check_scaled")


def monthly_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order count, quantity, mean price and total per calendar month of order lines.

    Built from the feature table, not the scaled detail table: the scaling's
    global min/max would be a cross join Spark cannot drop, costing a pass.
    """
    details = order_line_features(spark, base).withColumnRenamed("unit_price", "price")
    monthly = aggregate_data(details, ["order_year", "order_month"], {
        "order_id": "count", "quantity": "sum", "price": "mean", "total_check": "sum"})
    return monthly.select(
        F.col("order_year").cast("int"), F.col("order_month").cast("int"),
        F.col("order_id_count").cast("bigint"), F.col("quantity_sum").cast("bigint"),
        F.col("price_mean").cast("double"), F.col("total_check_sum").cast("decimal(38,2)"))


MONTHLY_ORDER_TOTALS_SQL = f"""
WITH {DATED_ORDERS_CTE}
SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, CAST(month(o.order_date) AS INTEGER) AS order_month,
       count(l.order_id) AS order_id_count, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS quantity_sum,
       avg(l.unit_price)::DOUBLE AS price_mean,
       CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS total_check_sum
FROM order_lines l JOIN dated_orders o ON l.order_id = o.order_id
GROUP BY 1, 2
"""


def normalize_zscore_prices(spark: SparkSession, base: str) -> DataFrame:
    """Unit prices of order lines as z-scores (sample standard deviation)."""
    lines = read_table(spark, base, "order_lines").select("item_id", "unit_price")
    return normalize_zscore(lines, "unit_price", "unit_price_z")


UNIT_PRICE_ZSCORES_SQL = """
WITH s AS (SELECT avg(unit_price::DOUBLE) AS mu, stddev_samp(unit_price::DOUBLE) AS sd FROM order_lines)
SELECT item_id, unit_price,
       CASE WHEN s.sd > 0 THEN (unit_price::DOUBLE - s.mu) / s.sd END AS unit_price_z
FROM order_lines, s
"""


def split_shipping_address(spark: SparkSession, base: str) -> DataFrame:
    """Shipping addresses split on commas into street, city and detail."""
    orders = read_table(spark, base, "shop_orders").select("order_id", "updated_at", "shipping_address")
    out = split_column(orders, "shipping_address", ",", ["street", "city", "detail"])
    return out.select("order_id", "updated_at", "street", "city", "detail")


_TRIM_DUCK = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

ADDRESS_PARTS_SQL = f"""
SELECT order_id, updated_at,
       {_TRIM_DUCK.format("string_split(shipping_address, ',')[1]")} AS street,
       {_TRIM_DUCK.format("string_split(shipping_address, ',')[2]")} AS city,
       {_TRIM_DUCK.format("string_split(shipping_address, ',')[3]")} AS detail
FROM shop_orders
"""


def merge_name_columns(spark: SparkSession, base: str) -> DataFrame:
    """First and last names joined into a full name, skipping missing parts."""
    c = read_table(spark, base, "customer_extracts").select("customer_id", "last_updated",
                                                          "first_name", "last_name")
    return merge_columns(c, ["first_name", "last_name"], "full_name", " ").select(
        "customer_id", "last_updated", "full_name")


FULL_NAMES_SQL = """
SELECT customer_id, last_updated,
       CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
            ELSE concat_ws(' ', first_name, last_name) END AS full_name
FROM customer_extracts
"""


def encode_product_categories(spark: SparkSession, base: str) -> DataFrame:
    """Product categories (trimmed, lower-cased) encoded as integer labels in sorted order."""
    p = read_table(spark, base, "products").select(
        "product_id", F.lower(strip_ws(F.col("category"))).alias("category"))
    return encode_categories(p, "category", "category_code").select("product_id", "category", "category_code")


CATEGORY_CODES_SQL = f"""
WITH p AS (SELECT product_id, lower({_TRIM_DUCK.format("category")}) AS category FROM products),
codes AS (SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS category_code
          FROM (SELECT DISTINCT category FROM p WHERE category IS NOT NULL))
SELECT p.product_id, p.category, codes.category_code FROM p LEFT JOIN codes USING (category)
"""


def status_pivot_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Order amounts per month, one column per order status (0 when none)."""
    o = latest_orders(spark, base).select(
        month_text("order_date").alias("order_month"),
        F.lower(strip_ws(F.col("status"))).alias("status"),
        F.col("total_amount").cast("decimal(38,2)").alias("total_amount"))
    return pivot_data(o, "order_month", "status", "total_amount", ORDER_STATUSES)


STATUS_AMOUNTS_BY_MONTH_SQL = f"""
WITH {LATEST_ORDERS_CTE},
o AS (SELECT strftime(order_date, '%Y-%m') AS order_month, lower({_TRIM_DUCK.format("status")}) AS status,
             total_amount::DECIMAL(38,2) AS total_amount FROM latest_orders)
SELECT order_month,
""" + ",\n".join(
    f"       coalesce(sum(total_amount) FILTER (WHERE status = '{s}'), 0)::DECIMAL(38,2) AS {s}"
    for s in ORDER_STATUSES) + """
FROM o GROUP BY order_month
"""


def unpivot_event_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Event metadata from wide to long: one row per event and attribute."""
    ev = read_table(spark, base, "site_events").select("event_id", "metadata")
    return unpivot_data(ev, ["event_id"], {
        "browser": F.col("metadata.browser"), "device": F.col("metadata.device"),
        "country": F.col("metadata.country")})


EVENT_METADATA_LONG_SQL = """
SELECT event_id, 'browser' AS attribute, metadata.browser AS value FROM site_events
UNION ALL SELECT event_id, 'device', metadata.device FROM site_events
UNION ALL SELECT event_id, 'country', metadata.country FROM site_events
"""


def parse_registration_dates(spark: SparkSession, base: str) -> DataFrame:
    """Registration dates written in four text formats parsed into dates."""
    c = read_table(spark, base, "customer_extracts")
    return c.select("customer_id", "last_updated", F.col("registration_date").alias("registration_text"),
                    parse_mixed_date("registration_date").alias("registration_date"))


_T = _TRIM_DUCK.format("registration_date")
REGISTRATION_DATES_SQL = f"""
SELECT customer_id, last_updated, registration_date AS registration_text,
  CASE WHEN regexp_full_match({_T}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({_T}, '%Y-%m-%d')::DATE
       WHEN regexp_full_match({_T}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({_T}, '%d/%m/%Y')::DATE
       WHEN regexp_full_match({_T}, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}}') THEN try_strptime({_T}, '%d.%m.%Y')::DATE
       WHEN regexp_full_match({_T}, '\\d{{4}}/\\d{{2}}/\\d{{2}}') THEN try_strptime({_T}, '%Y/%m/%d')::DATE
  END AS registration_date
FROM customer_extracts
"""


def latest_order_versions(spark: SparkSession, base: str, keep: str = "last") -> DataFrame:
    """Duplicate order rows removed by key, keeping the last, the first or none."""
    o = read_table(spark, base, "shop_orders")
    out = keep_per_key(o, ["order_id"], ORDER_VERSION, keep=keep)
    return out.select("order_id", "customer_id", "order_date", "total_amount", "status",
                      "payment_method", "updated_at")


LATEST_ORDER_VERSIONS_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT order_id, customer_id, order_date, total_amount, status, payment_method, updated_at FROM latest_orders
"""


DETAIL_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "total_price", "order_date",
                  "total_check", "order_year", "order_month", "is_large_order", "amount_category",
                  "quantity_category", "total_check_scaled"]


def order_line_detail_table(spark: SparkSession, base: str) -> DataFrame:
    """The detail table behind the monthly report: one row per order line of a known order."""
    return order_line_details(spark, base).select(*DETAIL_COLUMNS)


def _bins_sql(col: str, bins, labels) -> str:
    parts = []
    for i, label in enumerate(labels):
        lo, hi = bins[i], bins[i + 1]
        low = f"({col} > {lo} OR {col} = {lo})" if i == 0 else f"{col} > {lo}"
        parts.append(f"WHEN {low} AND {col} <= {hi} THEN '{label}'")
    return f"CASE {' '.join(parts)} END"


ORDER_LINE_DETAILS_SQL = f"""
WITH {DATED_ORDERS_CTE},
d AS (SELECT l.item_id, l.order_id, l.product_id, l.quantity::BIGINT AS quantity, l.unit_price, l.total_price,
        o.order_date, l.quantity * l.unit_price AS total_check, year(o.order_date)::INTEGER AS order_year,
        month(o.order_date)::INTEGER AS order_month, o.total_amount > 1000 AS is_large_order
      FROM order_lines l JOIN dated_orders o ON l.order_id = o.order_id),
s AS (SELECT min(total_check::DOUBLE) AS mn, max(total_check::DOUBLE) AS mx FROM d)
SELECT d.*, {_bins_sql("total_check", AMOUNT_BINS, AMOUNT_LABELS)} AS amount_category,
       {_bins_sql("quantity", QUANTITY_BINS, QUANTITY_LABELS)} AS quantity_category,
       CASE WHEN s.mx > s.mn THEN (total_check::DOUBLE - s.mn) / (s.mx - s.mn) END AS total_check_scaled
FROM d, s
"""
