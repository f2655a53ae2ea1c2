"""Derived inputs shared by the jobs: one current row per order, product and customer.

Each loader has a matching SQL snippet (a DuckDB common table expression) used
by the reference SQL of the jobs, so both sides pick the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import ntz_literal
from larder.operators.dedupe import latest_per_key
from larder.sources.tables import read_table

# Default reference time of the reports: the end of the 2024 activity year.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)

# Order versions: latest by updated_at, ties by these columns (NULL least).
ORDER_VERSION = ["updated_at", "status", "total_amount", "payment_method", "customer_id", "order_date"]
# Product rows: latest by updated_at, ties by these columns (NULL least).
PRODUCT_VERSION = ["updated_at", "price", "product_name", "category"]
# Customer rows: latest by last_updated, ties by these columns (NULL least).
CUSTOMER_VERSION = ["last_updated", "email", "phone", "city", "first_name", "last_name", "country"]
CUSTOMER_VERSION_WITH_AGE = ["last_updated", "email", "phone", "city", "age", "first_name",
                             "last_name", "gender", "country"]
# Attributes tracked by the customer dimension.
CUSTOMER_TRACKED = ["first_name", "last_name", "email", "phone", "city", "country"]


def latest_orders(spark: SparkSession, base: str, whole_rows: bool = False) -> DataFrame:
    """One row per order_id: its latest version. Only the columns that tell versions apart
    are read, unless ``whole_rows`` asks for the address and the other dates too."""
    orders = read_table(spark, base, "shop_orders")
    return latest_per_key(orders if whole_rows else orders.select("order_id", *ORDER_VERSION), ["order_id"], ORDER_VERSION)


def latest_products(spark: SparkSession, base: str) -> DataFrame:
    """One row per product_id: its latest catalog row."""
    return latest_per_key(read_table(spark, base, "products"), ["product_id"], PRODUCT_VERSION)


def current_customers(spark: SparkSession, base: str, with_age: bool = False) -> DataFrame:
    """One row per customer_id: its latest extracted version."""
    order = CUSTOMER_VERSION_WITH_AGE if with_age else CUSTOMER_VERSION
    return latest_per_key(read_table(spark, base, "customer_extracts"), ["customer_id"], order)


def as_timestamp(value) -> F.Column:
    """A Python datetime as a zone-free timestamp literal."""
    return ntz_literal(value)


def _desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _asc(cols) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


# DuckDB snippets mirroring the loaders above (the trailing columns only make
# the pick deterministic; they never change the compared columns).
LATEST_ORDERS_CTE = f"""latest_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_desc(ORDER_VERSION)},
      shipping_address DESC NULLS LAST, delivery_date DESC NULLS LAST, created_at DESC NULLS LAST) AS _rn
    FROM shop_orders) WHERE _rn = 1)"""

LATEST_PRODUCTS_CTE = f"""latest_products AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_desc(PRODUCT_VERSION)},
      subcategory DESC NULLS LAST, cost DESC NULLS LAST, stock DESC NULLS LAST,
      supplier_id DESC NULLS LAST, in_stock DESC NULLS LAST) AS _rn
    FROM products) WHERE _rn = 1)"""

CURRENT_CUSTOMERS_CTE = f"""current_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_desc(CUSTOMER_VERSION)},
      age DESC NULLS LAST, gender DESC NULLS LAST, registration_date DESC NULLS LAST) AS _rn
    FROM customer_extracts) WHERE _rn = 1)"""

CURRENT_CUSTOMERS_AGE_CTE = f"""current_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_desc(CUSTOMER_VERSION_WITH_AGE)},
      registration_date DESC NULLS LAST) AS _rn
    FROM customer_extracts) WHERE _rn = 1)"""
