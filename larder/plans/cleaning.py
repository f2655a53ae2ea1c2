"""Cleaning jobs: customers, products, orders, dropped sales files, record
normalisation, outlier removal and ordered fills.

Each job is one lazy plan: Spark reads the source once, pushes the projection
into the Parquet scan and runs the statistics (medians, means) as small
aggregates joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text as T
from larder.functions.dates import month_text
from larder.operators.clean import (clamp_values, clean_phone_numbers, fill_with_group_median, filter_by_range,
                                    half_up_mean_cents, remove_outliers, replace_values,
                                    standardize_text)
from larder.operators.ordered import fill_forward_backward, interpolate_linear
from larder.operators.quantiles import exact_quantiles
from larder.operators.stats import StepLog
from larder.plans.files import SALES_LINES_CTE
from larder.plans.inputs import (CURRENT_CUSTOMERS_AGE_CTE, CUSTOMER_VERSION_WITH_AGE, LATEST_ORDERS_CTE,
                                 latest_orders)
from larder.operators.dedupe import latest_per_key
from larder.sources.api import forecast_readings
from larder.sources.landing import SALES_FIELDS, parse_lines, type_sales
from larder.sources.tables import read_table

# Gender codes recoded to 'male' / 'female' (exact match; Latin and Cyrillic letters).
GENDER_CODES = {"М": "male", "м": "male", "M": "male", "Male": "male",
                "Ж": "female", "ж": "female", "F": "female", "Female": "female"}
# Russian catalog category names and their English forms (matched case-insensitively).
CATEGORY_NAMES = {"электроника": "Electronics", "одежда": "Clothing", "книги": "Books",
                  "дом": "Home", "спорт": "Sports"}
AGE_RANGE = (0, 120)


# --- customers -----------------------------------------------------------------

def clean_customer_table(extracts: DataFrame, log: StepLog | None = None) -> DataFrame:
    """Current row per customer, missing age and city filled, impossible ages
    dropped, email, gender and phone standardised."""
    log = log or StepLog()
    df = log.mark(extracts, "input")
    df = log.mark(latest_per_key(df, ["customer_id"], CUSTOMER_VERSION_WITH_AGE), "dedupe")
    med = df.agg(F.percentile(F.col("age"), 0.5).alias("_median_age"))
    df = (df.crossJoin(F.broadcast(med))
          .withColumn("age", F.coalesce(F.col("age").cast("double"), F.col("_median_age"))).drop("_median_age"))
    df = log.mark(df.withColumn("city", F.coalesce(F.col("city"), F.lit("Unknown"))), "fill_missing")
    df = log.mark(filter_by_range(df, "age", *AGE_RANGE), "age_range")
    df = standardize_text(df, "email", ["strip", "lowercase"])
    df = replace_values(df, "gender", GENDER_CODES)
    df = clean_phone_numbers(df, "phone")
    df = df.withColumn("full_name", T.join_names("first_name", "last_name"))
    df = log.mark(df, "standardise")
    return df.select("customer_id", "full_name", "email", "phone", "age", "gender", "city", "country")


def clean_customers(spark: SparkSession, base: str) -> DataFrame:
    """One cleaned, standardised row per customer from the raw extracts."""
    return clean_customer_table(read_table(spark, base, "customer_extracts"))


_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def _phone_sql(c: str) -> str:
    d = f"nullif(regexp_replace({c}, '[^0-9]', '', 'g'), '')"
    d2 = f"(CASE WHEN length({d}) = 11 AND starts_with({d}, '8') THEN '7' || substr({d}, 2) ELSE {d} END)"
    return f"('+' || CASE WHEN starts_with({d2}, '7') THEN {d2} ELSE '7' || {d2} END)"


CLEANED_CUSTOMERS_SQL = f"""
WITH {CURRENT_CUSTOMERS_AGE_CTE},
m AS (SELECT quantile_cont(age::DOUBLE, 0.5) AS med FROM current_customers),
f AS (SELECT c.*, coalesce(c.age::DOUBLE, m.med) AS age_f, coalesce(c.city, 'Unknown') AS city_f
      FROM current_customers c, m)
SELECT customer_id,
       CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL ELSE concat_ws(' ', first_name, last_name) END
         AS full_name,
       lower({_TRIM.format("email")}) AS email,
       {_phone_sql("phone")} AS phone,
       age_f AS age,
       CASE WHEN gender IN ('М', 'м', 'M', 'Male') THEN 'male'
            WHEN gender IN ('Ж', 'ж', 'F', 'Female') THEN 'female' ELSE gender END AS gender,
       city_f AS city, country
FROM f WHERE age_f >= 0 AND age_f <= 120
"""


def normalize_customer_records(spark: SparkSession, base: str) -> DataFrame:
    """Customer records with trimmed names, upper-case country, title-case city,
    lower-case email and digits-only phone."""
    c = read_table(spark, base, "customer_extracts")
    return c.select(
        "customer_id", T.strip_ws("first_name").alias("first_name"), T.strip_ws("last_name").alias("last_name"),
        F.lower(T.strip_ws("email")).alias("email"), T.digits_only("phone").alias("phone"),
        T.title_case(T.strip_ws("city")).alias("city"), F.upper(T.strip_ws("country")).alias("country"),
        "last_updated")


def _title_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({c}) + 1), "
            f"lambda i: CASE WHEN i > 1 AND regexp_matches(substr({c}, i - 1, 1), '^\\p{{L}}$') "
            f"THEN lower(substr({c}, i, 1)) ELSE upper(substr({c}, i, 1)) END), '') END")


NORMALIZED_CUSTOMERS_SQL = f"""
SELECT customer_id, {_TRIM.format("first_name")} AS first_name, {_TRIM.format("last_name")} AS last_name,
       lower({_TRIM.format("email")}) AS email, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
       {_title_sql(_TRIM.format("city"))} AS city, upper({_TRIM.format("country")}) AS country, last_updated
FROM customer_extracts
"""


# --- products --------------------------------------------------------------------

def clean_product_table(products: DataFrame, log: StepLog | None = None) -> DataFrame:
    """One row per product; unified names and categories; missing prices from the
    category median; non-positive prices dropped; negative stock floored at 0."""
    log = log or StepLog()
    df = log.mark(products, "input")
    df = log.mark(latest_per_key(df, ["product_id"], ["updated_at", "price", "stock", "product_name", "category"]),
                  "dedupe")
    cat = T.strip_ws("category")
    mapped = None
    for ru, en in CATEGORY_NAMES.items():
        cond = F.lower(cat) == F.lit(ru)
        mapped = F.when(cond, F.lit(en)) if mapped is None else mapped.when(cond, F.lit(en))
    df = df.withColumn("category", mapped.otherwise(T.capitalize(cat)))
    df = df.withColumn("product_name", F.initcap(T.strip_ws("product_name")))
    df = log.mark(fill_with_group_median(df, "price", "category"), "fill_price")
    df = log.mark(df.where(F.col("price") > 0), "positive_price")
    df = clamp_values(df, "stock", lower=0)
    return df.select("product_id", "product_name", "category", "subcategory", "price", "stock", "supplier_id")


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    """The product catalog deduplicated, unified and with valid prices."""
    return clean_product_table(read_table(spark, base, "products"))


_CAT = _TRIM.format("category")
CLEANED_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, price DESC NULLS LAST,
      stock DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST,
      cost DESC NULLS LAST, supplier_id DESC NULLS LAST, in_stock DESC NULLS LAST) AS _rn
    FROM products) WHERE _rn = 1),
u AS (SELECT product_id,
        array_to_string(list_transform(string_split(lower({_TRIM.format("product_name")}), ' '),
          lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS product_name,
        CASE lower({_CAT}) {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CATEGORY_NAMES.items())}
             ELSE upper(substr({_CAT}, 1, 1)) || lower(substr({_CAT}, 2)) END AS category,
        subcategory, price, stock, supplier_id FROM p),
med AS (SELECT category, round(quantile_cont(price::DOUBLE, 0.5)::DECIMAL(24,3), 2) AS m FROM u GROUP BY category)
SELECT u.product_id, u.product_name, u.category, u.subcategory,
       coalesce(u.price, med.m::DECIMAL(10,2)) AS price,
       CASE WHEN u.stock < 0 THEN 0 ELSE u.stock END AS stock, u.supplier_id
FROM u LEFT JOIN med ON u.category = med.category
WHERE coalesce(u.price, med.m::DECIMAL(10,2)) > 0
"""


# --- orders ------------------------------------------------------------------------

def clean_order_table(orders: DataFrame, customers: DataFrame, log: StepLog | None = None) -> DataFrame:
    """Latest version per order; status normalised ('unknown' when missing); missing
    amounts from the mean; negative amounts and orders of unknown customers dropped."""
    log = log or StepLog()
    df = log.mark(orders, "input")
    from larder.plans.inputs import ORDER_VERSION
    df = log.mark(latest_per_key(df, ["order_id"], ORDER_VERSION), "dedupe")
    df = df.withColumn("status", F.coalesce(F.lower(T.strip_ws("status")), F.lit("unknown")))
    mean = df.agg(half_up_mean_cents(F.col("total_amount")).alias("_mean"))
    df = (df.crossJoin(F.broadcast(mean))
          .withColumn("total_amount", F.coalesce("total_amount", F.col("_mean").cast("decimal(10,2)")))
          .drop("_mean"))
    df = log.mark(df.where(~(F.col("total_amount") < 0) | F.col("total_amount").isNull()), "negative")
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    df = log.mark(df.join(known, "customer_id", "left_semi"), "orphans")
    return df.select("order_id", "customer_id", "order_date", "total_amount", "status", "payment_method",
                     "updated_at")


def clean_orders(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned order headers: one row per order with valid amount and known customer."""
    return clean_order_table(read_table(spark, base, "shop_orders"), read_table(spark, base, "customer_extracts"))


def _half_up_mean_sql(c: str) -> str:
    s = f"sum(({c} * 100)::BIGINT)"
    n = f"count({c})"
    return (f"CASE WHEN {n} > 0 THEN (sign({s}) * floor((abs({s}) * 2 + {n}) / ({n} * 2)))::DECIMAL(38,0) / 100 "
            f"END")


CLEANED_ORDERS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
m AS (SELECT {_half_up_mean_sql("total_amount")} AS mean FROM latest_orders),
f AS (SELECT o.order_id, o.customer_id, o.order_date,
             coalesce(o.total_amount, m.mean::DECIMAL(10,2)) AS total_amount,
             coalesce(lower({_TRIM.format("o.status")}), 'unknown') AS status, o.payment_method, o.updated_at
      FROM latest_orders o, m)
SELECT * FROM f
WHERE NOT coalesce(total_amount < 0, false)
  AND customer_id IN (SELECT customer_id FROM customer_extracts WHERE customer_id IS NOT NULL)
"""


# --- sales files -------------------------------------------------------------------

def clean_sales_table(lines: DataFrame, log: StepLog | None = None) -> DataFrame:
    """Parsed sales lines deduplicated, guests named, missing prices filled with
    the median, undated or unpriced sales dropped, totals and month added."""
    log = log or StepLog()
    parsed = parse_lines(lines)
    parsed = log.mark(parsed.where(F.col("_ok")), "parsed")
    raw = log.mark(parsed.select(*SALES_FIELDS).dropDuplicates(), "dedupe")
    typed = type_sales(raw.withColumn("source_file", F.lit(None).cast("string"))
                       .withColumn("line_number", F.lit(None).cast("int")))
    df = typed.withColumn("customer_name", F.coalesce("customer_name", F.lit("Guest")))
    med = exact_quantiles(df, "price", [0.5]).select(
        F.round(F.col("q0").cast("decimal(24,3)"), 2).cast("decimal(22,2)").alias("_med"))
    df = (df.crossJoin(F.broadcast(med))
          .withColumn("price", F.coalesce("price", F.col("_med").cast("decimal(12,2)"))).drop("_med"))
    df = log.mark(df.where(F.col("sale_date").isNotNull() & (F.col("price") >= F.lit(0.01))), "valid")
    df = df.withColumn("total_amount", (F.col("quantity") * F.col("price")).cast("decimal(24,2)"))
    df = df.withColumn("sale_month", month_text("sale_date"))
    return df.select(*SALES_FIELDS, "total_amount", "sale_month")


def clean_sales(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned sales records from every dropped sales file."""
    return clean_sales_table(read_table(spark, base, "landing_lines"))


CLEANED_SALES_SQL = f"""
WITH {SALES_LINES_CTE},
d AS (SELECT DISTINCT {", ".join(SALES_FIELDS)} FROM raw_sales WHERE ok),
t AS (SELECT transaction_id, coalesce(customer_name, 'Guest') AS customer_name, product_name,
        CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN try_cast(quantity AS INTEGER) END AS quantity,
        try_cast(price AS DECIMAL(12,2)) AS price,
        CASE WHEN regexp_full_match(sale_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE
        END AS sale_date, payment_method, email FROM d),
m AS (SELECT round(quantile_cont(price::DOUBLE, 0.5)::DECIMAL(24,3), 2) AS med FROM t),
f AS (SELECT t.* EXCLUDE (price), coalesce(t.price, m.med::DECIMAL(12,2)) AS price FROM t, m)
SELECT transaction_id, customer_name, product_name, quantity, price, sale_date, payment_method, email,
       (quantity * price)::DECIMAL(24,2) AS total_amount, strftime(sale_date, '%Y-%m') AS sale_month
FROM f WHERE sale_date IS NOT NULL AND price >= 0.01
"""


# --- outliers ----------------------------------------------------------------------

def order_amount_outliers_iqr(spark: SparkSession, base: str, threshold: float = 1.5) -> DataFrame:
    """Latest orders whose amount lies within the interquartile fences."""
    o = latest_orders(spark, base).select("order_id", "total_amount", "status")
    return remove_outliers(o, "total_amount", "iqr", threshold)


ORDERS_WITHIN_IQR_FENCES_SQL = f"""
WITH {LATEST_ORDERS_CTE},
q AS (SELECT quantile_cont(total_amount::DOUBLE, 0.25) AS q1, quantile_cont(total_amount::DOUBLE, 0.75) AS q3
      FROM latest_orders)
SELECT order_id, total_amount, status FROM latest_orders, q
WHERE total_amount::DOUBLE >= q1 - 1.5 * (q3 - q1) AND total_amount::DOUBLE <= q3 + 1.5 * (q3 - q1)
"""


def order_amount_outliers_zscore(spark: SparkSession, base: str, threshold: float = 3.0) -> DataFrame:
    """Latest orders whose amount is within ``threshold`` sample deviations of the mean."""
    o = latest_orders(spark, base).select("order_id", "total_amount", "status")
    return remove_outliers(o, "total_amount", "zscore", threshold)


ORDERS_WITHIN_ZSCORE_SQL = f"""
WITH {LATEST_ORDERS_CTE},
s AS (SELECT avg(total_amount::DOUBLE) AS mu, stddev_samp(total_amount::DOUBLE) AS sd FROM latest_orders)
SELECT order_id, total_amount, status FROM latest_orders, s
WHERE s.sd > 0 AND abs(total_amount::DOUBLE - s.mu) / s.sd <= 3
"""


# --- ordered fills -------------------------------------------------------------------

def fill_event_country(spark: SparkSession, base: str) -> DataFrame:
    """Event countries filled from the previous and the next known value in time order."""
    ev = read_table(spark, base, "site_events").select(
        "event_id", "event_timestamp", "created_at", F.col("metadata.country").alias("country"))
    out = fill_forward_backward(ev, "country", ["event_timestamp", "event_id", "created_at"],
                                "country_ffill", "country_bfill")
    return out.select("event_id", "event_timestamp", "country", "country_ffill", "country_bfill")


EVENT_COUNTRY_FILLS_SQL = """
SELECT event_id, event_timestamp, metadata.country AS country,
  last_value(metadata.country IGNORE NULLS) OVER (ORDER BY event_timestamp, event_id, created_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS country_ffill,
  first_value(metadata.country IGNORE NULLS) OVER (ORDER BY event_timestamp, event_id, created_at
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS country_bfill
FROM site_events
"""


def interpolate_forecast_humidity(spark: SparkSession, base: str) -> DataFrame:
    """Missing humidity readings filled by linear interpolation over reading position."""
    r = forecast_readings(read_table(spark, base, "api_responses")).select("request_id", "reading_index", "humidity")
    out = interpolate_linear(r, "humidity", ["request_id", "reading_index"], "humidity_filled")
    return out.select("request_id", "reading_index", "humidity", "humidity_filled")


FORECAST_READINGS_CTE = """
fr AS (SELECT request_id, fetched_at, json_extract(body, '$.list') AS lst, json_extract_string(body, '$.city.name') AS city
       FROM api_responses WHERE endpoint = '/v1/forecast' AND http_status = 200 AND json_valid(body)),
readings AS (
  SELECT request_id, fetched_at, city, (i - 1)::INTEGER AS reading_index,
         json_extract(lst, '$[' || (i - 1) || ']') AS x
  FROM fr, range(1, coalesce(json_array_length(lst), 0)::BIGINT + 1) AS t(i)),
readings2 AS (SELECT request_id, fetched_at, city, reading_index,
         json_extract(x, '$.dt')::BIGINT AS dt, json_extract(x, '$.main.temp')::DOUBLE AS temp,
         json_extract(x, '$.main.humidity')::DOUBLE AS humidity,
         json_extract_string(x, '$.weather[0].description') AS description FROM readings)"""

INTERPOLATED_HUMIDITY_SQL = f"""
WITH {FORECAST_READINGS_CTE},
p AS (SELECT request_id, reading_index, humidity,
        row_number() OVER (ORDER BY request_id, reading_index) AS pos FROM readings2),
n AS (SELECT *,
  last_value(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER w1 AS ppos,
  last_value(humidity IGNORE NULLS) OVER w1 AS pval,
  first_value(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER w2 AS npos,
  first_value(humidity IGNORE NULLS) OVER w2 AS nval
  FROM p WINDOW w1 AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                w2 AS (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT request_id, reading_index, humidity,
  CASE WHEN humidity IS NOT NULL THEN humidity
       WHEN ppos IS NOT NULL AND npos IS NOT NULL THEN pval + (nval - pval) * ((pos - ppos)::DOUBLE / (npos - ppos))
       WHEN ppos IS NOT NULL THEN pval END AS humidity_filled
FROM n
"""


def sales_validation_report(cleaned: DataFrame) -> DataFrame:
    """Email, price and date rules over cleaned sales rows, with pass rates."""
    from larder.operators.validate import email_rule, range_rule, rule, validation_report
    return validation_report(cleaned, {"valid_email": email_rule("email"),
                                       "valid_price": range_rule("price", 0.01, None),
                                       "valid_date": rule(F.col("sale_date").isNotNull())}, "sales")


def sales_quality_score(cleaned: DataFrame, weights=(0.4, 0.6)) -> DataFrame:
    """0.4 completeness (non-NULL share of all cells) + 0.6 uniqueness of transaction_id."""
    cols = cleaned.columns
    nulls = sum(F.col(c).isNull().cast("bigint") for c in cols)
    one = cleaned.agg(F.count(F.lit(1)).alias("n"), F.sum(nulls).alias("z"),
                      F.count_distinct("transaction_id").alias("k"))
    n = F.col("n")
    comp = F.when(n > 0, 1 - F.col("z") / (n * len(cols))).otherwise(F.lit(0.0))
    uniq = F.when(n > 0, F.col("k") / n).otherwise(F.lit(0.0))
    return one.select(comp.alias("completeness"), uniq.alias("uniqueness"),
                      (weights[0] * comp + weights[1] * uniq).alias("quality_score"))
