"""Extraction jobs: documents, stored API responses, source-table reads, ranges
of events, multi-source merges, exports and raw staging.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions import text as T
from larder.functions.dates import ntz_literal
from larder.operators.dedupe import latest_per_key
from larder.plans.cleaning import FORECAST_READINGS_CTE
from larder.plans.files import SALES_LINES_CTE
from larder.plans.inputs import DEFAULT_AS_OF, as_timestamp
from larder.session import work_dir
from larder.sources.api import crawled_users, forecast_readings, successful_user_records
from larder.sources.documents import document_query, normalize_payment_docs, raw_staging
from larder.sources.landing import SALES_FIELDS, file_headers, parse_lines, scan_sales, split_fields
from larder.sources.sinks import read_csv, write_csv
from larder.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "user_id", "event_type", "event_date", "event_timestamp", "page", "session_id",
                 "product_id", "view_duration_seconds", "created_at"]
WHOLE_EVENT_COLUMNS = [*EVENT_COLUMNS[:-1], "metadata", "created_at"]


# --- documents ------------------------------------------------------------------------

def payment_docs_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Exported payment documents in extended JSON as plain typed rows."""
    return normalize_payment_docs(read_table(spark, base, "payment_docs"))


PAYMENT_DOCS_CTE = """
pd AS (SELECT exported_at, doc FROM payment_docs WHERE json_valid(doc)),
norm AS (SELECT json_extract_string(doc, '/_id/$oid') AS oid, json_extract(doc, '/order_id')::BIGINT AS order_id,
  try_cast(CASE WHEN json_type(doc, '/amount') = 'OBJECT' THEN json_extract_string(doc, '/amount/$numberDecimal')
                ELSE json_extract_string(doc, '/amount') END AS DECIMAL(12,2)) AS amount,
  json_extract_string(doc, '/currency') AS currency,
  try_cast(regexp_replace(json_extract_string(doc, '/payment_date/$date'), 'Z$', '') AS TIMESTAMP) AS payment_date,
  json_extract_string(doc, '/status') AS status, json_extract_string(doc, '/method') AS method,
  json_extract_string(doc, '/card_token/$binary/base64') AS card_token,
  try_cast(regexp_replace(json_extract_string(doc, '/created_at/$date'), 'Z$', '') AS TIMESTAMP) AS created_at,
  try_cast(regexp_replace(json_extract_string(doc, '/updated_at/$date'), 'Z$', '') AS TIMESTAMP) AS updated_at,
  exported_at FROM pd)"""

NORMALIZED_PAYMENTS_SQL = f"WITH {PAYMENT_DOCS_CTE}\nSELECT * FROM norm"


def document_scan(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Negative, open feedback documents with low ratings, newest first."""
    fb = read_table(spark, base, "feedback")
    where = (F.col("rating").isNotNull() & (F.col("rating") <= 2) & F.col("status").isin("new", "in_progress")
             & F.array_contains("tags", "negative"))
    return document_query(fb, where, ["feedback_id", "customer_id", "order_id", "rating", "comment", "created_at"],
                          [F.col("created_at").desc(), F.col("feedback_id").asc()], limit)


DOCUMENT_SCAN_SQL = """
SELECT feedback_id, customer_id, order_id, rating, comment, created_at FROM feedback
WHERE rating IS NOT NULL AND rating <= 2 AND status IN ('new', 'in_progress') AND coalesce(list_contains(tags, 'negative'), false)
ORDER BY created_at DESC, feedback_id
"""


def document_filter(spark: SparkSession, base: str) -> DataFrame:
    """Event documents filtered on nested metadata with comparison, membership, existence and a pattern."""
    ev = read_table(spark, base, "site_events")
    m = F.col("metadata")
    where = ((m["device"] == "mobile") & m["country"].isin("AV", "BO") & m["browser"].isNotNull()
             & (F.col("page").startswith("/catalog") | ~F.col("event_type").isin("login", "logout")))
    return document_query(ev, where, ["event_id", "user_id", "event_type", "page", m["device"].alias("device"),
                                      m["country"].alias("country"), m["browser"].alias("browser")])


DOCUMENT_FILTER_SQL = """
SELECT event_id, user_id, event_type, page, metadata.device AS device, metadata.country AS country,
       metadata.browser AS browser
FROM site_events
WHERE coalesce(metadata.device = 'mobile' AND metadata.country IN ('AV', 'BO') AND metadata.browser IS NOT NULL
  AND (starts_with(page, '/catalog') OR event_type NOT IN ('login', 'logout')), false)
"""


# --- tables and ranges ----------------------------------------------------------------------

DEFAULT_EXTRACT_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status", "discount_code"]
DEFAULT_EXTRACT_PREDICATE = ("status = 'delivered' AND order_date >= TIMESTAMP_NTZ '2024-03-01 00:00:00' "
                             "AND order_date < TIMESTAMP_NTZ '2024-04-01 00:00:00'")


def select_filter(df: DataFrame, columns: Sequence[str] | None, predicate: str | None) -> DataFrame:
    """Project the known names of ``columns`` (all columns when none is known) and keep
    rows where the SQL ``predicate`` is true."""
    if predicate:
        df = df.where(F.expr(predicate))
    known = [c for c in (columns or []) if c in df.columns]
    return df.select(*known) if known else df


def source_table_extract(spark: SparkSession, base: str, columns=DEFAULT_EXTRACT_COLUMNS,
                         predicate: str = DEFAULT_EXTRACT_PREDICATE) -> DataFrame:
    """A projected, filtered read of the order table; the filter reaches the Parquet scan."""
    return select_filter(read_table(spark, base, "shop_orders"), columns, predicate)


SOURCE_TABLE_EXTRACT_SQL = """
SELECT order_id, customer_id, order_date, total_amount, status FROM shop_orders
WHERE status = 'delivered' AND order_date >= TIMESTAMP '2024-03-01' AND order_date < TIMESTAMP '2024-04-01'
"""

DEFAULT_RANGE = (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))


def half_open_extract(df: DataFrame, column: str, start, end=None) -> DataFrame:
    """Rows with ``start <= column`` and, when ``end`` is given, ``column < end``."""
    cond = F.col(column) >= F.lit(start)
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    return df.where(cond)


def closed_extract(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column <= end``."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def events_half_open_extract(spark: SparkSession, base: str, start: dt.datetime = DEFAULT_RANGE[0],
                             end: dt.datetime | None = DEFAULT_RANGE[1]) -> DataFrame:
    """Site events in [start, end) of their event time."""
    ev = read_table(spark, base, "site_events").select(*WHOLE_EVENT_COLUMNS)
    return half_open_extract(ev, "event_timestamp", as_timestamp(start), None if end is None else as_timestamp(end))


EVENTS_HALF_OPEN_SQL = f"""
SELECT {", ".join(WHOLE_EVENT_COLUMNS)} FROM site_events
WHERE event_timestamp >= TIMESTAMP '{DEFAULT_RANGE[0]}' AND event_timestamp < TIMESTAMP '{DEFAULT_RANGE[1]}'
"""

DEFAULT_DAYS = (dt.date(2024, 3, 1), dt.date(2024, 5, 31))


def orders_date_range_extract(spark: SparkSession, base: str, start: dt.date = DEFAULT_DAYS[0], end: dt.date = DEFAULT_DAYS[1],
                              columns: list[str] | None = None, predicate: str | None = None) -> DataFrame:
    """Orders of the days from ``start`` to ``end``, both in full, sorted by their time."""
    midnight = dt.time()
    orders = half_open_extract(read_table(spark, base, "shop_orders"), "order_date", as_timestamp(dt.datetime.combine(start, midnight)),
                               as_timestamp(dt.datetime.combine(end + dt.timedelta(days=1), midnight)))
    orders = (orders.where(predicate) if predicate else orders).orderBy("order_date")
    return orders.select(*columns) if columns else orders


ORDERS_OF_DAYS_SQL = f"""
SELECT * FROM shop_orders WHERE order_date::DATE BETWEEN DATE '{DEFAULT_DAYS[0]}' AND DATE '{DEFAULT_DAYS[1]}'
"""

DEFAULT_DAY = dt.date(2024, 3, 15)


def events_day_extract(spark: SparkSession, base: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Site events of exactly one day, by their event_date text (a pushed-down equality)."""
    ev = read_table(spark, base, "site_events").select(*EVENT_COLUMNS)
    return ev.where(F.col("event_date") == day.isoformat())


EVENTS_DAY_SQL = f"SELECT {', '.join(EVENT_COLUMNS)} FROM site_events WHERE event_date = '{DEFAULT_DAY}'"


# --- API responses ------------------------------------------------------------------------

def api_user_extract(spark: SparkSession, base: str) -> DataFrame:
    """User records of the paged crawl, following cursor pages of stored responses."""
    u = crawled_users(read_table(spark, base, "api_responses"))
    return u.select("run", "page", "id", "email", "name", "active", "city", "tier")


USER_PAGES_CTE = """
up AS (SELECT json_extract_string(request_params, '$.run') AS run, page, attempt, http_status, body
       FROM api_responses WHERE endpoint = '/v1/users'),
last_attempt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run, page ORDER BY attempt DESC) AS rn FROM up)
                 WHERE rn = 1),
pages AS (SELECT run, page, http_status = 200 AND coalesce(json_valid(body), false) AS usable,
            CASE WHEN http_status = 200 AND json_valid(body) THEN
              coalesce(json_array_length(body, '$.data'), 0) = 0 OR json_extract(body, '$.next_cursor') IS NULL
                OR json_type(body, '$.next_cursor') = 'NULL' END AS last_page, body
          FROM last_attempt),
ordered AS (SELECT *, row_number() OVER (PARTITION BY run ORDER BY page) AS k,
              coalesce(sum(CASE WHEN NOT usable OR last_page THEN 1 ELSE 0 END) OVER (PARTITION BY run ORDER BY page
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops_before
            FROM pages),
read_pages AS (SELECT * FROM ordered WHERE usable AND page = k AND stops_before = 0),
records AS (SELECT run, page::INTEGER AS page, json_extract(body, '$.data[' || (i - 1) || ']') AS u
            FROM read_pages, range(1, coalesce(json_array_length(body, '$.data'), 0)::BIGINT + 1) AS t(i))"""

CRAWLED_USERS_SQL = f"""
WITH {USER_PAGES_CTE}
SELECT run, page, json_extract(u, '$.id')::BIGINT AS id, json_extract_string(u, '$.email') AS email,
       json_extract_string(u, '$.name') AS name, json_extract(u, '$.active')::BOOLEAN AS active,
       json_extract_string(u, '$.profile.city') AS city, json_extract_string(u, '$.profile.tier') AS tier
FROM records
"""


def forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per city: current, lowest and highest temperature, mean humidity and current description."""
    r = forecast_readings(read_table(spark, base, "api_responses"))
    cur = F.struct(F.col("dt"), F.col("fetched_at"), F.col("temp"))
    return r.groupBy("city").agg(
        F.max_by("temp", cur).alias("current_temp"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.avg("humidity").alias("mean_humidity"),
        F.max_by("description", cur).alias("description"), F.count(F.lit(1)).alias("readings")
    ).select("city", "current_temp", "min_temp", "max_temp", "mean_humidity", "description", "readings")


FORECAST_SUMMARY_SQL = f"""
WITH {FORECAST_READINGS_CTE},
cur AS (SELECT city, temp AS current_temp, description FROM (SELECT *, row_number() OVER (PARTITION BY city
          ORDER BY dt DESC NULLS LAST, fetched_at DESC NULLS LAST, temp DESC NULLS LAST) AS rn FROM readings2) WHERE rn = 1)
SELECT r.city, any_value(c.current_temp) AS current_temp, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(humidity) AS mean_humidity, any_value(c.description) AS description, count(*) AS readings
FROM readings2 r JOIN cur c ON r.city IS NOT DISTINCT FROM c.city GROUP BY r.city
"""


# --- merges -----------------------------------------------------------------------------

MERGE_SOURCES = ["database", "documents", "api", "files"]


def source_frames(spark: SparkSession, base: str) -> dict[str, Callable[[], DataFrame]]:
    """How to read each source of the multi-source merge (read lazily, so a failing source is caught)."""
    return {
        "database": lambda: read_table(spark, base, "customer_extracts"),
        "documents": lambda: read_table(spark, base, "feedback"),
        "api": lambda: successful_user_records(read_table(spark, base, "api_responses")).drop("request_id"),
        "files": lambda: parse_lines(read_table(spark, base, "landing_lines")).where(F.col("_ok"))
        .select("source_file", "line_number", *SALES_FIELDS),
    }


def merge_sources(spark: SparkSession, frames: dict[str, Callable[[], DataFrame]], extracted_at, target: str) -> tuple[DataFrame | None, dict]:
    """Write the union of differently shaped sources by column name (absent columns NULL), each row
    tagged with its source and extraction time, and return it with the errors of failed sources.

    Each source is read once and goes straight to its own part of the table ``target``, a new folder.
    One that breaks while read is reported as an error and left out, and never fails the merge.
    """
    found, errors, shape = {}, {}, None
    for name, make in frames.items():
        try:
            found[name] = make()
            found[name].schema  # noticed here when the source can't be opened
        except Exception as exc:
            errors[name] = str(exc).splitlines()[0][:200]
            found.pop(name, None)
            continue
        shape = found[name] if shape is None else shape.unionByName(found[name], allowMissingColumns=True)
    for name, df in found.items():
        columns = [(df[f.name] if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in shape.schema]
        try:
            df.select(*columns, ntz_literal(extracted_at).alias("extracted_at")).write.parquet(f"{target}/source={name}")
        except Exception as exc:
            errors[name] = str(exc).splitlines()[0][:200]
    written = [name for name in found if name not in errors]
    if not written:
        return None, errors
    schema = StructType([*shape.schema]).add("extracted_at", "timestamp_ntz").add("source", "string")
    parts = [f"{target}/source={name}" for name in written]
    return spark.read.schema(schema).option("basePath", target).parquet(*parts), errors


def source_outcomes(spark: SparkSession, merged: DataFrame | None, errors: dict, sources=MERGE_SOURCES) -> DataFrame:
    """records and success / no_data / error per source, plus a total row."""
    names = spark.createDataFrame([(s, s in errors) for s in sources], "source STRING, failed BOOLEAN")
    if merged is not None:
        counts = merged.groupBy("source").agg(F.count(F.lit(1)).alias("records"))
        per = names.join(counts, "source", "left")
    else:
        per = names.withColumn("records", F.lit(None).cast("bigint"))
    per = per.select("source", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                     F.when(F.col("failed"), "error").when(F.coalesce("records", F.lit(0)) > 0, "success")
                     .otherwise("no_data").alias("status"))
    total = per.agg(F.sum("records").cast("bigint").alias("records"),
                    F.max((F.col("status") == "success").cast("int")).alias("_ok")).select(
        F.lit("total").alias("source"), "records", F.when(F.col("_ok") == 1, "success").otherwise("no_data")
        .alias("status"))
    return per.unionByName(total)


def multi_source_merge(spark: SparkSession, base: str, extracted_at: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Merge the database, document, API and file sources and return the outcome per source.

    The union is written to ``target`` (by default a new folder below the checkpoint folder).
    """
    merged, errors = merge_sources(spark, source_frames(spark, base), extracted_at, target or work_dir(spark, "merged-sources"))
    return source_outcomes(spark, merged, errors)


MULTI_SOURCE_MERGE_SQL = f"""
WITH {SALES_LINES_CTE},
api AS (SELECT count(*) AS n FROM api_responses,
          range(1, coalesce(json_array_length(body, '$.data'), 0)::BIGINT + 1) AS t(i)
        WHERE endpoint = '/v1/users' AND http_status = 200 AND json_valid(body)),
c AS (SELECT 'database' AS source, (SELECT count(*) FROM customer_extracts) AS records
      UNION ALL SELECT 'documents', (SELECT count(*) FROM feedback)
      UNION ALL SELECT 'api', (SELECT n FROM api)
      UNION ALL SELECT 'files', (SELECT count(*) FROM raw_sales WHERE ok))
SELECT source, records::BIGINT AS records, CASE WHEN records > 0 THEN 'success' ELSE 'no_data' END AS status FROM c
UNION ALL SELECT 'total', sum(records)::BIGINT, CASE WHEN max(records) > 0 THEN 'success' ELSE 'no_data' END FROM c
"""


def user_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Users from the database (rank 1), the API (rank 2) and sales files (rank 3),
    keyed by trimmed lower-case email, with the order that picks the winner."""
    db = read_table(spark, base, "customer_extracts").select(
        T.email_key("email").alias("email"), T.join_names("first_name", "last_name").alias("full_name"),
        F.lit("database").alias("source"), F.lit(1).alias("rank"), F.col("last_updated").alias("ts"),
        F.lit(None).cast("string").alias("txt"))
    api = successful_user_records(read_table(spark, base, "api_responses")).select(
        T.email_key("email").alias("email"), F.col("name").alias("full_name"), F.lit("api").alias("source"),
        F.lit(2).alias("rank"), F.col("fetched_at").alias("ts"), F.lit(None).cast("string").alias("txt"))
    files = scan_sales(read_table(spark, base, "landing_lines")).select(
        T.email_key("email").alias("email"), F.col("customer_name").alias("full_name"), F.lit("file").alias("source"),
        F.lit(3).alias("rank"), F.lit(None).cast("timestamp_ntz").alias("ts"), F.col("transaction_id").alias("txt"))
    return db.unionByName(api).unionByName(files).where(F.col("email").isNotNull())


def user_source_merge(spark: SparkSession, base: str) -> DataFrame:
    """One user per email: database wins over API, API over files; within a source the latest."""
    c = user_candidates(spark, base).withColumn("_neg_rank", -F.col("rank"))
    best = latest_per_key(c, ["email"], ["_neg_rank", "ts", "txt", "full_name"])
    return best.select("email", "full_name", "source")


_EK = "nullif(lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')), '')"
USER_MERGE_SQL = f"""
WITH {SALES_LINES_CTE},
api AS (SELECT fetched_at, json_extract(body, '$.data[' || (i - 1) || ']') AS u FROM api_responses,
          range(1, coalesce(json_array_length(body, '$.data'), 0)::BIGINT + 1) AS t(i)
        WHERE endpoint = '/v1/users' AND http_status = 200 AND json_valid(body)),
c AS (SELECT {_EK.format("email")} AS email,
        CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL ELSE concat_ws(' ', first_name, last_name) END
          AS full_name, 'database' AS source, 1 AS rank, last_updated AS ts, NULL::VARCHAR AS txt FROM customer_extracts
      UNION ALL SELECT {_EK.format("json_extract_string(u, '$.email')")}, json_extract_string(u, '$.name'), 'api', 2,
        fetched_at, NULL FROM api
      UNION ALL SELECT {_EK.format("email")}, customer_name, 'file', 3, NULL, transaction_id FROM typed_sales WHERE ok)
SELECT email, full_name, source FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY rank,
  ts DESC NULLS LAST, txt DESC NULLS LAST, full_name DESC NULLS LAST) AS rn FROM c WHERE email IS NOT NULL) WHERE rn = 1
"""


# --- exports and staging -----------------------------------------------------------------------

def orders_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Order versions exported to CSV with a header and read back with the table's schema."""
    orders = read_table(spark, base, "shop_orders")
    path = f"{work_dir(spark, 'orders_csv')}/orders"
    write_csv(orders, path)
    back = read_csv(spark, path, orders.schema)
    return back


ORDERS_CSV_ROUNDTRIP_SQL = "SELECT * FROM shop_orders"


def raw_staging_land(spark: SparkSession, base: str, extracted_at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows of the customer extract and the feedback collection landed as JSON payloads."""
    a = raw_staging(read_table(spark, base, "customer_extracts"), "customer_extracts", "database", extracted_at)
    b = raw_staging(read_table(spark, base, "feedback"), "feedback", "documents", extracted_at)
    return a.unionByName(b)


# --- landing area -------------------------------------------------------------------------------

DELIMITED_TYPES = ("csv", "tsv", "txt")
JSON_TYPES = ("json", "jsonl")


def with_file_type(lines: DataFrame) -> DataFrame:
    return lines.withColumn("file_type", F.lower(F.substring_index("file_name", ".", -1)))


def landing_records(lines: DataFrame) -> DataFrame:
    """One row per record of every dropped file, by its declared type (extension):
    delimited text (.csv, .tsv, .txt) by its own header, JSON Lines (.json, .jsonl)
    one object per line. Each record is a map of field name to text. Lines of files of
    any other type are in ``unknown_type_lines``."""
    typed = with_file_type(lines)
    delimited = typed.where(F.col("file_type").isin(*DELIMITED_TYPES))
    heads = file_headers(delimited)
    parsed = parse_lines(delimited.drop("file_type"), fields=[], headers=heads)
    recs = (parsed.where("_ok").join(heads.select(F.col("file_name").alias("source_file"), "header_names",
                                                  "delimiter"), "source_file")
            .withColumn("_toks", split_fields(F.col("line"), F.col("delimiter"))))
    unq = F.transform("_toks", lambda t: F.when(t.startswith('"'), F.replace(
        F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))).otherwise(t))
    unq = F.transform(unq, lambda v: F.when(v != "", v))
    keys = F.transform("header_names", lambda k, i: F.when(
        F.array_position(F.col("header_names"), k) == i + 1, k).otherwise(F.concat(k, F.lit("#"), i + 1)))
    d = recs.select("source_file", F.lower(F.substring_index("source_file", ".", -1)).alias("file_type"),
                    "line_number", F.map_from_arrays(keys, unq).alias("record"))
    j = (typed.where(F.col("file_type").isin(*JSON_TYPES))
         .select(F.col("file_name").alias("source_file"), "file_type", "line_number",
                 F.from_json("line", "map<string,string>").alias("record"))
         .where(F.col("record").isNotNull()))
    return d.unionByName(j)


def unknown_type_lines(lines: DataFrame) -> DataFrame:
    """Lines of dropped files whose type (extension) is not one that ``landing_records`` reads."""
    known = F.coalesce(F.col("file_type").isin(*DELIMITED_TYPES, *JSON_TYPES), F.lit(False))
    return with_file_type(lines).where(~known).select(F.col("file_name").alias("source_file"), "file_type", "line_number", "line")


def landing_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every line of the dropped files that the landing scan can't read by their type."""
    return unknown_type_lines(read_table(spark, base, "landing_lines"))


def landing_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every dropped file read by its declared type into one row per record."""
    return landing_records(read_table(spark, base, "landing_lines"))
