"""Stored HTTP responses: paged user crawls and weather forecasts.

Responses are rows ``request_id, endpoint, request_params, page, attempt,
http_status, fetched_at, body``. A body is usable when it parses as JSON
(``try_parse_json``); its fields are read with ``from_json`` and a declared
schema, so nothing is inferred and truncated bodies simply give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USERS_ENDPOINT = "/v1/users"
FORECAST_ENDPOINT = "/v1/forecast"

USER_PAGE_SCHEMA = ("data ARRAY<STRUCT<id: BIGINT, email: STRING, name: STRING, active: BOOLEAN, "
                    "profile: STRUCT<city: STRING, tier: STRING>>>, page INT, next_cursor STRING")
FORECAST_SCHEMA = ("city STRUCT<name: STRING, country: STRING>, "
                   "list ARRAY<STRUCT<dt: BIGINT, main: STRUCT<temp: DOUBLE, humidity: DOUBLE, pressure: DOUBLE>, "
                   "weather: ARRAY<STRUCT<description: STRING>>>>")

# Statuses worth another attempt: throttling and server errors.
RETRYABLE = "http_status = 429 OR http_status BETWEEN 500 AND 599"


def parses(body) -> F.Column:
    """True when the text parses as JSON."""
    return F.try_parse_json(body).isNotNull()


def forecast_readings(responses: DataFrame) -> DataFrame:
    """One row per reading of every successful, parsable forecast response:
    request_id, fetched_at, reading_index (0-based), city, dt, temp, humidity, description."""
    ok = responses.where((F.col("endpoint") == FORECAST_ENDPOINT) & (F.col("http_status") == 200)
                         & parses(F.col("body")))
    doc = F.from_json("body", FORECAST_SCHEMA)
    r = ok.select("request_id", "fetched_at", doc.alias("doc"))
    r = r.select("request_id", "fetched_at", F.col("doc.city.name").alias("city"),
                 F.posexplode("doc.list").alias("reading_index", "x"))
    return r.select("request_id", "fetched_at", F.col("reading_index").cast("int"), "city",
                    F.col("x.dt").alias("dt"), F.col("x.main.temp").alias("temp"),
                    F.col("x.main.humidity").alias("humidity"),
                    F.get(F.col("x.weather"), 0)["description"].alias("description"))


def user_pages(responses: DataFrame) -> DataFrame:
    """The response used for each (run, page) of the user crawl: the greatest attempt.

    Adds ``usable`` (status 200 and a parsable body), ``last`` (empty data or no
    next cursor) and the parsed ``data`` array.
    """
    u = responses.where(F.col("endpoint") == USERS_ENDPOINT).select(
        F.get_json_object("request_params", "$.run").alias("run"), "page", "attempt", "http_status",
        "fetched_at", "body")
    latest = u.groupBy("run", "page").agg(F.max_by(F.struct("attempt", "http_status", "fetched_at", "body"),
                                                   "attempt").alias("r"))
    doc = F.from_json(F.col("r.body"), USER_PAGE_SCHEMA)
    usable = (F.col("r.http_status") == 200) & parses(F.col("r.body"))
    last = (F.coalesce(F.size(doc["data"]), F.lit(0)) <= 0) | doc["next_cursor"].isNull()
    return latest.select("run", "page", F.col("r.fetched_at").alias("fetched_at"), usable.alias("usable"),
                         F.when(usable, doc["data"]).alias("data"), last.alias("last"))


def crawl_pages_read(pages: DataFrame) -> DataFrame:
    """Pages a crawler following the cursors would read, per run.

    Reading starts at page 1 and goes up one page at a time; it stops after a
    last page, and at a page that is missing or not usable. Computed with
    per-run aggregates and an anti join instead of a sequential walk.
    """
    present = pages.select("run", "page")
    candidates = (present.select("run", (F.col("page") + 1).alias("page"))
                  .unionByName(present.select("run", F.lit(1).alias("page"))))
    first_missing = (candidates.join(present, ["run", "page"], "left_anti")
                     .groupBy("run").agg(F.min("page").alias("first_missing")))
    stops = pages.groupBy("run").agg(
        F.min(F.when(~F.col("usable"), F.col("page"))).alias("first_unusable"),
        F.min(F.when(F.col("usable") & F.col("last"), F.col("page"))).alias("first_last"))
    limits = stops.join(first_missing, "run", "left").select(
        "run", F.least(F.coalesce(F.col("first_unusable") - 1, F.lit(1 << 30)),
                       F.coalesce(F.col("first_last"), F.lit(1 << 30)),
                       F.coalesce(F.col("first_missing") - 1, F.lit(1 << 30))).alias("stop"))
    return pages.join(limits, "run").where((F.col("page") >= 1) & (F.col("page") <= F.col("stop"))).drop("stop")


def crawled_users(responses: DataFrame) -> DataFrame:
    """One row per user record of the pages read: run, page, id, email, name, active, city, tier."""
    read = crawl_pages_read(user_pages(responses))
    rec = read.select("run", "page", "fetched_at", F.explode("data").alias("u"))
    return rec.select("run", F.col("page").cast("int"), "fetched_at", F.col("u.id").alias("id"),
                      F.col("u.email").alias("email"), F.col("u.name").alias("name"),
                      F.col("u.active").alias("active"), F.col("u.profile.city").alias("city"),
                      F.col("u.profile.tier").alias("tier"))


def successful_user_records(responses: DataFrame) -> DataFrame:
    """User records inside every '/v1/users' response with status 200 and a parsable body."""
    ok = responses.where((F.col("endpoint") == USERS_ENDPOINT) & (F.col("http_status") == 200)
                         & parses(F.col("body")))
    rec = ok.select("request_id", "fetched_at", F.explode(F.from_json("body", USER_PAGE_SCHEMA)["data"]).alias("u"))
    return rec.select("request_id", "fetched_at", "u.id", "u.email", "u.name", "u.active",
                      F.col("u.profile.city").alias("city"), F.col("u.profile.tier").alias("tier"))


RESPONSE_SCHEMA = ("request_id BIGINT, endpoint STRING, request_params STRING, page INT, attempt INT, "
                   "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING")


def _crawl(fetch, endpoint: str, limit: int, max_retries: int, delay: float):
    import datetime as _dt
    import json as _json
    import time as _time

    import pandas as _pd

    def retryable(status: int) -> bool:
        return status == 429 or 500 <= status <= 599

    def run(batches):
        for pdf in batches:
            out = []
            for run_id in pdf["run"]:
                cursor, page = None, 1
                while True:
                    params = {"run": run_id, "cursor": cursor, "limit": limit}
                    body, status = None, None
                    for attempt in range(1, max_retries + 2):
                        try:
                            status, body = fetch(endpoint, params)
                        except OSError as exc:
                            status, body = 599, str(exc)
                        out.append((None, endpoint, _json.dumps(params), page, attempt,
                                    _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), status, body))
                        if not retryable(status) or attempt > max_retries:
                            break
                        _time.sleep(2 * attempt * delay)
                    if status != 200:
                        break
                    try:
                        doc = _json.loads(body)
                    except ValueError:
                        break
                    data = doc.get("data") or []
                    cursor = doc.get("next_cursor")
                    if not data or cursor is None:
                        break
                    page += 1
            yield _pd.DataFrame(out, columns=["request_id", "endpoint", "request_params", "page", "attempt",
                                              "fetched_at", "http_status", "body"])
    return run


def crawl_users(runs: DataFrame, fetch, endpoint: str = USERS_ENDPOINT, limit: int = 25,
                max_retries: int = 3, delay: float = 1.0) -> DataFrame:
    """Fetch the paged user API for every crawl in ``runs`` (a column ``run``).

    ``fetch(endpoint, params) -> (status, body)`` is the HTTP call, injected so
    the crawler runs with any client. Throttling (429) and server errors (5xx)
    are retried after ``2 * attempt * delay`` seconds; other statuses are not.
    Pages follow the cursor one after another within a crawl, so crawls are the
    unit of parallelism (one task handles its crawls). The result has the shape
    of stored responses, with ``request_id`` numbered afterwards.
    """
    fetched = runs.select("run").mapInPandas(_crawl(fetch, endpoint, limit, max_retries, delay),
                                             RESPONSE_SCHEMA)
    run_id = F.get_json_object("request_params", "$.run")
    return fetched.withColumn("request_id", F.xxhash64(run_id, F.col("page"), F.col("attempt")))
