"""Validation, quality-metric and repair jobs.

Rules are evaluated together in one aggregate per table; per-column metrics
are computed in one pass and turned into long form afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text as T
from larder.operators.dedupe import latest_per_key
from larder.operators.quantiles import exact_group_quantiles
from larder.operators.stats import column_null_stats
from larder.operators.validate import (email_rule, not_null_rule, phone_rule, range_rule, rule, unique_rule,
                                       validation_report, with_key_counts)
from larder.plans.files import SALES_LINES_CTE
from larder.plans.inputs import (CURRENT_CUSTOMERS_AGE_CTE, CUSTOMER_VERSION_WITH_AGE, DEFAULT_AS_OF,
                                 LATEST_ORDERS_CTE, as_timestamp, latest_orders)
from larder.plans.transforms import ORDER_STATUSES
from larder.sources.landing import SALES_FIELDS, parse_lines
from larder.sources.tables import read_table

# Cities the business rules accept.
KNOWN_CITIES = ["Northgate", "Riverton", "Lakemont", "Starograd", "Halvik"]
STRUCTURE_COLUMNS = ["customer_id", "email", "first_name", "age", "city", "phone"]
# Duck-typed forms of the email and phone shapes (RE2 has no Unicode \w).
_EMAIL_RE2 = T.EMAIL_PATTERN_RE2
_PHONE_RE2 = r"\+7[0-9]{10}"
REPORT_COLUMNS = ["level", "rule", "valid_count", "invalid_count", "pass_rate", "status"]


def _rate(n, d):
    return F.when(d > 0, n / d).otherwise(F.lit(0.0))


# --- multilevel validation ---------------------------------------------------------

def multilevel_report(df: DataFrame, cities=KNOWN_CITIES) -> DataFrame:
    """Structure, domain and business validation of a customer extract, with an
    overall score (0.3 structure + 0.4 domain + 0.3 business) and verdict. No row passes
    a rule on a column that the extract lacks."""
    structure_ok = all(c in df.columns for c in STRUCTURE_COLUMNS)
    keyed = with_key_counts(df, ["customer_id"]) if "customer_id" in df.columns else df
    domain = {
        "valid_email": email_rule("email"),
        "valid_phone": phone_rule("phone"),
        "valid_age_range": range_rule("age", 0, 120),
        "required_fields": not_null_rule(["customer_id", "email", "first_name"]),
        "unique_id": unique_rule(),
    }
    business = {
        "adult": rule(F.col("age").isNull() | (F.col("age") >= 18)),
        "known_city": rule(F.col("city").isNull() | F.col("city").isin(list(cities))),
        "valid_email": email_rule("email"),
    }
    needed = {"valid_email": ["email"], "valid_phone": ["phone"], "valid_age_range": ["age"], "unique_id": ["customer_id"],
              "required_fields": ["customer_id", "email", "first_name"], "adult": ["age"], "known_city": ["city"]}
    for rules in (domain, business):
        rules.update({name: F.lit(False) for name in rules if not set(needed[name]) <= set(df.columns)})
    d = validation_report(keyed, domain, "domain")
    b = validation_report(keyed, business, "business")
    rows = keyed.agg(F.count(F.lit(1)).alias("n"))
    s = rows.select(F.lit("structure").alias("level"), F.lit("all").alias("rule"),
                    (F.col("n") if structure_ok else F.lit(0).cast("bigint")).alias("valid_count"),
                    (F.lit(0).cast("bigint") if structure_ok else F.col("n")).alias("invalid_count"),
                    F.lit(1.0 if structure_ok else 0.0).alias("pass_rate"))
    levels = s.unionByName(d).unionByName(b)
    dr = F.max(F.when((F.col("level") == "domain") & (F.col("rule") == "all"), F.col("pass_rate")))
    br = F.max(F.when((F.col("level") == "business") & (F.col("rule") == "all"), F.col("pass_rate")))
    overall = levels.agg(dr.alias("dr"), br.alias("br")).select(
        F.lit("overall").alias("level"), F.lit("score").alias("rule"),
        F.lit(None).cast("bigint").alias("valid_count"), F.lit(None).cast("bigint").alias("invalid_count"),
        (F.lit(0.3 * (1.0 if structure_ok else 0.0)) + 0.4 * F.col("dr") + 0.3 * F.col("br")).alias("pass_rate"),
        F.when(F.lit(structure_ok) & (F.col("dr") > 0.8) & (F.col("br") > 0.8), "PASSED")
        .otherwise("FAILED").alias("status"))
    return levels.withColumn("status", F.lit(None).cast("string")).unionByName(overall).select(*REPORT_COLUMNS)


def multilevel_validation(spark: SparkSession, base: str) -> DataFrame:
    """Validation report of the customer extract on three levels with a verdict."""
    return multilevel_report(read_table(spark, base, "customer_extracts"))


_CITY_LIST = ", ".join(f"'{c}'" for c in KNOWN_CITIES)
MULTILEVEL_VALIDATION_SQL = f"""
WITH k AS (SELECT customer_id, count(*) AS n FROM customer_extracts GROUP BY customer_id),
r AS (SELECT
  coalesce(regexp_full_match(email, '{_EMAIL_RE2}'), false) AS valid_email,
  coalesce(regexp_full_match(phone, '{_PHONE_RE2}'), false) AS valid_phone,
  coalesce(age >= 0 AND age <= 120, false) AS valid_age_range,
  c.customer_id IS NOT NULL AND email IS NOT NULL AND first_name IS NOT NULL AS required_fields,
  coalesce(k.n = 1, false) AS unique_id,
  coalesce(age IS NULL OR age >= 18, false) AS adult,
  coalesce(city IS NULL OR city IN ({_CITY_LIST}), false) AS known_city
  FROM customer_extracts c LEFT JOIN k ON c.customer_id IS NOT DISTINCT FROM k.customer_id),
a AS (SELECT count(*) AS n,
  count_if(valid_email) AS e, count_if(valid_phone) AS p, count_if(valid_age_range) AS ar,
  count_if(required_fields) AS rf, count_if(unique_id) AS u,
  count_if(valid_email AND valid_phone AND valid_age_range AND required_fields AND unique_id) AS dall,
  count_if(adult) AS ad, count_if(known_city) AS kc, count_if(adult AND known_city AND valid_email) AS ball FROM r),
l AS (
  SELECT 'structure' AS level, 'all' AS rule, n AS v, n FROM a
  UNION ALL SELECT 'domain', 'valid_email', e, n FROM a UNION ALL SELECT 'domain', 'valid_phone', p, n FROM a
  UNION ALL SELECT 'domain', 'valid_age_range', ar, n FROM a UNION ALL SELECT 'domain', 'required_fields', rf, n FROM a
  UNION ALL SELECT 'domain', 'unique_id', u, n FROM a UNION ALL SELECT 'domain', 'all', dall, n FROM a
  UNION ALL SELECT 'business', 'adult', ad, n FROM a UNION ALL SELECT 'business', 'known_city', kc, n FROM a
  UNION ALL SELECT 'business', 'valid_email', e, n FROM a UNION ALL SELECT 'business', 'all', ball, n FROM a),
l2 AS (SELECT level, rule, v AS valid_count, n - v AS invalid_count,
         CASE WHEN n > 0 THEN v / n ELSE 0.0 END AS pass_rate, NULL::VARCHAR AS status FROM l)
SELECT * FROM l2
UNION ALL
SELECT 'overall', 'score', NULL, NULL, 0.3 + 0.4 * d.pass_rate + 0.3 * b.pass_rate,
       CASE WHEN d.pass_rate > 0.8 AND b.pass_rate > 0.8 THEN 'PASSED' ELSE 'FAILED' END
FROM l2 d, l2 b WHERE d.level = 'domain' AND d.rule = 'all' AND b.level = 'business' AND b.rule = 'all'
"""


# --- weighted quality score -----------------------------------------------------------

QUALITY_COLUMNS = ["customer_id", "email", "phone", "age", "city"]


def weighted_quality(df: DataFrame, columns=QUALITY_COLUMNS, key: str = "customer_id",
                     weights=(0.4, 0.3, 0.3)) -> DataFrame:
    """completeness, key uniqueness and rule validity, weighted, with per-record score spread."""
    rules = [email_rule("email"), range_rule("age", 0, 120)]
    filled = sum(F.col(c).isNotNull().cast("double") for c in columns) / len(columns)
    passed = sum(r.cast("double") for r in rules) / len(rules)
    rec = 50.0 * (filled + passed)
    n = F.count(F.lit(1))
    one = df.agg(
        n.alias("n"),
        *[F.count(c).alias(f"nn_{c}") for c in columns],
        F.count_distinct(key).alias("nk"),
        *[F.count_if(r).alias(f"ok{i}") for i, r in enumerate(rules)],
        F.avg(rec).alias("record_mean"), F.min(rec).alias("record_min"), F.max(rec).alias("record_max"))
    completeness = sum(_rate(F.col(f"nn_{c}"), F.col("n")) for c in columns) / len(columns)
    validity = sum(_rate(F.col(f"ok{i}"), F.col("n")) for i in range(len(rules))) / len(rules)
    uniqueness = _rate(F.col("nk"), F.col("n"))
    w1, w2, w3 = weights
    out = one.select(completeness.alias("completeness"), uniqueness.alias("uniqueness"),
                     validity.alias("validity"), "record_mean", "record_min", "record_max")
    out = out.withColumn("quality_score", w1 * F.col("completeness") + w2 * F.col("uniqueness")
                         + w3 * F.col("validity"))
    grade = F.when(F.col("quality_score") >= 0.9, "GOOD").when(F.col("quality_score") >= 0.7, "WARN").otherwise("BAD")
    return out.select("completeness", "uniqueness", "validity", "quality_score", "record_mean", "record_min",
                      "record_max", grade.alias("grade"))


def weighted_quality_score(spark: SparkSession, base: str) -> DataFrame:
    """Weighted quality score of the customer extract."""
    return weighted_quality(read_table(spark, base, "customer_extracts"))


WEIGHTED_QUALITY_SQL = f"""
WITH r AS (SELECT *, coalesce(regexp_full_match(email, '{_EMAIL_RE2}'), false) AS ve,
                  coalesce(age >= 0 AND age <= 120, false) AS va FROM customer_extracts),
a AS (SELECT count(*) AS n, count(customer_id) AS c1, count(email) AS c2, count(phone) AS c3, count(age) AS c4,
        count(city) AS c5, count(DISTINCT customer_id) AS nk, count_if(ve) AS o1, count_if(va) AS o2,
        avg(50.0 * (((customer_id IS NOT NULL)::INT + (email IS NOT NULL)::INT + (phone IS NOT NULL)::INT
              + (age IS NOT NULL)::INT + (city IS NOT NULL)::INT) / 5.0 + (ve::INT + va::INT) / 2.0)) AS record_mean,
        min(50.0 * (((customer_id IS NOT NULL)::INT + (email IS NOT NULL)::INT + (phone IS NOT NULL)::INT
              + (age IS NOT NULL)::INT + (city IS NOT NULL)::INT) / 5.0 + (ve::INT + va::INT) / 2.0)) AS record_min,
        max(50.0 * (((customer_id IS NOT NULL)::INT + (email IS NOT NULL)::INT + (phone IS NOT NULL)::INT
              + (age IS NOT NULL)::INT + (city IS NOT NULL)::INT) / 5.0 + (ve::INT + va::INT) / 2.0)) AS record_max
      FROM r),
b AS (SELECT CASE WHEN n > 0 THEN (c1 + c2 + c3 + c4 + c5) / (5.0 * n) ELSE 0.0 END AS completeness,
        CASE WHEN n > 0 THEN nk / n ELSE 0.0 END AS uniqueness,
        CASE WHEN n > 0 THEN (o1 / n + o2 / n) / 2.0 ELSE 0.0 END AS validity, record_mean, record_min, record_max
      FROM a)
SELECT completeness, uniqueness, validity, 0.4 * completeness + 0.3 * uniqueness + 0.3 * validity AS quality_score,
       record_mean::DOUBLE AS record_mean, record_min::DOUBLE AS record_min, record_max::DOUBLE AS record_max,
       CASE WHEN 0.4 * completeness + 0.3 * uniqueness + 0.3 * validity >= 0.9 THEN 'GOOD'
            WHEN 0.4 * completeness + 0.3 * uniqueness + 0.3 * validity >= 0.7 THEN 'WARN' ELSE 'BAD' END AS grade
FROM b
"""


# --- error classification and repair ------------------------------------------------------

def classify_and_repair(customers: DataFrame) -> DataFrame:
    """Classify email and age errors of current customer rows, fix the fixable
    ones and give each row a state: clean, fixed or quarantined.

    Adds ``state``, ``errors`` (sorted), ``fixes`` (columns changed, sorted) and
    the original values as ``email_before`` / ``age_before``.
    """
    med = customers.agg(F.percentile("age", 0.5).alias("_med"))
    df = customers.crossJoin(F.broadcast(med))
    email, age = F.col("email"), F.col("age")
    valid0 = email_rule("email")
    has_at = F.coalesce(email.contains("@"), F.lit(False))
    email_format = ~valid0 & has_at
    email_fixed = F.when(email_format, F.lower(T.strip_ws(email))).otherwise(email)
    valid1 = rule(T.full_match(email_fixed, T.EMAIL_PATTERN))
    email_invalid = (~valid0 & ~has_at) | (email_format & ~valid1)
    age_outlier = age.isNotNull() & ((age < 0) | (age > 120))
    age_missing = age.isNull()
    errors = F.array_sort(F.array_compact(F.array(
        F.when(email_format, F.lit("email_format")), F.when(email_invalid, F.lit("email_invalid")),
        F.when(age_outlier, F.lit("age_outlier")), F.when(age_missing, F.lit("age_missing")))))
    unfixable = email_invalid | age_outlier
    state = F.when(F.size(errors) == 0, "clean").when(unfixable, "quarantined").otherwise("fixed")
    df = df.withColumns({"errors": errors, "state": state, "email_before": email,
                         "age_before": age.cast("double"), "_email_fixed": email_fixed})
    is_fixed = F.col("state") == "fixed"
    new_email = F.when(is_fixed, F.col("_email_fixed")).otherwise(F.col("email_before"))
    new_age = F.when(is_fixed & age_missing, F.col("_med")).otherwise(F.col("age_before"))
    fixes = F.array_sort(F.array_compact(F.array(
        F.when(is_fixed & age_missing & F.col("_med").isNotNull(), F.lit("age")),
        F.when(is_fixed & ~F.col("email_before").eqNullSafe(new_email), F.lit("email")))))
    return df.withColumns({"email": new_email, "age": new_age, "fixes": fixes}).drop("_med", "_email_fixed")


def customer_error_repair(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: state, errors, fixes and the repaired email and age."""
    cur = latest_per_key(read_table(spark, base, "customer_extracts"), ["customer_id"], CUSTOMER_VERSION_WITH_AGE)
    return classify_and_repair(cur).select("customer_id", "state", "errors", "fixes", "email", "age")


def write_repair_outputs(repaired: DataFrame, root: str, run_date: dt.date) -> dict:
    """Write clean and fixed rows to ``root/clean``, quarantined rows to
    ``root/quarantine/run_date=<d>`` and an audit log of every classified row."""
    repaired = repaired.persist()
    keep = repaired.where(F.col("state") != "quarantined").drop("errors", "fixes", "state", "email_before",
                                                               "age_before")
    keep.write.mode("overwrite").parquet(f"{root}/clean")
    (repaired.where(F.col("state") == "quarantined")
     .write.mode("overwrite").parquet(f"{root}/quarantine/run_date={run_date.isoformat()}"))
    (repaired.select("customer_id", F.lit(run_date).alias("run_date"), "state", "errors", "fixes",
                     F.struct(F.col("email_before").alias("email"), F.col("age_before").alias("age")).alias("old"),
                     F.struct("email", "age").alias("new"))
     .write.mode("overwrite").parquet(f"{root}/audit/run_date={run_date.isoformat()}"))
    counts = {r["state"]: r["n"] for r in repaired.groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect()}
    repaired.unpersist()
    return counts


CUSTOMER_REPAIR_SQL = f"""
WITH {CURRENT_CUSTOMERS_AGE_CTE},
m AS (SELECT quantile_cont(age::DOUBLE, 0.5) AS med FROM current_customers),
c AS (SELECT cc.*, m.med,
        coalesce(regexp_full_match(email, '{_EMAIL_RE2}'), false) AS v0,
        coalesce(contains(email, '@'), false) AS has_at FROM current_customers cc, m),
c2 AS (SELECT *, NOT v0 AND has_at AS e_format,
        CASE WHEN NOT v0 AND has_at THEN lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) ELSE email END AS e_fixed
       FROM c),
c3 AS (SELECT *, (NOT v0 AND NOT has_at) OR (e_format AND NOT coalesce(regexp_full_match(e_fixed, '{_EMAIL_RE2}'), false))
          AS e_invalid, age IS NOT NULL AND (age < 0 OR age > 120) AS a_out, age IS NULL AS a_miss FROM c2),
c4 AS (SELECT *, list_sort(list_filter([CASE WHEN e_format THEN 'email_format' END,
          CASE WHEN e_invalid THEN 'email_invalid' END, CASE WHEN a_out THEN 'age_outlier' END,
          CASE WHEN a_miss THEN 'age_missing' END], lambda x: x IS NOT NULL)) AS errors FROM c3),
c5 AS (SELECT *, CASE WHEN len(errors) = 0 THEN 'clean' WHEN e_invalid OR a_out THEN 'quarantined' ELSE 'fixed' END
          AS state FROM c4)
SELECT customer_id, state, errors,
  list_sort(list_filter([CASE WHEN state = 'fixed' AND a_miss AND med IS NOT NULL THEN 'age' END,
     CASE WHEN state = 'fixed' AND email IS DISTINCT FROM e_fixed THEN 'email' END], lambda x: x IS NOT NULL)) AS fixes,
  CASE WHEN state = 'fixed' THEN e_fixed ELSE email END AS email,
  CASE WHEN state = 'fixed' AND a_miss THEN med ELSE age::DOUBLE END AS age
FROM c5
"""


# --- order rules ----------------------------------------------------------------------

def validate_order_dates(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per order row: not dated in the future, and not delivered before ordered."""
    o = read_table(spark, base, "shop_orders")
    not_future = rule(F.col("order_date") <= as_timestamp(as_of))
    delivery_ok = F.col("delivery_date").isNull() | rule(F.col("delivery_date") >= F.to_date("order_date"))
    return o.select("order_id", "updated_at", not_future.alias("not_future"), delivery_ok.alias("delivery_ok"))


ORDER_DATE_FLAGS_SQL = f"""
SELECT order_id, updated_at, coalesce(order_date <= TIMESTAMP '{DEFAULT_AS_OF}', false) AS not_future,
       delivery_date IS NULL OR coalesce(delivery_date >= order_date::DATE, false) AS delivery_ok
FROM shop_orders
"""


def validate_orders_split(spark: SparkSession, base: str) -> DataFrame:
    """Latest orders flagged valid or invalid by amount range and allowed status."""
    o = latest_orders(spark, base)
    amt = F.col("total_amount")
    bad_amount = amt.isNull() | (amt < 0) | (amt > 1_000_000)
    bad_status = ~rule(F.col("status").isin(ORDER_STATUSES))
    errors = F.array_sort(F.array_compact(F.array(F.when(bad_amount, F.lit("invalid_amount")),
                                                  F.when(bad_status, F.lit("invalid_status")))))
    return o.select("order_id", "total_amount", "status", (F.size(errors) == 0).alias("is_valid"),
                    errors.alias("errors"))


def write_order_split(checked: DataFrame, root: str) -> None:
    """Valid and invalid orders to separate outputs, from one persisted evaluation."""
    checked = checked.persist()
    checked.where("is_valid").drop("errors").write.mode("overwrite").parquet(f"{root}/valid")
    checked.where("NOT is_valid").write.mode("overwrite").parquet(f"{root}/invalid")
    checked.unpersist()


_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
ORDER_VALIDITY_SQL = f"""
WITH {LATEST_ORDERS_CTE},
e AS (SELECT order_id, total_amount, status,
  list_filter([CASE WHEN total_amount IS NULL OR total_amount < 0 OR total_amount > 1000000 THEN 'invalid_amount' END,
               CASE WHEN NOT coalesce(status IN ({_STATUS_LIST}), false) THEN 'invalid_status' END],
              lambda x: x IS NOT NULL) AS errors FROM latest_orders)
SELECT order_id, total_amount, status, len(errors) = 0 AS is_valid, errors FROM e
"""


# --- metrics ----------------------------------------------------------------------------

FORMAT_CHECKS = [("phone", r"^\+7\d{10}"), ("email", r"^[\w.-]+@[\w.-]+\.\w+"),
                 ("registration_date", r"^\d{4}-\d{2}-\d{2}")]


def format_consistency_report(df: DataFrame, checks=FORMAT_CHECKS) -> DataFrame:
    """Share of values whose text matches a format from its start, per check; one pass."""
    one = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(rule(T.prefix_match(c, p))).alias(f"_m{i}") for i, (c, p) in enumerate(checks)])
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("pattern"),
                                         F.col(f"_m{i}").alias("matching")) for i, (c, p) in enumerate(checks)]))
    return one.select(items.alias("x"), "_n").select(
        "x.column_name", "x.pattern", "x.matching", F.col("_n").alias("total"),
        _rate(F.col("x.matching"), F.col("_n")).alias("consistency"))


def format_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Format consistency of phone, email and registration date of the customer extract."""
    return format_consistency_report(read_table(spark, base, "customer_extracts"))


FORMAT_CONSISTENCY_SQL = f"""
WITH a AS (SELECT count(*) AS n,
  count_if(coalesce(regexp_matches(phone, '^\\+7[0-9]{{10}}'), false)) AS m0,
  count_if(coalesce(regexp_matches(email, '^{_EMAIL_RE2}'), false)) AS m1,
  count_if(coalesce(regexp_matches(registration_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)) AS m2
  FROM customer_extracts)
SELECT 'phone' AS column_name, '^\\+7\\d{{10}}' AS pattern, m0 AS matching, n AS total,
       CASE WHEN n > 0 THEN m0 / n ELSE 0.0 END AS consistency FROM a
UNION ALL SELECT 'email', '^[\\w.-]+@[\\w.-]+\\.\\w+', m1, n, CASE WHEN n > 0 THEN m1 / n ELSE 0.0 END FROM a
UNION ALL SELECT 'registration_date', '^\\d{{4}}-\\d{{2}}-\\d{{2}}', m2, n, CASE WHEN n > 0 THEN m2 / n ELSE 0.0 END FROM a
"""


def quality_report_of(df: DataFrame, pass_rate: float | None = None) -> DataFrame:
    """Long-form quality report: rows, columns, duplicate rows, completeness and
    score for the table; NULL count and completeness per column."""
    cols = df.columns
    nulls = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    distinct = df.dropDuplicates().agg(F.count(F.lit(1)).alias("_d"))
    one = nulls.crossJoin(distinct)
    n = F.col("_n").cast("double")
    comp = [F.when(n > 0, 1 - F.col(f"_z{i}") / n).otherwise(F.lit(0.0)) for i in range(len(cols))]
    completeness = sum(comp) / len(cols)
    dup = (F.col("_n") - F.col("_d")).cast("double")
    parts = [completeness, F.when(n > 0, 1 - dup / n).otherwise(F.lit(0.0))]
    if pass_rate is not None:
        parts.append(F.lit(float(pass_rate)))
    score = sum(parts) / len(parts)
    null_str = F.lit(None).cast("string")

    def item(metric, column, value):
        return F.struct(F.lit(metric).alias("metric"), column.alias("column_name"),
                        value.cast("double").alias("value"))

    items = [item("rows", null_str, n), item("columns", null_str, F.lit(float(len(cols)))),
             item("duplicate_rows", null_str, dup), item("completeness", null_str, completeness),
             item("score", null_str, score)]
    for i, c in enumerate(cols):
        items.append(item("null_count", F.lit(c), F.col(f"_z{i}")))
        items.append(item("completeness", F.lit(c), comp[i]))
    return one.select(F.explode(F.array(*items)).alias("x")).select("x.*")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality report of the customer extract."""
    return quality_report_of(read_table(spark, base, "customer_extracts"))


_CE_COLS = ["customer_id", "first_name", "last_name", "email", "phone", "age", "gender", "city", "country",
            "registration_date", "last_updated"]
QUALITY_REPORT_SQL = """
WITH a AS (SELECT count(*) AS n, """ + ", ".join(f"count_if({c} IS NULL) AS z_{c}" for c in _CE_COLS) + """
           FROM customer_extracts),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM customer_extracts)),
c AS (SELECT a.*, d.d, (""" + " + ".join(f"CASE WHEN n > 0 THEN 1 - z_{c} / n ELSE 0.0 END" for c in _CE_COLS) + \
    f""") / {len(_CE_COLS)} AS comp FROM a, d)
SELECT 'rows' AS metric, NULL::VARCHAR AS column_name, n::DOUBLE AS value FROM c
UNION ALL SELECT 'columns', NULL, {len(_CE_COLS)}.0 FROM c
UNION ALL SELECT 'duplicate_rows', NULL, (n - d)::DOUBLE FROM c
UNION ALL SELECT 'completeness', NULL, comp FROM c
UNION ALL SELECT 'score', NULL, (comp + CASE WHEN n > 0 THEN 1 - (n - d) / n ELSE 0.0 END) / 2 FROM c
""" + "\n".join(f"UNION ALL SELECT 'null_count', '{c}', z_{c}::DOUBLE FROM c\n"
                f"UNION ALL SELECT 'completeness', '{c}', CASE WHEN n > 0 THEN 1 - z_{c} / n ELSE 0.0 END FROM c"
                for c in _CE_COLS)


def data_profile_of(df: DataFrame, top: int = 5) -> DataFrame:
    """Per column: type, non-NULL, missing and distinct counts; numeric statistics
    for integer and decimal columns; the most frequent values of text columns.

    The table is unpivoted to (column, value) once, so every statistic is a
    grouped aggregate keyed by column instead of one distinct count per column.
    """
    from pyspark.sql import Window
    from pyspark.sql import types as TT
    numeric = {f.name for f in df.schema.fields
               if isinstance(f.dataType, (TT.IntegralType, TT.DecimalType))}
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, TT.StringType)}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("s"),
                 (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("x"))
        for c in df.columns])).alias("v")).select("v.*")
    stats = long.groupBy("column_name").agg(
        F.count("s").alias("non_null"), F.count_if(F.col("s").isNull()).alias("missing"),
        F.count_distinct("s").alias("distinct"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    # Medians from distributed ranks: a column's values never sit in one buffer.
    medians = exact_group_quantiles(long, ["column_name"], "x", [0.5], prefix="median")
    stats = stats.join(medians.withColumnRenamed("median0", "median"), "column_name", "left")
    counts = (long.where(F.col("column_name").isin(sorted(text)) & F.col("s").isNotNull())
              .groupBy("column_name", "s").agg(F.count(F.lit(1)).alias("n")))
    # Top values in two steps: the top per (column, hash slice of the values),
    # then the top of those slices' survivors, so a column with very many
    # distinct values is never sorted in one task. Exact: the overall top
    # values are among the top values of their slices.
    slices = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    by_count = [F.col("n").desc(), F.col("s").asc()]
    ws = Window.partitionBy("column_name", F.pmod(F.xxhash64("s"), F.lit(slices))).orderBy(*by_count)
    survivors = counts.withColumn("r", F.row_number().over(ws)).where(F.col("r") <= top).drop("r")
    w = Window.partitionBy("column_name").orderBy(*by_count)
    tops = (survivors.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
            .groupBy("column_name").agg(F.array_sort(F.collect_list(F.struct("r", "s"))).alias("t"))
            .select("column_name", F.transform("t", lambda e: e["s"]).alias("top_values")))
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name STRING, data_type STRING")
    out = stats.join(F.broadcast(types), "column_name").join(tops, "column_name", "left")
    top_values = F.when(F.col("column_name").isin(sorted(text)),
                        F.coalesce("top_values", F.array().cast("array<string>")))
    return out.select("column_name", "data_type", "non_null", "missing", "distinct", "mean", "std", "min", "max",
                      "median", top_values.alias("top_values"))


def data_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every column of the product catalog."""
    return data_profile_of(read_table(spark, base, "products"))


_PRODUCT_TYPES = [("product_id", "bigint", True, False), ("product_name", "string", False, True),
                  ("category", "string", False, True), ("subcategory", "string", False, True),
                  ("price", "decimal(10,2)", True, False), ("cost", "decimal(10,2)", True, False),
                  ("stock", "int", True, False), ("supplier_id", "string", False, True),
                  ("in_stock", "boolean", False, False), ("updated_at", "timestamp_ntz", False, False)]


def _profile_sql(c, t, num, txt):
    x = f"{c}::DOUBLE" if num else "NULL::DOUBLE"
    top = (f"(SELECT list(v ORDER BY n DESC, v ASC) FROM (SELECT {c}::VARCHAR AS v, count(*) AS n FROM products "
           f"WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 5))") if txt else "NULL::VARCHAR[]"
    top = f"coalesce({top}, []::VARCHAR[])" if txt else top
    return (f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count_if({c} IS NULL) AS missing,"
            f" count(DISTINCT {c}::VARCHAR) AS distinct, avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min,"
            f" max({x}) AS max, quantile_cont({x}, 0.5) AS median, {top} AS top_values FROM products")


DATA_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(*p) for p in _PRODUCT_TYPES)


def parsed_sales_quality(lines: DataFrame) -> DataFrame:
    """Percent completeness, uniqueness, valid emails and positive prices of parsed sales rows."""
    rows = parse_lines(lines).where(F.col("_ok")).select(*SALES_FIELDS)
    price = F.col("price").try_cast("decimal(12,2)")
    nulls = sum(F.col(c).isNull().cast("bigint") for c in SALES_FIELDS)
    one = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_cells"),
                   F.count_distinct("transaction_id").alias("_ids"),
                   F.count_if(email_rule("email")).alias("_emails"), F.count_if(price > 0).alias("_pos"))
    d = rows.dropDuplicates().agg(F.count(F.lit(1)).alias("_d"))
    one = one.crossJoin(d)
    n = F.col("rows")
    pct = lambda x: F.when(n > 0, 100.0 * x / n).otherwise(F.lit(0.0))
    cells = n * len(SALES_FIELDS)
    return one.select(
        "rows", F.when(n > 0, 100.0 * (cells - F.coalesce("null_cells", F.lit(0))) / cells).otherwise(0.0)
        .alias("completeness_pct"),
        pct(F.col("_ids")).alias("uniqueness_pct"), pct(F.col("_emails")).alias("valid_email_pct"),
        pct(F.col("_pos")).alias("positive_price_pct"), (n - F.col("_d")).alias("duplicate_rows"),
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"))


def assess_data_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality percentages of the rows parsed from dropped sales files."""
    return parsed_sales_quality(read_table(spark, base, "landing_lines"))


_NULLS = " + ".join(f"({c} IS NULL)::INT" for c in SALES_FIELDS)
SALES_QUALITY_SQL = f"""
WITH {SALES_LINES_CTE},
r AS (SELECT {", ".join(SALES_FIELDS)} FROM raw_sales WHERE ok),
a AS (SELECT count(*) AS rows, coalesce(sum({_NULLS}), 0) AS null_cells, count(DISTINCT transaction_id) AS ids,
        count_if(coalesce(regexp_full_match(email, '{_EMAIL_RE2}'), false)) AS emails,
        count_if(try_cast(price AS DECIMAL(12,2)) > 0) AS pos FROM r),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM r))
SELECT rows,
  CASE WHEN rows > 0 THEN 100.0 * (rows * 8 - null_cells) / (rows * 8) ELSE 0.0 END AS completeness_pct,
  CASE WHEN rows > 0 THEN 100.0 * ids / rows ELSE 0.0 END AS uniqueness_pct,
  CASE WHEN rows > 0 THEN 100.0 * emails / rows ELSE 0.0 END AS valid_email_pct,
  CASE WHEN rows > 0 THEN 100.0 * pos / rows ELSE 0.0 END AS positive_price_pct,
  rows - d AS duplicate_rows, null_cells::BIGINT AS null_cells
FROM a, d
"""


def extraction_stats(spark: SparkSession, base: str) -> DataFrame:
    """Row count and per-column type and NULL count of the site event batch."""
    return column_null_stats(read_table(spark, base, "site_events"))


_SE_TYPES = [("event_id", "string"), ("user_id", "bigint"), ("event_type", "string"), ("event_date", "string"),
             ("event_timestamp", "timestamp_ntz"), ("page", "string"), ("session_id", "string"),
             ("product_id", "bigint"), ("view_duration_seconds", "int"),
             ("metadata", "struct<browser:string,device:string,country:string>"), ("created_at", "timestamp_ntz")]
EXTRACTION_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count_if({c} IS NULL) AS null_count, count(*) AS rows "
    f"FROM site_events" for c, t in _SE_TYPES)


# --- history and freshness -------------------------------------------------------------

def source_quality_row(df: DataFrame, source: str) -> DataFrame:
    """One row of counts and rates for a source table."""
    cols = df.columns
    nulls = sum(F.col(c).isNull().cast("bigint") for c in cols)
    one = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells"),
                 F.count_distinct(cols[0]).alias("_k"))
    one = one.crossJoin(df.dropDuplicates().agg(F.count(F.lit(1)).alias("_d")))
    n = F.col("rows")
    return one.select(
        F.lit(source).alias("source"), "rows", F.col("null_cells").cast("bigint").alias("null_cells"),
        (n - F.col("_d")).alias("duplicate_rows"), (n - F.col("_k")).alias("key_duplicates"),
        F.when(n > 0, 1 - F.col("null_cells") / (n * len(cols))).otherwise(0.0).alias("completeness"),
        F.when(n > 0, F.col("_k") / n).otherwise(0.0).alias("uniqueness"))


HISTORY_SOURCES = ["customer_extracts", "shop_orders", "products"]


def quality_history_append(spark: SparkSession, base: str, run_date: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """This run's rows of the quality history: one per source table."""
    out = None
    for s in HISTORY_SOURCES:
        r = source_quality_row(read_table(spark, base, s), s)
        out = r if out is None else out.unionByName(r)
    return out.select(F.lit(run_date).alias("run_date"), *out.columns)


def append_quality_history(rows: DataFrame, history_path: str) -> None:
    """Append a run to the history table; a rerun for the same run_date replaces its rows."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(history_path))


def _history_sql(t, cols):
    nulls = " + ".join(f"({c} IS NULL)::INT" for c in cols)
    return (f"SELECT DATE '{DEFAULT_AS_OF.date()}' AS run_date, '{t}' AS source, count(*) AS rows, "
            f"coalesce(sum({nulls}), 0)::BIGINT AS null_cells, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
            f"count(*) - count(DISTINCT {cols[0]}) AS key_duplicates, "
            f"CASE WHEN count(*) > 0 THEN 1 - coalesce(sum({nulls}), 0) / (count(*) * {len(cols)}) ELSE 0.0 END "
            f"AS completeness, CASE WHEN count(*) > 0 THEN count(DISTINCT {cols[0]}) / count(*) ELSE 0.0 END "
            f"AS uniqueness FROM {t}")


_ORDER_COLS = ["order_id", "customer_id", "order_date", "total_amount", "status", "payment_method",
               "shipping_address", "delivery_date", "created_at", "updated_at"]
_PRODUCT_COLS = [p[0] for p in _PRODUCT_TYPES]
QUALITY_HISTORY_SQL = "\nUNION ALL\n".join([_history_sql("customer_extracts", _CE_COLS),
                                            _history_sql("shop_orders", _ORDER_COLS),
                                            _history_sql("products", _PRODUCT_COLS)])

FRESHNESS_SOURCES = [("customer_extracts", "last_updated"), ("shop_orders", "updated_at"),
                     ("site_events", "created_at"), ("payment_docs", "exported_at"),
                     ("feedback", "created_at"), ("products", "updated_at")]


def source_freshness(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest update time of each source and its lag in whole seconds behind ``as_of``."""
    from larder.functions.dates import whole_seconds_between
    out = None
    for t, c in FRESHNESS_SOURCES:
        r = read_table(spark, base, t).agg(F.max(c).alias("latest")).select(F.lit(t).alias("source"), "latest")
        out = r if out is None else out.unionByName(r)
    return out.withColumn("lag_seconds", whole_seconds_between(F.col("latest"), as_timestamp(as_of)))


SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, max({c}) AS latest, "
    f"floor(epoch_us(TIMESTAMP '{DEFAULT_AS_OF}' - max({c})) / 1000000)::BIGINT AS lag_seconds FROM {t}"
    for t, c in FRESHNESS_SOURCES)


def approx_profile_of(df: DataFrame, skip=("metadata",), lg_k: int = 14, accuracy: int = 10000) -> DataFrame:
    """Exact NULL counts with approximate distinct counts (HyperLogLog sketches) and
    approximate medians (numeric and time columns), per column.

    The table is unpivoted once into (column, text, number) and one grouped
    aggregate keyed by column computes every sketch: a single sketch expression
    instead of one per column keeps the aggregation buffer and its generated
    code small, and each column's sketch is combined map-side.
    """
    from pyspark.sql import types as TT

    from larder.functions.dates import epoch_micros
    cols = [c for c in df.columns if c not in skip]
    kinds = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (TT.TimestampType, TT.TimestampNTZType)):
            kinds[f.name] = "ts"
        elif isinstance(f.dataType, TT.DateType):
            kinds[f.name] = "date"
        elif isinstance(f.dataType, TT.IntegralType):
            kinds[f.name] = "int"
        elif isinstance(f.dataType, TT.NumericType):
            kinds[f.name] = "num"

    def number(c):
        k = kinds.get(c)
        if k == "ts":
            return epoch_micros(F.col(c).cast("timestamp_ntz")).cast("double")
        if k == "date":
            return F.unix_date(F.col(c)).cast("double")
        if k in ("int", "num"):
            return F.col(c).cast("double")
        return F.lit(None).cast("double")

    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("s"), number(c).alias("x"))
        for c in cols])).alias("v")).select("v.*")
    stats = long.groupBy("column_name").agg(
        F.count("s").alias("non_null"), F.count_if(F.col("s").isNull()).alias("missing"),
        F.hll_sketch_estimate(F.hll_sketch_agg("s", lg_k)).cast("double").alias("approx_distinct"),
        F.percentile_approx("x", 0.5, accuracy).alias("_m"))
    m = F.col("_m")
    text = F.lit(None).cast("string")
    for c, k in kinds.items():
        if c not in cols:
            continue
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        shown = {"ts": F.timestamp_add("MICROSECOND", m.cast("bigint"), epoch).cast("string"),
                 "date": F.date_from_unix_date(m.cast("int")).cast("string"),
                 "int": m.cast("bigint").cast("string"), "num": m.cast("string")}[k]
        text = F.when(F.col("column_name") == c, shown).otherwise(text)
    return stats.select("column_name", "non_null", "missing", "approx_distinct", text.alias("approx_median"))


def approx_data_profile(spark: SparkSession, base: str) -> DataFrame:
    """Cheap profile of the site events: exact counts, approximate distincts and medians."""
    return approx_profile_of(read_table(spark, base, "site_events"))
