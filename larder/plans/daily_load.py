"""Daily loads and repairs that publish their tables together: accepted rows, rejected rows and what was done.

Tables are published below ``target``, by default a new folder below the session's checkpoint folder.
Give the folder of an earlier run to replace the days that are run again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text as T
from larder.operators.dedupe import latest_per_key
from larder.plans.inputs import CURRENT_CUSTOMERS_AGE_CTE, ORDER_VERSION, current_customers
from larder.session import stored, work_dir
from larder.sources.published import PublishedTables
from larder.sources.tables import read_table

ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]
LARGEST_ORDER = 1_000_000


def reasons(**rules: Column) -> Column:
    """Names of the rules that a row breaks, or NULL if it breaks none."""
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return F.when(F.size(broken) > 0, F.array_join(broken, ", "))


def with_known(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Add ``known``: whether the row's key stands in ``known``."""
    return rows.join(known.select(key).distinct().withColumn("known", F.lit(True)), key, "left").withColumn("known", F.coalesce("known", F.lit(False)))


def checked_sources(spark: SparkSession, base: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each source its rows with ``run_date``, and one row per day and id with ``reason`` (NULL if accepted)."""
    def days(table: str, when: str) -> DataFrame:
        return read_table(spark, base, table).withColumn("run_date", F.to_date(when))

    orders, feedback, deliveries = days("shop_orders", "order_date"), days("feedback", "created_at"), days("deliveries", "pickup_time")
    amount = F.col("total_amount")
    latest = latest_per_key(orders, ["run_date", "order_id"], ORDER_VERSION)
    checked_orders = latest.withColumn("reason", reasons(
        amount_missing=amount.isNull(), amount_out_of_range=(amount < 0) | (amount > LARGEST_ORDER),
        unknown_status=F.col("status").isNull() | ~F.col("status").isin(ORDER_STATUSES)))
    once = latest_per_key(feedback, ["run_date", "feedback_id"], ["created_at"])
    checked_feedback = with_known(once, "customer_id", read_table(spark, base, "customer_extracts")).withColumn(
        "reason", reasons(unknown_customer=~F.col("known"))).drop("known")
    once = latest_per_key(deliveries, ["run_date", "delivery_id"], ["pickup_time"])
    checked_deliveries = with_known(once, "order_id", read_table(spark, base, "shop_orders")).withColumn(
        "reason", reasons(unknown_order=~F.col("known"))).drop("known")
    return {"orders": (orders, checked_orders), "feedback": (feedback, checked_feedback), "deliveries": (deliveries, checked_deliveries)}


def load_days(spark: SparkSession, base: str, first: dt.date | None = None, last: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Load orders, feedback and deliveries of each day from ``first`` to ``last`` (all days by default).

    Of each source, accepted rows are published by day, and rejected ones with their reason in a table
    named ``rejected_...``. All days are worked on together, and a repeated run replaces exactly its days.
    Returns, per day and source, the rows extracted, left out as repeats, rejected and loaded.
    """
    published = PublishedTables(spark, target or work_dir(spark, "daily-load"))
    asked = F.lit(True) if first is None else F.col("run_date") >= F.lit(first)
    asked = asked if last is None else asked & (F.col("run_date") <= F.lit(last))
    tables, extracted = {}, []
    for source, (rows, checked) in checked_sources(spark, base).items():
        checked = stored(checked.where(asked), f"checked-{source}")
        tables[source] = checked.where("reason IS NULL").drop("reason")
        tables[f"rejected_{source}"] = checked.where("reason IS NOT NULL")
        extracted.append(rows.where(asked).groupBy("run_date").agg(F.count("*").alias("extracted")).withColumn("source", F.lit(source)))
    extracted = stored(reduce(DataFrame.unionByName, extracted).where("run_date IS NOT NULL"), "extracted-rows")

    def report(written: dict[str, DataFrame]) -> DataFrame:
        counts = [written[name].groupBy("run_date").agg(F.count("*").alias("n")).select(
            "run_date", F.lit(name.removeprefix("rejected_")).alias("source"), F.lit("loaded" if name in ("orders", "feedback", "deliveries") else "rejected").alias("kind"), "n")
            for name in tables]
        counts = reduce(DataFrame.union, counts).groupBy("run_date", "source").pivot("kind", ["loaded", "rejected"]).agg(F.sum("n"))
        counted = extracted.join(counts, ["run_date", "source"], "left").fillna(0)
        return counted.select("run_date", "source", "extracted", (F.col("extracted") - F.col("loaded") - F.col("rejected")).alias("duplicates"), "rejected", "loaded")

    def check(written: dict[str, DataFrame]) -> None:
        wrong = report(written).where("duplicates < 0 OR loaded + rejected = 0").take(5)
        if wrong:
            raise ValueError(f"row counts do not add up: {wrong}")

    replaced = [str(r[0]) for r in extracted.select("run_date").distinct().collect()]
    published.publish(tables, "run_date", replaced, check)
    own = F.col("run_date").cast("string").isin(replaced)
    return report({name: published.read(name).where(own) for name in tables})


LOAD_COUNTS_SQL = f"""
WITH s AS (
  SELECT 'orders' AS source, order_date::DATE AS run_date, order_id::VARCHAR AS id,
         row_number() OVER (PARTITION BY order_date::DATE, order_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ORDER_VERSION)}) AS n,
         coalesce(total_amount BETWEEN 0 AND {LARGEST_ORDER}, false) AND coalesce(status IN ({", ".join(f"'{s}'" for s in ORDER_STATUSES)}), false) AS ok
  FROM shop_orders
  UNION ALL SELECT 'feedback', created_at::DATE, feedback_id, row_number() OVER (PARTITION BY created_at::DATE, feedback_id),
         customer_id IN (SELECT customer_id FROM customer_extracts) FROM feedback
  UNION ALL SELECT 'deliveries', pickup_time::DATE, delivery_id::VARCHAR, row_number() OVER (PARTITION BY pickup_time::DATE, delivery_id),
         order_id IN (SELECT order_id FROM shop_orders) FROM deliveries)
SELECT run_date, source, count(*) AS extracted, count_if(n > 1) AS duplicates, count_if(n = 1 AND NOT ok) AS rejected, count_if(n = 1 AND ok) AS loaded
FROM s GROUP BY ALL
"""


def repaired_customers(customers: DataFrame) -> DataFrame:
    """Current customers with ``status`` (``quarantined``, ``fixed`` or NULL), the repaired email and age,
    the values before (``old_email``, ``old_age``), and the ``errors`` and ``fixes`` found."""
    median = customers.agg(F.percentile("age", 0.5).alias("median_age"))
    email, age = F.col("old_email"), F.col("old_age")
    rows = customers.withColumnsRenamed({"email": "old_email", "age": "old_age"}).crossJoin(F.broadcast(median))
    valid = T.is_valid_email("old_email")
    mended = F.when(valid, email).otherwise(F.lower(T.strip_ws(email)))
    bad_email, bad_age = ~T.is_valid_email(mended), F.coalesce((age < 0) | (age > 120), F.lit(False))
    rows = rows.withColumns({"mended": mended, "quarantined": bad_email | bad_age, "errors": reasons(
        email_invalid=bad_email, email_format=~valid & ~bad_email, age_out_of_range=bad_age, age_missing=age.isNull())})
    kept = ~F.col("quarantined")
    rows = rows.withColumns({"email": F.when(kept, F.col("mended")).otherwise(email),
                             "age": F.when(kept, F.coalesce(age.cast("double"), "median_age")).otherwise(age.cast("double"))})
    changed = {"email": ~F.col("email").eqNullSafe(email), "age": ~F.col("age").eqNullSafe(age.cast("double"))}
    rows = rows.withColumn("fixes", reasons(**changed))
    status = F.when(F.col("quarantined"), "quarantined").when(F.col("fixes").isNotNull(), "fixed")
    return rows.withColumn("status", status).drop("mended", "quarantined", "median_age")


def publish_customer_repair(spark: SparkSession, base: str, run_date: dt.date = dt.date(2025, 1, 1), target: str | None = None) -> DataFrame:
    """Repair the current customers and publish three tables together: ``clean``, ``quarantine`` with the
    original values, and ``audit`` with errors and fixes, the last two by run date.

    Nothing is published unless clean and quarantined rows add up to the customers. Returns every row of
    the three tables as read back.
    """
    repaired = stored(repaired_customers(current_customers(spark, base, with_age=True)), "repaired-customers")
    dated = repaired.withColumn("run_date", F.lit(run_date))
    work = ["old_email", "old_age", "errors", "fixes", "status"]
    quarantined = F.col("status").eqNullSafe("quarantined")
    tables = {
        "clean": repaired.where(~quarantined).select(*[c for c in repaired.columns if c not in work], "old_email", "old_age"),
        "quarantine": dated.where(quarantined).drop("fixes", "old_email", "old_age", "status"),
        "audit": dated.where("status IS NOT NULL").select("run_date", "customer_id", "status", "errors", "fixes", "old_email", "email", "old_age", "age")}

    def check(written: dict[str, DataFrame]) -> None:
        customers = read_table(spark, base, "customer_extracts").select("customer_id").distinct().count()
        clean, bad = written["clean"].count(), written["quarantine"].count()
        if clean + bad != customers:
            raise ValueError(f"{clean} clean and {bad} quarantined rows for {customers} customers")

    published = PublishedTables(spark, target or work_dir(spark, "customer-repair"))
    published.publish(tables, "run_date", [str(run_date)], check)
    found = []
    for name in tables:
        rows = published.read(name)
        rows = rows.where(F.col("run_date") == F.lit(run_date)) if "run_date" in rows.columns else rows
        before = ("email", F.col("age").cast("int")) if name == "quarantine" else ("old_email", F.col("old_age"))
        status = F.col("status") if name == "audit" else F.lit(None).cast("string")
        found.append(rows.select(F.lit(name).alias("table_name"), "customer_id", status.alias("status"), F.col(before[0]).alias("old_email"), "email",
                                 before[1].alias("old_age"), "age").join(F.broadcast(rows.agg(F.count("*").alias("table_rows")))))
    return reduce(DataFrame.union, found)


REPAIR_TABLES_SQL = rf"""
WITH {CURRENT_CUSTOMERS_AGE_CTE},
m AS (SELECT quantile_cont(age::DOUBLE, 0.5) AS median FROM current_customers),
r AS (SELECT customer_id, email AS old_email, age AS old_age, median,
        CASE WHEN coalesce(regexp_full_match(email, '{T.EMAIL_PATTERN_RE2}'), false) THEN email
             ELSE lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS mended FROM current_customers, m),
q AS (SELECT *, NOT coalesce(regexp_full_match(mended, '{T.EMAIL_PATTERN_RE2}'), false) OR coalesce(old_age NOT BETWEEN 0 AND 120, false) AS bad FROM r),
v AS (SELECT customer_id, bad, old_email, CASE WHEN bad THEN old_email ELSE mended END AS email, old_age,
        CASE WHEN bad THEN old_age::DOUBLE ELSE coalesce(old_age::DOUBLE, median) END AS age FROM q),
t AS (SELECT 'clean' AS table_name, customer_id, NULL AS status, old_email, email, old_age, age FROM v WHERE NOT bad
  UNION ALL SELECT 'quarantine', customer_id, NULL, old_email, email, old_age, age FROM v WHERE bad
  UNION ALL SELECT 'audit', customer_id, CASE WHEN bad THEN 'quarantined' ELSE 'fixed' END, old_email, email, old_age, age FROM v
    WHERE bad OR email IS DISTINCT FROM old_email OR age IS DISTINCT FROM old_age::DOUBLE)
SELECT *, count(*) OVER (PARTITION BY table_name) AS table_rows FROM t
"""
