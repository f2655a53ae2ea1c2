"""Product history: the versioned product dimension and margins at the costs of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import month_text
from larder.functions.text import empty_to_null, strip_ws
from larder.operators.warehouse import OPEN_END, daily_rows, surrogate_key
from larder.plans.inputs import LATEST_ORDERS_CTE, latest_orders
from larder.session import stored, work_dir
from larder.sources.tables import read_table

TRACKED = ["price", "cost", "category"]
TIE = [*TRACKED, "product_name", "subcategory"]


def product_days(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The last state of each product on each day (``_day``) that changed it."""
    rows = read_table(spark, base, "product_changes").where("updated_at IS NOT NULL").select("product_id", "updated_at", *columns)
    return daily_rows(rows.withColumn("category", empty_to_null(F.lower(strip_ws("category")))), "product_id", "updated_at", columns)


def product_actions(days: DataFrame) -> DataFrame:
    """Label each product's day: ``inserted`` when new, ``updated`` when a tracked attribute
    differs from the day before it (NULL equals only NULL), else ``unchanged``."""
    state = F.struct(*TRACKED)
    before = F.lag(state).over(Window.partitionBy("product_id").orderBy("_day"))
    return days.withColumn("before", before).withColumn(
        "action", F.when(F.col("before").isNull(), "inserted").when(F.col("before") != state, "updated").otherwise("unchanged")).drop("before")


def load_product_dimension(days: DataFrame, target: str) -> None:
    """Write a new snapshot of the dimension to ``target/versions`` and the number of products
    inserted, updated and unchanged per day to ``target/actions``. The snapshot depends on the
    changes alone, so a rerun into another folder gives the same rows and keys."""
    labelled = stored(product_actions(days), "product-actions")
    labelled.groupBy("_day", "action").agg(F.count("*").alias("products")).write.parquet(f"{target}/actions")
    following = F.lead("_day").over(Window.partitionBy("product_id").orderBy("_day"))
    labelled.where("action != 'unchanged'").withColumn("following", following).select(
        surrogate_key("product_id", "_day").alias("product_key"), "product_id", "product_name", "category", "subcategory", "price", "cost",
        F.col("_day").alias("effective_date"), F.coalesce(F.date_sub("following", 1), F.lit(OPEN_END)).alias("expiration_date"),
        F.col("following").isNull().alias("is_current")).write.parquet(f"{target}/versions")


def product_dimension(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every version of every product by price, cost and category, with the days it was valid.

    The snapshot stays in ``target``, by default a new folder below the checkpoint folder.
    """
    target = target or work_dir(spark, "product-dimension")
    load_product_dimension(product_days(spark, base, *TIE), target)
    return spark.read.parquet(f"{target}/versions")


_DAYS_CTE = """changes AS (
  SELECT * REPLACE (nullif(lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')), '') AS category), updated_at::DATE AS d
  FROM product_changes WHERE updated_at IS NOT NULL),
days AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, d ORDER BY updated_at DESC, price DESC NULLS LAST, cost DESC NULLS LAST,
    category DESC NULLS LAST, product_name DESC NULLS LAST, subcategory DESC NULLS LAST) AS _rn FROM changes) WHERE _rn = 1)"""

PRODUCT_DIMENSION_SQL = f"""
WITH {_DAYS_CTE},
c AS (SELECT *, row(price, cost, category) AS cur, lag(row(price, cost, category)) OVER w AS prev, row_number() OVER w AS n
      FROM days WINDOW w AS (PARTITION BY product_id ORDER BY d)),
v AS (SELECT *, lead(d) OVER (PARTITION BY product_id ORDER BY d) AS following FROM c WHERE n = 1 OR cur IS DISTINCT FROM prev)
SELECT md5(concat_ws('|', product_id, d)) AS product_key, product_id, product_name, category, subcategory, price, cost,
       d AS effective_date, coalesce(following - 1, DATE '9999-12-31') AS expiration_date, following IS NULL AS is_current
FROM v
"""


def cost_lines(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Sums per product and day of ``lines`` with the product's cost and category of that day.

    The lines are summed first, so the lookup compares at most one row per product and day,
    however often a product sells.
    """
    sold = lines.where("unit_price IS NOT NULL").groupBy("product_id", "day").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    until = F.lead("_day").over(Window.partitionBy("product_id").orderBy("_day"))
    valid = days.select("product_id", "category", F.col("cost").alias("unit_cost"), "_day", until.alias("until")).where("unit_cost IS NOT NULL")
    return sold.join(valid, "product_id").where("day >= _day AND (until IS NULL OR day < until)").drop("_day", "until")


def monthly_margin(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Units, revenue, cost and margin per month and category, each line at the cost of its day.

    Lines without a price or a known cost are set aside in the table ``uncosted`` in ``target``, by
    default a new folder below the checkpoint folder.
    """
    orders = latest_orders(spark, base).select("order_id", F.to_date("order_date").alias("day"))
    lines = read_table(spark, base, "order_lines").select("item_id", "order_id", "product_id", "quantity", "unit_price")
    lines = stored(lines.join(orders, "order_id"), "dated-lines")
    costed = stored(cost_lines(lines, product_days(spark, base, *TRACKED)), "costed-days")
    rejected = lines.where("unit_price IS NULL").union(
        lines.where("unit_price IS NOT NULL").join(costed, ["product_id", "day"], "left_anti").select(lines.columns))
    rejected.write.parquet(f"{target or work_dir(spark, 'monthly-margin')}/uncosted")
    sums = costed.groupBy(month_text("day").alias("order_month"), "category").agg(
        F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum(F.col("units") * F.col("unit_cost")).cast("decimal(38,2)").alias("cost"))
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(38,2)")
    return sums.withColumn("margin", margin).withColumn(
        "margin_rate", F.when(F.col("revenue") != 0, F.col("margin").cast("double") / F.col("revenue").cast("double")))


MONTHLY_MARGIN_SQL = f"""
WITH {LATEST_ORDERS_CTE}, {_DAYS_CTE},
l AS (SELECT l.*, o.order_date FROM order_lines l JOIN latest_orders o ON l.order_id = o.order_id WHERE unit_price IS NOT NULL),
v AS (SELECT *, lead(d) OVER (PARTITION BY product_id ORDER BY d) AS following FROM days),
s AS (SELECT strftime(order_date, '%Y-%m') AS order_month, v.category, sum(quantity)::BIGINT AS units,
        sum(quantity * unit_price)::DECIMAL(38,2) AS revenue, sum(quantity * v.cost)::DECIMAL(38,2) AS cost
      FROM l JOIN v ON l.product_id = v.product_id AND order_date::DATE >= v.d AND (following IS NULL OR order_date::DATE < following)
      WHERE v.cost IS NOT NULL GROUP BY 1, 2)
SELECT *, (revenue - cost)::DECIMAL(38,2) AS margin,
       CASE WHEN revenue <> 0 THEN (revenue - cost)::DOUBLE / revenue::DOUBLE END AS margin_rate FROM s
"""
