"""Jobs on nested documents: stored API responses of any layout, and orders with their lines inside.

Written tables and exports go to ``target``, by default a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.ordered import with_order_bucket
from larder.plans.inputs import LATEST_ORDERS_CTE, latest_orders
from larder.session import stored, work_dir
from larder.sources.json_values import document_values, field_table, json_records, json_value, plain_json, record_fields
from larder.sources.published import PublishedTables
from larder.sources.tables import read_table

LINE = ["item_id", "product_id", "quantity", "unit_price", "total_price"]


def response_fields(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every field of every record in the successful API responses, whatever their layout.

    Publishes ``records``, with a row per record and a column per field, and ``not_json``, the bodies
    that could not be read.
    """
    responses = read_table(spark, base, "api_responses").where("http_status = 200").select("request_id", "body")
    records = stored(json_records(responses, "body"), "json-records")
    fields = stored(record_fields(records), "json-fields")
    tables = {"records": field_table(records, fields), "not_json": responses.where(json_value(F.col("body")).isNull())}
    PublishedTables(spark, target or work_dir(spark, "responses")).publish(tables)
    return fields


def plain_documents(docs: DataFrame, doc: str, target: str | None = None) -> DataFrame:
    """Every value of extended-JSON documents with its path; the documents are written as plain JSON lines."""
    folder = target or work_dir(docs.sparkSession, "plain-documents")
    docs.select(plain_json(F.col(doc)).alias("value")).where("value IS NOT NULL").write.text(folder)
    return document_values(docs, doc)


def nested_lines(lines: DataFrame, max_lines: int) -> DataFrame:
    """Lists of at most ``max_lines`` order lines: ``order_id``, ``part_no``, ``line_count`` and ``lines``.

    Lines are numbered in ranges of the whole table's order, so an order with very many lines is spread
    over tasks like any others.
    """
    ranges = stored(with_order_bucket(lines.select("order_id", *LINE), ["order_id", "item_id"]), "line-ranges")
    counts = ranges.groupBy("order_id", "_bucket").agg(F.count("*").alias("n"))
    order = Window.partitionBy("order_id")
    counts = counts.select("order_id", "_bucket", (F.sum("n").over(order.orderBy("_bucket")) - F.col("n")).alias("before"), F.sum("n").over(order).alias("line_count"))
    own = F.row_number().over(Window.partitionBy("order_id", "_bucket").orderBy(*LINE)) - 1
    placed = ranges.withColumn("own", own).join(counts, ["order_id", "_bucket"])
    part = (F.floor((F.col("before") + F.col("own")) / max_lines) + 1).cast("int")
    return placed.groupBy("order_id", part.alias("part_no")).agg(
        F.first("line_count").alias("line_count"), F.sort_array(F.collect_list(F.struct(*LINE))).alias("lines"))


def order_documents(spark: SparkSession, base: str, max_lines: int = 1000, target: str | None = None) -> DataFrame:
    """One document per order with all its lines inside; orders of more than ``max_lines`` lines have several.

    The documents are written as JSON lines and, for what follows, returned as a table.
    """
    columns = ["order_id", "customer_id", "order_date", "total_amount", "status"]
    orders = latest_orders(spark, base).select(*columns)
    nested = nested_lines(read_table(spark, base, "order_lines"), max_lines)
    none = F.array().cast(nested.schema["lines"].dataType)
    documents = stored(orders.join(nested, "order_id", "left").select(
        "order_id", F.coalesce("part_no", F.lit(1)).alias("part_no"), *columns[1:],
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), F.coalesce("lines", none).alias("lines")), "order-documents")
    documents.write.option("ignoreNullFields", "false").json(target or work_dir(spark, "order-documents"))
    return documents


ORDER_DOCUMENTS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
l AS (SELECT *, (row_number() OVER (PARTITION BY order_id ORDER BY item_id) - 1) // 1000 + 1 AS part_no,
             count(*) OVER (PARTITION BY order_id) AS line_count FROM order_lines),
n AS (SELECT order_id, part_no, max(line_count) AS line_count,
             list({{'item_id': item_id, 'product_id': product_id, 'quantity': quantity, 'unit_price': unit_price, 'total_price': total_price}}
                  ORDER BY item_id) AS lines FROM l GROUP BY ALL)
SELECT o.order_id, coalesce(part_no, 1)::INTEGER AS part_no, customer_id, order_date, total_amount, status,
       coalesce(line_count, 0) AS line_count, coalesce(lines, []) AS lines
FROM latest_orders o LEFT JOIN n ON o.order_id = n.order_id
"""
