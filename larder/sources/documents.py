"""Exported document collections: extended-JSON normalisation and document queries.

A document-store export arrives as one JSON text per row. Its fields are read
with ``from_json`` against a declared schema; extended-JSON wrappers
(``$oid``, ``$date``, ``$numberDecimal``, ``$binary``) are unwrapped with
column expressions. Filters, projections and sorts are plain DataFrame
operations on the nested columns.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import iso_utc_to_ntz, ntz_literal

PAYMENT_DOC_SCHEMA = (
    "`_id` STRUCT<`$oid`: STRING>, order_id BIGINT, amount STRING, currency STRING, "
    "payment_date STRUCT<`$date`: STRING>, status STRING, method STRING, "
    "card_token STRUCT<`$binary`: STRUCT<base64: STRING, subType: STRING>>, "
    "created_at STRUCT<`$date`: STRING>, updated_at STRUCT<`$date`: STRING>")


def parses(text: Column) -> Column:
    """True when the text parses as JSON."""
    return F.try_parse_json(text).isNotNull()


def decimal_value(raw: Column, dtype: str = "decimal(12,2)") -> Column:
    """A number given as ``{"$numberDecimal": "..."}`` or as a plain JSON number."""
    wrapped = F.from_json(raw, "`$numberDecimal` STRING")["$numberDecimal"]
    return F.coalesce(wrapped, raw).try_cast(dtype)


def normalize_payment_docs(rows: DataFrame, doc: str = "doc", keep: Sequence[str] = ("exported_at",)) -> DataFrame:
    """Plain typed payment rows from extended-JSON documents; unparsable documents give nothing."""
    ok = rows.where(parses(F.col(doc)))
    d = F.from_json(F.col(doc), PAYMENT_DOC_SCHEMA)
    p = ok.select(*keep, d.alias("d"))
    return p.select(
        F.col("d._id")["$oid"].alias("oid"), F.col("d.order_id").alias("order_id"),
        decimal_value(F.col("d.amount")).alias("amount"), F.col("d.currency").alias("currency"),
        iso_utc_to_ntz(F.col("d.payment_date")["$date"]).alias("payment_date"),
        F.col("d.status").alias("status"), F.col("d.method").alias("method"),
        F.col("d.card_token")["$binary"]["base64"].alias("card_token"),
        iso_utc_to_ntz(F.col("d.created_at")["$date"]).alias("created_at"),
        iso_utc_to_ntz(F.col("d.updated_at")["$date"]).alias("updated_at"), *keep)


def unreadable_docs(rows: DataFrame, doc: str = "doc") -> DataFrame:
    """Documents that do not parse, kept with their raw text for quarantine."""
    return rows.where(~parses(F.col(doc)))


def document_query(docs: DataFrame, where: Column | None = None, projection: Sequence | None = None,
                   sort: Sequence[Column] | None = None, limit: int | None = None) -> DataFrame:
    """Filter, project, sort and limit documents as a document-store find() would."""
    out = docs
    if where is not None:
        out = out.where(F.coalesce(where, F.lit(False)))
    if projection:
        out = out.select(*projection)
    if sort:
        out = out.orderBy(*sort)
    if limit is not None:
        out = out.limit(limit)
    return out


def raw_staging(rows: DataFrame, source_name: str, source_type: str, extracted_at) -> DataFrame:
    """Land rows of any source as name, type, extraction time and a JSON payload
    holding every non-NULL column (timestamps as ISO text with microseconds)."""
    payload = F.to_json(F.struct(*rows.columns),
                        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return rows.select(F.lit(source_name).alias("source_name"), F.lit(source_type).alias("source_type"),
                       ntz_literal(extracted_at).alias("extracted_at"), payload.alias("payload"))
