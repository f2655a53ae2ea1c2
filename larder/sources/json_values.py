"""JSON of unknown layout: every value with its path, whatever fields occur and however deep.

Documents are held as VARIANT. Each round takes the objects (and lists) apart that are left and sets
the plain values aside, so no layout has to be declared, and documents may differ in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import iso_utc_to_ntz
from larder.session import stored

WRAPPERS = ["$oid", "$date", "$numberDecimal", "$binary"]  # names that extended JSON gives to typed values
TEXT = r'"(?:[^"\\]|\\.)*+"'


def json_value(text: Column) -> Column:
    """The text as VARIANT if it is one JSON value and nothing else, else NULL."""
    # The parser stops after the first value, so a second one behind it must still be found.
    closed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    return F.when(F.size(as_type(closed, "array<variant>")) == 2, F.try_parse_json(text))


def as_type(value: Column, kind: str) -> Column:
    return F.try_variant_get(value, "$", kind)


def unwrapped(members: Column) -> Column:
    """The typed value that an object stands for: a struct of its wrapper's name and its text, or NULL."""
    name = F.get(F.map_keys(members), F.lit(0))
    inner = F.get(F.map_values(members), F.lit(0))
    is_text = F.schema_of_variant(inner) == "STRING"
    text = F.when(is_text, as_type(inner, "string")).when(name == "$binary", F.try_variant_get(inner, "$.base64", "string"))
    return F.when((F.size(members) == 1) & name.isin(WRAPPERS) & text.isNotNull(), F.struct(name.alias("name"), text.alias("text")))


def plain_values(docs: DataFrame, value: str, text: str, into_lists: bool = False, unwrap: bool = False) -> DataFrame:
    """One row per value inside the VARIANT column ``value``: the other columns, ``path``, ``value`` and ``text``.

    The column ``text`` holds the same JSON as text, and then that of each value that is a list: VARIANT
    drops the difference between 4 and 4.0.

    Paths join member names with dots. Lists stay whole unless ``into_lists``, which adds their places
    (from 0) to the path. With ``unwrap``, extended-JSON objects such as ``{"$date": "..."}`` are values
    too, and ``wrapped`` holds their name and text. Empty objects, and empty lists that are entered, hold
    no value. A document that is no object has the path ''.
    """
    keep = [c for c in docs.columns if c not in (value, text)]
    level = docs.select(*keep, F.lit("").alias("path"), F.col(value).alias("value"), F.col(text).alias("text"))
    found = []
    while True:
        level = level.withColumns({"members": as_type(F.col("value"), "map<string,variant>"),
                                   "items": as_type(F.col("value"), "array<variant>") if into_lists else F.lit(None).cast("array<variant>")})
        level = level.withColumn("wrapped", unwrapped(F.col("members")) if unwrap else F.lit(None).cast("struct<name: string, text: string>"))
        closed = F.col("wrapped").isNotNull() | (F.col("members").isNull() & F.col("items").isNull())
        level = stored(level.select(*keep, "path", "value", "text", "wrapped", closed.alias("closed")), "json-values")
        found.append(level.where("closed").drop("closed"))
        inner = level.where("NOT closed")
        if inner.isEmpty():
            return reduce(DataFrame.union, found)
        below = lambda name: F.when(F.col("path") == "", name).otherwise(F.concat("path", F.lit("."), name))
        members = inner.select(*keep, "path", F.from_json("text", "map<string,string>").alias("texts"),
                               F.explode(as_type(F.col("value"), "map<string,variant>")).alias("name", "value"))
        level = members.select(*keep, below(F.col("name")).alias("path"), "value", F.try_element_at("texts", "name").alias("text"))
        if into_lists:
            items = inner.select(*keep, "path", F.from_json("text", "array<string>").alias("texts"),
                                 F.posexplode(as_type(F.col("value"), "array<variant>")).alias("name", "value"))
            level = level.union(items.select(*keep, below(F.col("name").cast("string")).alias("path"), "value", F.get("texts", "name").alias("text")))


def value_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null`` or ``array``."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(F.is_variant_null(value), "null")
            .when(kind.startswith("ARRAY<"), "array").otherwise("number"))


def json_records(docs: DataFrame, body: str, envelope: str = "data") -> DataFrame:
    """Records in the JSON texts ``body``: the other columns, ``record_no`` from 0, ``record`` (VARIANT) and ``record_text``.

    An object with a member named ``envelope`` is replaced by it. A list gives one record per element,
    anything else is one record. Texts that are not valid JSON give none.
    """
    keep = [c for c in docs.columns if c != body]
    whole = docs.select(*keep, json_value(F.col(body)).alias("whole"), F.col(body).alias("text")).where("whole IS NOT NULL")
    member = F.try_element_at(as_type(F.col("whole"), "map<string,variant>"), F.lit(envelope))
    member_text = F.try_element_at(F.from_json("text", "map<string,string>"), F.lit(envelope))
    inner = whole.select(*keep, F.coalesce(member, "whole").alias("inner"), F.when(member.isNull(), F.col("text")).otherwise(member_text).alias("text"))
    elements = as_type(F.col("inner"), "array<variant>")
    texts = F.when(elements.isNull(), F.array("text")).otherwise(F.from_json("text", "array<string>"))
    records = inner.select(*keep, texts.alias("texts"), F.posexplode(F.coalesce(elements, F.array("inner"))).alias("record_no", "record"))
    return records.select(*keep, "record_no", "record", F.get("texts", "record_no").alias("record_text"))


def record_fields(records: DataFrame) -> DataFrame:
    """One row per field of each ``record`` (as ``json_records`` gives them): the other columns, ``field``, ``type``, and the value in
    ``text`` (strings and booleans), ``number`` or ``items`` (lists, as JSON text).

    Members of nested objects are fields named by their path. A record that is no object has one field, ``data``.
    """
    values = plain_values(records, "record", "record_text")
    keep = [c for c in records.columns if c not in ("record", "record_text")]
    kind = F.col("type")
    return values.withColumn("type", value_type(F.col("value"))).select(
        *keep, F.when(F.col("path") == "", "data").otherwise(F.col("path")).alias("field"), "type",
        F.when(kind.isin("string", "boolean"), as_type(F.col("value"), "string")).alias("text"),
        F.when(kind == "number", as_type(F.col("value"), "double")).alias("number"),
        F.when(kind == "array", F.col("text")).alias("items"))


def field_table(records: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per record and one column per field that occurs in any; absent fields are NULL.

    A field whose values are all numbers, or all booleans, gets that type; others hold text, lists as
    JSON. Fields whose names differ in case only are told apart by a number.
    """
    keys = [c for c in records.columns if c not in ("record", "record_text")]
    seen = fields.groupBy("field").agg(F.collect_set(F.when(F.col("type") != "null", F.col("type"))).alias("types")).collect()
    types = {r["field"]: r["types"] for r in seen}
    value = F.coalesce("text", F.col("number").cast("string"), "items")
    # Columns get plain names first, as those of fields may differ in case only.
    places = {field: f"f{i}" for i, field in enumerate(sorted(types))}
    place = F.create_map(*[F.lit(x) for pair in places.items() for x in pair])[F.col("field")] if places else F.lit(None)
    wide = fields.withColumn("place", place).groupBy(*keys).pivot("place", list(places.values())).agg(F.first(value)) if types else fields.select(*keys).distinct()
    names, columns = {k.lower() for k in keys}, []
    for field in sorted(types):
        name, n = field, 1
        while name.lower() in names:
            name, n = f"{field}_{n + 1}", n + 1
        names.add(name.lower())
        kind = {("number",): "double", ("boolean",): "boolean"}.get(tuple(types[field]), "string")
        columns.append(F.col(places[field]).cast(kind).alias(name))
    wide = wide.select(*[F.col(k).alias(f"_{k}") for k in keys], *columns)
    return records.select(*keys).join(wide, [F.col(k) == F.col(f"_{k}") for k in keys], "left").drop(*[f"_{k}" for k in keys])


def document_values(docs: DataFrame, doc: str) -> DataFrame:
    """One row per value of the extended-JSON texts ``doc``: the other columns, ``path``, and ``text``, ``number``
    or ``time``. Ids, binaries, decimals and times are unwrapped wherever they stand, also within lists."""
    keep = [c for c in docs.columns if c != doc]
    parsed = docs.select(*keep, json_value(F.col(doc)).alias("value"), F.col(doc).alias("text")).where("value IS NOT NULL")
    values = plain_values(parsed, "value", "text", into_lists=True, unwrap=True).withColumn("type", value_type(F.col("value")))
    name, inner = F.col("wrapped.name"), F.col("wrapped.text")
    return values.select(
        *keep, "path", F.when(name.isin("$oid", "$binary"), inner).when(F.col("type").isin("string", "boolean") & name.isNull(), as_type(F.col("value"), "string")).alias("text"),
        F.when(name == "$numberDecimal", inner.try_cast("double")).when((F.col("type") == "number") & name.isNull(), as_type(F.col("value"), "double")).alias("number"),
        F.when(name == "$date", iso_utc_to_ntz(inner)).alias("time"))


def plain_json(doc: Column) -> Column:
    """Extended-JSON text as plain JSON: wrapped values become strings and numbers in place, at any depth."""
    text = F.to_json(json_value(doc))
    text = F.regexp_replace(text, rf'\{{"\$(?:oid|date)":({TEXT})\}}', "$1")
    text = F.regexp_replace(text, r'\{"\$numberDecimal":"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"\}', "$1")
    return F.regexp_replace(text, rf'\{{"\$binary":(?:\{{"base64":({TEXT})(?:,"subType":{TEXT})?\}})\}}', "$1")
