"""JSON of unknown layout taken apart into fields, values and plain documents."""

import datetime as dt
import json

from pyspark.sql import functions as F

from larder.sources.json_values import document_values, field_table, json_records, plain_json, record_fields

BODIES = [
    (1, '{"data": [{"id": 1, "profile": {"city": "Омск", "tags": [4.0, {"b": 1}]}}, {"id": "x", "empty": {}}], "page": 1}'),
    (2, '{"id": 2.5, "ok": true, "Profile.city": null, "profile": {"City": "  a\\n"}}'),
    (3, '[5, "text", null, [1, 2]]'), (4, '"alone"'), (5, "{}"), (6, '{"data": null}'), (7, '{"data": []}'),
    # Deliberately broken bodies: cut off, two values, nothing at all.
    (8, '{"id": 1'), (9, '{"id": 1} {"id": 2}'), (10, ""), (11, None), (12, "1, 2")]


def test_fields_of_differing_layouts(spark):
    records = json_records(spark.createDataFrame(BODIES, "request int, body string"), "body")
    fields = record_fields(records)
    assert fields.columns == ["request", "record_no", "field", "type", "text", "number", "items"]
    assert sorted(map(tuple, fields.collect()), key=str) == sorted([
        (1, 0, "id", "number", None, 1.0, None), (1, 0, "profile.city", "string", "Омск", None, None),
        (1, 0, "profile.tags", "array", None, None, '[4.0,{"b":1}]'), (1, 1, "id", "string", "x", None, None),
        (2, 0, "id", "number", None, 2.5, None), (2, 0, "ok", "boolean", "true", None, None), (2, 0, "Profile.city", "null", None, None, None),
        (2, 0, "profile.City", "string", "  a\n", None, None), (3, 0, "data", "number", None, 5.0, None), (3, 1, "data", "string", "text", None, None),
        (3, 2, "data", "null", None, None, None), (3, 3, "data", "array", None, None, "[1,2]"), (4, 0, "data", "string", "alone", None, None),
        (6, 0, "data", "null", None, None, None)], key=str)
    table = field_table(records, fields)
    assert table.columns == ["request", "record_no", "Profile.city", "data", "id", "ok", "profile.City_2", "profile.city_3", "profile.tags"]
    rows = {(r.request, r.record_no): r for r in table.collect()}
    assert len(rows) == 10 and rows[5, 0][2:] == (None,) * 7
    assert rows[2, 0]["ok"] is True and rows[1, 0]["id"] == "1.0" and rows[1, 0]["profile.city_3"] == "Омск"


def test_extended_json_is_unwrapped_at_any_depth(spark):
    deep = {"_id": {"$oid": "ab"}, "a": [{"b": [[{"$date": "2024-01-02T03:04:05.678Z"}]]}, {"$numberDecimal": "12.50"}],
            "token": {"$binary": {"base64": "eA==", "subType": "00"}}, "two": {"$oid": "x", "n": 1}, "text": 'no {"$oid":"wrapper"}', "off": None}
    docs = spark.createDataFrame([(1, json.dumps(deep)), (2, '{"cut": '), (3, None)], "id int, doc string")
    assert {(r.path, r.text, r.number, r.time) for r in document_values(docs, "doc").collect()} == {
        ("_id", "ab", None, None), ("a.0.b.0.0", None, None, dt.datetime(2024, 1, 2, 3, 4, 5, 678000)), ("a.1", None, 12.5, None),
        ("token", "eA==", None, None), ("two.$oid", "x", None, None), ("two.n", None, 1.0, None), ("text", deep["text"], None, None), ("off", None, None, None)}
    plain = [r[0] for r in docs.orderBy("id").select(plain_json(F.col("doc"))).collect()]
    assert plain[1:] == [None, None]
    assert json.loads(plain[0]) == deep | {"_id": "ab", "a": [{"b": [["2024-01-02T03:04:05.678Z"]]}, 12.5], "token": "eA=="}
