"""Sinks, documents, API crawls and staging on built rows.

Documents, responses and order texts below are made up for the test.
"""

import datetime as dt
import json


from larder.sources.api import crawl_users, crawled_users
from larder.sources.documents import normalize_payment_docs, raw_staging
from larder.sources.sinks import read_csv, reconcile, write_csv


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    rows = [(1, None, "", 'He said "hi", twice', dt.datetime(2024, 1, 1, 1, 2, 3, 456789)),
            (2, "a,b;c", "  padded  ", "line\nbreak and\ttab", None),
            (3, "кириллица", None, '"', dt.datetime(2024, 2, 29, 0, 0))]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string, t timestamp_ntz")
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_payment_documents(spark):
    docs = [
        '{"_id": {"$oid": "aa"}, "order_id": 1, "amount": {"$numberDecimal": "10.50"}, "payment_date": '
        '{"$date": "2024-01-02T03:04:05.678Z"}, "card_token": {"$binary": {"base64": "QUJD", "subType": "00"}}}',
        '{"_id": {"$oid": "bb"}, "order_id": 2, "amount": 7.25}',
        '{"_id": {"$oid": "cc"}, "order_id": 3, "amount": null}',
        '{"_id": {"$oid": "dd"}, "order_id": 4, "amount": {"$numberDecim',
    ]
    df = spark.createDataFrame([(d, dt.datetime(2024, 5, 1)) for d in docs], "doc string, exported_at timestamp_ntz")
    got = {r["oid"]: r for r in normalize_payment_docs(df).collect()}
    assert set(got) == {"aa", "bb", "cc"}
    assert float(got["aa"]["amount"]) == 10.5 and float(got["bb"]["amount"]) == 7.25 and got["cc"]["amount"] is None
    assert got["aa"]["payment_date"] == dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    assert got["aa"]["card_token"] == "QUJD"


def _resp(rid, run, page, attempt, status, body):
    return (rid, "/v1/users", json.dumps({"run": run}), page, attempt, dt.datetime(2024, 1, 1, 0, 0, rid), status, body)


def _page(ids, nxt):
    return json.dumps({"data": [{"id": i, "email": f"u{i}@x.example", "name": f"U{i}", "active": True,
                                 "profile": {"city": "C", "tier": "gold"}} for i in ids], "next_cursor": nxt})


def test_crawl_stops_at_unusable_missing_or_last_pages(spark):
    rows = [
        _resp(1, "r1", 1, 1, 429, "{}"), _resp(2, "r1", 1, 2, 200, _page([1, 2], "c2")),
        _resp(3, "r1", 2, 1, 200, _page([3], None)), _resp(4, "r1", 3, 1, 200, _page([99], "c4")),
        _resp(5, "r2", 1, 1, 200, _page([4], "c2")), _resp(6, "r2", 2, 1, 500, "oops"),
        _resp(7, "r2", 3, 1, 200, _page([98], None)),
        _resp(8, "r3", 1, 1, 200, _page([5], "c2")), _resp(9, "r3", 3, 1, 200, _page([97], None)),
        _resp(10, "r4", 1, 1, 200, '{"data": [{"id": 96'),
        _resp(11, "r5", 1, 1, 200, _page([6], "c2")), _resp(12, "r5", 2, 1, 200, _page([], "c3")),
        _resp(13, "r5", 3, 1, 200, _page([95], None)),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, endpoint string, request_params string, page int, "
                                     "attempt int, fetched_at timestamp_ntz, http_status int, body string")
    got = sorted((r["run"], r["id"]) for r in crawled_users(df).collect())
    assert got == [("r1", 1), ("r1", 2), ("r1", 3), ("r2", 4), ("r3", 5), ("r5", 6)]


def test_raw_staging_payload_round_trip(spark):
    rows = [(1, "a", None, [u"x", "y"], dt.datetime(2024, 1, 1, 1, 1, 1, 123456))]
    df = spark.createDataFrame(rows, "id bigint, s string, n string, tags array<string>, t timestamp_ntz")
    p = json.loads(raw_staging(df, "src", "database", dt.datetime(2025, 1, 1)).first()["payload"])
    assert p == {"id": 1, "s": "a", "tags": ["x", "y"], "t": "2024-01-01T01:01:01.123456"}


def test_reconcile_reads_back(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    df.write.parquet(f"{scratch}/out")
    assert reconcile(spark, f"{scratch}/out", "parquet", 2, ["k"], ["k"])["rows"] == 2
    import pytest
    with pytest.raises(ValueError):
        reconcile(spark, f"{scratch}/out", "parquet", 3)


def _fake_api():
    # A made-up user API for the test: run r1 is throttled once and then serves
    # two pages; run r2 fails with a server error twice, then serves one page;
    # run r3 answers 404, which must not be retried. Self-contained, because
    # the function is shipped to the Python workers.
    calls = {}

    def fetch(endpoint, params):
        import json as js

        def page(ids, nxt):
            return js.dumps({"data": [{"id": i, "email": f"u{i}@x.example", "name": f"U{i}", "active": True,
                                       "profile": {"city": "C", "tier": "gold"}} for i in ids], "next_cursor": nxt})

        run, cursor = params["run"], params["cursor"]
        key = (run, cursor)
        calls[key] = calls.get(key, 0) + 1
        n = calls[key]
        if run == "r1":
            if cursor is None and n == 1:
                return 429, "{}"
            if cursor is None:
                return 200, page([1, 2], "c2")
            return 200, page([3], None)
        if run == "r2":
            if n <= 2:
                return 503, "busy"
            return 200, page([4], None)
        return 404, "missing"
    return fetch


def test_live_crawl_retries_and_feeds_the_stored_pipeline(spark):
    runs = spark.createDataFrame([("r1",), ("r2",), ("r3",)], "run string")
    responses = crawl_users(runs, _fake_api(), delay=0.0)
    attempts = {(r["request_params"], r["attempt"]): r["http_status"] for r in responses.collect()}
    statuses = sorted(attempts.values())
    assert statuses.count(404) == 1 and statuses.count(429) == 1 and statuses.count(503) == 2
    got = sorted((r["run"], r["id"]) for r in crawled_users(responses).collect())
    assert got == [("r1", 1), ("r1", 2), ("r1", 3), ("r2", 4)]
