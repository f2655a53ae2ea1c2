"""Web archives: records of any type and compression come through, and payloads are kept once."""

import base64
import gzip
import hashlib
import os

import pytest

from larder.llm import queries, warc

PAGES = "page_id long, url string, html string, digest string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind, name, block, *headers):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x:{name}>", "WARC-Date: 2020-01-02T03:04:05Z", *headers, f"content-length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


HTTP = "Content-Type: application/http; msgtype=response"
RECORDS = [
    record("warcinfo", "info", b"software: made up\r\n", "Content-Type: application/warc-fields"),
    record("request", "ask", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request", "WARC-Concurrent-To: <urn:x:a>", "WARC-Concurrent-To: <urn:x:b>"),
    record("response", "a", b"HTTP/1.1 200 OK\r\nDate: 1\r\n\r\nbody\r\n\r\nWARC/1.0", HTTP, "WARC-Target-URI: http://x.test/a"),
    record("response", "b", b"HTTP/1.1 200 OK\r\nDate: 2\r\n\r\nbody\r\n\r\nWARC/1.0", HTTP, "WARC-Payload-Digest: sha1:WRONG"),
    record("response", "c", b"HTTP/1.1 200 OK\r\n\r\nother", HTTP, "X-Folded: one", "  two"),
    record("resource", "d", b"\xff\x00\n"),
    record("revisit", "e", b"", f"WARC-Payload-Digest: sha1:{digest(b'other')}", "WARC-Profile: made-up"),
    record("revisit", "f", b"", "WARC-Refers-To: <urn:x:elsewhere>", "WARC-Payload-Digest: md5:00"),
]


@pytest.mark.parametrize("kind", ["whole", "each", "plain"])
def test_archives_of_other_tools_come_through(spark, scratch, kind):
    os.mkdir(f"{scratch}/in")
    data = {"whole": gzip.compress(b"".join(RECORDS)), "each": b"".join(map(gzip.compress, RECORDS)), "plain": b"".join(RECORDS)}[kind]
    with open(f"{scratch}/in/x.warc" + ".gz" * (kind != "plain"), "wb") as f:
        f.write(data)
    warc.deduplicate_archives(spark, f"{scratch}/in", f"{scratch}/out", 3)
    found = {r.record_id.removeprefix("urn:x:"): r for r in warc.read_archives(spark, f"{scratch}/out").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "info": ("warcinfo", None), "ask": ("request", None), "a": ("response", None), "b": ("revisit", "urn:x:a"), "c": ("response", None),
        "d": ("resource", None), "e": ("revisit", "urn:x:c"), "f": ("revisit", "urn:x:elsewhere")}
    assert {k: bytes(r.payload) for k, r in found.items() if r.payload} == {
        "info": b"software: made up\r\n", "a": b"body\r\n\r\nWARC/1.0", "c": b"other", "d": b"\xff\x00\n"}
    assert bytes(found["b"].http_header).endswith(b"Date: 2\r\n\r\n") and found["b"].payload_digest == digest(b"body\r\n\r\nWARC/1.0")
    assert found["ask"].other_headers == ["WARC-Concurrent-To: <urn:x:a>", "WARC-Concurrent-To: <urn:x:b>"]
    assert found["c"].other_headers == ["X-Folded: one two"] and found["e"].other_headers == ["WARC-Profile: made-up"]
    assert {r.record_date for r in found.values()} == {"2020-01-02T03:04:05Z"} and found["f"].payload_digest == "md5:00"


def test_a_cut_off_archive_fails(spark, scratch):
    with open(f"{scratch}/x.warc", "wb") as f:
        f.write(RECORDS[5][:-6])
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(spark, scratch).collect()


def test_archived_pages_match_grouping_by_payload(spark, scratch):
    rows = [(5, "http://x.test/5", "same é"), (3, None, "same é"), (3, None, "same é"), (3, "u", "b"), (4, "a\r\nb", "b"), (7, "u", None), (8, "u", ""),
            (None, "u", "same é"), (None, "u", "alone"), (9, "u", "x" * 300_000), (10, "u", "WARC/1.1\r\n\r\n")]
    spark.createDataFrame([(*r, "x") for r in rows], PAGES).write.parquet(f"{scratch}/pages.parquet")
    want, kept = [], set()
    for page, _, html in rows:
        payload = (html or "").encode()
        least = min(p for p, _, h in rows if (h or "") == (html or "") and (p is not None or html == "alone"))
        first = page == least and payload not in kept
        kept |= {payload} if first else set()
        want.append((page, len(payload), digest(payload), "response" if first else "revisit", None if first else least))
    found = queries.archived_pages(spark, scratch).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_archived_pages_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], PAGES).write.parquet(f"{scratch}/pages.parquet")
    assert queries.archived_pages(spark, scratch).count() == 0
