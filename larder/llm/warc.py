"""WARC archives written and read with Spark, and their deduplication by revisit records.

Archives are written by Spark's text writer: the line break it adds after a value is the
last byte of the record, so no file is opened outside Spark and payloads keep every byte.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import stored

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# ``http_header`` is the part of an HTTP message before its payload; ``other_headers`` are whole header lines.
RECORD = ("record_id string, record_type string, url string, refers_to string, payload_digest string, record_date string, "
          "content_type string, other_headers array<string>, http_header binary, payload binary")
PLACED = f"place string, {RECORD}"
OWN_COLUMN = {"warc-record-id": "record_id", "warc-type": "record_type", "warc-target-uri": "url", "warc-refers-to": "refers_to",
              "warc-payload-digest": "payload_digest", "warc-date": "record_date", "content-type": "content_type"}
WRITTEN_AFRESH = {"content-length", "warc-block-digest"}
ARCHIVE_BYTES = 16_000_000
BATCH_BYTES = 8_000_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as archives write it."""
    digits = F.sha1(payload)
    letters = []
    for k in range(0, 40, 5):  # five hexadecimal digits are four letters
        part = F.conv(F.substring(digits, k + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(part, bits).bitwiseAND(31) + 1, F.lit(1)) for bits in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archives(records: DataFrame, path: str, per_archive: int) -> None:
    """Write records as gzip-compressed WARC files of at most ``per_archive`` records, without moving them.

    Columns of ``RECORD`` that are absent count as NULL. A NULL payload is written as empty, a NULL
    date as the present time, and any other NULL without its header.
    """
    given = lambda name, kind="string": F.col(name) if name in records.columns else F.lit(None).cast(kind)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", ""))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    digest = given("payload_digest")
    size = sum(F.coalesce(F.octet_length(given(part, "binary")), F.lit(0)) for part in ("http_header", "payload"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", given("record_type")), line("WARC-Record-ID", F.concat(F.lit("<"), given("record_id"), F.lit(">"))),
        line("WARC-Date", F.coalesce(given("record_date"), now)), line("WARC-Target-URI", given("url")),
        line("WARC-Payload-Digest", F.when(digest.contains(":"), digest).otherwise(F.concat(F.lit("sha1:"), digest))),
        line("WARC-Refers-To", F.concat(F.lit("<"), given("refers_to"), F.lit(">"))), line("Content-Type", given("content_type")),
        given("other_headers", "array<string>"), F.concat(F.lit("Content-Length: "), size.cast("string")))
    block = [F.coalesce(given(part, "binary").cast("string"), F.lit("")) for part in ("http_header", "payload")]
    value = F.concat(header, F.lit("\r\n\r\n"), *block, F.lit("\r\n\r"))
    records.select(value.alias("value")).write.option("maxRecordsPerFile", per_archive).option("compression", "gzip").text(path)


def records_per_archive(payloads: DataFrame) -> int:
    """How many of the texts or bytes of a single column fill ``ARCHIVE_BYTES`` on average."""
    sizes = payloads.agg(F.count("*").alias("n"), F.sum(F.octet_length(payloads[payloads.columns[0]])).alias("bytes")).first()
    return max(1, ARCHIVE_BYTES * sizes.n // max(1, sizes.bytes or 0))


def read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Names and values up to the next empty line; a line that begins with white space goes on with the value before it."""
    found: list[tuple[str, str]] = []
    while (line := stream.readline()).strip():
        text = line.decode(errors="replace")
        if text[0] in " \t" and found:
            found[-1] = found[-1][0], f"{found[-1][1]} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            found.append((name.strip(), value.strip()))
    return found


def read_record(stream: BinaryIO) -> dict | None:
    """The next record with the columns of ``RECORD``, or None at the end."""
    while (line := stream.readline()) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    headers = read_headers(stream)
    record = {OWN_COLUMN[n.lower()]: v for n, v in headers if n.lower() in OWN_COLUMN}
    for name in record.keys() & {"record_id", "refers_to", "url"}:
        record[name] = record[name].removeprefix("<").removesuffix(">")
    record["other_headers"] = [f"{n}: {v}" for n, v in headers if n.lower() not in OWN_COLUMN.keys() | WRITTEN_AFRESH]
    size = next(int(v) for n, v in headers if n.lower() == "content-length")
    payload = stream.read(size)
    if len(payload) < size:
        raise ValueError(f"record {record.get('record_id')} is cut off")
    if record.get("content_type", "").lower().startswith("application/http"):
        end = payload.find(b"\r\n\r\n") + 4
        end = end if end > 3 else len(payload)
        record["http_header"], payload = payload[:end], payload[end:]
    record["payload"] = payload
    if record.get("record_type") in ("response", "resource"):
        record["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    elif "payload_digest" in record:
        record["payload_digest"] = record["payload_digest"].removeprefix("sha1:")
    return record


def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of archives, compressed as a whole, record by record or not at all."""
    texts = ["place", "record_id", "record_type", "url", "refers_to", "payload_digest", "record_date", "content_type"]
    schema = pa.schema([(n, pa.string()) for n in texts] + [("other_headers", pa.list_(pa.string())), ("http_header", pa.binary()), ("payload", pa.binary())])
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = content.as_buffer()
            stream = io.BytesIO(data)
            if data[:2].to_pybytes() == b"\x1f\x8b":
                stream = gzip.GzipFile(fileobj=stream)
            rows, held, number = [], 0, 0
            while record := read_record(stream):
                rows.append({"place": f"{path}#{number}", **record})
                number += 1
                held += len(record["payload"]) + 1000
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives (``.warc`` or ``.gz``) in a folder: ``place``, which tells records with
    one id apart, and the columns of ``RECORD``.

    Digests of responses and resources are computed from their payloads, as archives may lack them or
    state them for another form of the payload. A broken archive fails the read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc}").load(path)
    return files.select("path", "content").mapInArrow(parse_archives, PLACED)


def resolve_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """For each record its type and reference once equal payloads are stored only once.

    Only headers (id, digest, length) are shuffled. Of responses and resources with one digest and at
    least ``least_bytes`` of payload, the first by ``order`` (NULL last) keeps its type and the others
    revisit it; smaller ones stay. Revisit records that come in already go to the record with their
    digest; one without such a record keeps its reference. Records of other types stay as they are.
    Returns ``place``, ``new_type`` and ``new_refers_to``.
    """
    headers = stored(records.select("place", "record_id", "record_type", "refers_to", "payload_digest", order.alias("rank"),
                                    F.coalesce(F.octet_length("payload"), F.lit(0)).alias("bytes")), "warc-headers")
    whole = F.col("record_type").isin("response", "resource") & (F.col("bytes") >= least_bytes)
    first = F.min(F.struct(F.col("rank").isNull(), "rank", "place", "record_id"))
    originals = stored(headers.filter(whole).groupBy("payload_digest").agg(first.alias("first")).select(
        "payload_digest", F.col("first.place").alias("original_place"), F.col("first.record_id").alias("original")), "warc-originals")
    came_in = F.col("record_type") == "revisit"
    again = whole & (F.col("original_place") != F.col("place"))
    return headers.join(originals, "payload_digest", "left").select(
        "place", F.when(again, "revisit").otherwise(F.col("record_type")).alias("new_type"),
        F.when(again | (came_in & F.col("original_place").isNotNull()), F.col("original")).otherwise(F.col("refers_to")).alias("new_refers_to"))


def deduplicate_archives(spark: SparkSession, source: str, target: str, per_archive: int, order: Column | None = None, least_bytes: int = 0) -> None:
    """Read the archives in ``source`` and write them to ``target`` with each payload once:
    repeated ones become revisit records, which keep their HTTP header, and all headers are written afresh."""
    records = read_archives(spark, source)
    resolved = resolve_revisits(records, F.col("record_id") if order is None else order, least_bytes)
    turned = (F.col("new_type") == "revisit") & (F.col("record_type") != "revisit")
    fresh = records.join(resolved, "place").withColumns({
        "record_type": F.col("new_type"), "refers_to": F.col("new_refers_to"),
        "other_headers": F.when(turned, F.array_append("other_headers", F.lit(REVISIT_PROFILE))).otherwise(F.col("other_headers")),
        "payload": F.when(~F.coalesce(turned, F.lit(False)), F.col("payload"))})
    write_archives(fresh, target, per_archive)


def with_originals(records: DataFrame) -> DataFrame:
    """Headers of records with ``payload_bytes``; a revisit has those of the record it refers to."""
    headers = stored(records.select("record_id", "record_type", "url", "refers_to", "payload_digest",
                                    F.octet_length("payload").cast("bigint").alias("own_bytes")), "warc-records")
    revisit = F.coalesce(F.col("record_type") == "revisit", F.lit(False))
    # Records may share an id or a payload, but those with both have one length.
    originals = headers.filter("record_type in ('response', 'resource')").groupBy("record_id", "payload_digest").agg(
        F.min("own_bytes").alias("payload_bytes")).toDF("original", "digest", "payload_bytes")
    revisits = headers.filter(revisit).join(
        originals, F.col("refers_to").eqNullSafe(F.col("original")) & (F.col("payload_digest") == F.col("digest")), "left")
    return headers.filter(~revisit).withColumn("payload_bytes", F.col("own_bytes")).unionByName(
        revisits.drop("original", "digest")).drop("own_bytes")
