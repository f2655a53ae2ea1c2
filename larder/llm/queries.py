"""Corpus jobs over a folder of tables, each ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontaminate, exact_dedup, language_id, licenses, line_dedup, near_dedup, packing, sharding, token_counts, warc, word_bpe
from larder.session import scratch_dir
from larder.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the row that stays of its group of equal texts."""
    found = exact_dedup.find_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), sharding.text_key(F.col("text")).alias("key"))
    return sharding.shard_by_bytes(rows, 8).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of the learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.learn_languages(docs.filter(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = token_counts.count_tokens(docs, f"{scratch_dir(spark, 'token-counts')}/cache", model)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    encoded = word_bpe.encode_texts(read_table(spark, folder, "documents"), spec)
    return encoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the group of documents that share 85 % of their five-word shingles."""
    found = near_dedup.find_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"), percent=85)
    return found.select("doc.doc_id", "n_shingles", "component_id", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark passage found in a document: where, and with how many edits."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc.doc_id", F.explode("found").alias("hit")).select("doc_id", "hit.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages archived as WARC records, deduplicated, and read back: which record holds
    each page's payload."""
    root = scratch_dir(spark, "archived-pages")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    table = read_table(spark, folder, "pages")
    pages = table.select(
        F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")).alias("record_id"), F.lit("response").alias("record_type"), "url",
        F.lit(None).cast("string").alias("refers_to"), warc.payload_digest(payload).alias("payload_digest"), payload.alias("payload"))
    number = lambda column: F.substring_index(column, ":", -1).cast("bigint")
    per_archive = warc.records_per_archive(table.select("html"))
    warc.write_archives(pages, f"{root}/captured", per_archive)
    warc.deduplicate_archives(spark, f"{root}/captured", f"{root}/deduplicated", per_archive, order=number("record_id"))
    return warc.with_originals(warc.read_archives(spark, f"{root}/deduplicated")).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "url")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state, as their whole text or in a line of their own."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"), licenses.known_licenses(spark))
    return found.withColumnRenamed("id", "doc_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents with its class of equal lines and its number of near lines."""
    return line_dedup.find_repeated_lines(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: where each piece lies, with a checksum of its ids."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    pieces = packing.pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), spec)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
