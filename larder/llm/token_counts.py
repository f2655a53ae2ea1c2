"""Token counts with a cache keyed by content and tokenizer.

Counts are stored under the digest of the text and the digest of the tokenizer
file. A run joins its documents to the stored counts, encodes each distinct missing
text once, and appends the new counts, so unchanged texts are never encoded again
and a new tokenizer version never reads old counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "content string, tokenizer string, n_tokens bigint"


def piece_counter(model: bytes):
    """A function that counts the tokens of Arrow batches of (content, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = encoder.encode(part.column(1).to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(len, ids), pa.int64())], ["content", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, cache_path: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_bytes`` and ``n_tokens`` of the whole text.

    NULL counts as empty text, with no tokens. Nothing else about a text is normalised,
    as this kind of tokenizer gives every byte, white space too, a meaning. No begin, end
    or other special tokens are added. The cache is a Parquet folder that this function
    creates or appends to; rows that two runs added twice are read once.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(docs[id_col].alias("id"), F.sha2(text, 256).alias("content"), text.alias("text"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def stored_counts() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return cache.filter(F.col("tokenizer") == version).groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))

    missing = texts.select("content", "text").join(stored_counts(), "content", "left_anti").dropDuplicates(["content"])
    counted = missing.mapInArrow(piece_counter(model), "content string, n_tokens bigint")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)
    sizes = texts.select("id", "content", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sizes.join(stored_counts(), "content").select("id", "n_bytes", "n_tokens")
