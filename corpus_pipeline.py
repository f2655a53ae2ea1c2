"""A corpus made ready for training: language, exact and near copies, benchmark leaks, tokens.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the stage before it
kept. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontaminate, exact_dedup, language_id, near_dedup, word_bpe
from larder.llm.queries import tokenizer_file
from larder.session import scratch_dir
from larder.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter.

    Without any labelled text there are no languages to tell apart, and every text with a letter stays.
    """
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, model)
    return found.filter(F.col("lang_pred") != language_id.UNDETERMINED).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near copies (80 % of five-word shingles shared), keep the document with the smallest id."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left, and the text that they decode to."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    return word_bpe.encode_texts(docs, spec).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``, each written before the next reads it."""
    root = scratch_dir(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
