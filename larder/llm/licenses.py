"""Licence scan: canonical digests of whole texts and of their lines, looked up among known licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.license_texts import EQUIVALENT_SPELLINGS, KNOWN_TEXTS

COPYRIGHT_LINE = r"(?im)^[^\p{L}\r\n]*(copyright\b|©)[^\r\n]*(\d{4}|\(c\)|©)[^\r\n]*$"


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces: without punctuation and copyright lines,
    and with one spelling for words that licences spell in several ways."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for variant, standard in EQUIVALENT_SPELLINGS:
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {standard} "))
    return F.trim(words)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """``digest`` and ``license_id`` of known texts."""
    return spark.createDataFrame(texts, "license_id string, text string").select(
        digest(F.col("text")).alias("digest"), "license_id").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it: ``id``, ``license_id``, ``whole_text``
    (the entire document is the licence's text) and ``lines`` (how many lines state it).

    A text matches only as a whole: all of the document, or all of one of its lines. NULL,
    empty texts and texts of punctuation alone match nothing. Rows that repeat an id are
    taken together. Two licences with one canonical text are both reported.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).filter("text is not null")
    parts = rows.select("id", F.posexplode(F.concat(F.array("text"), F.split("text", r"\r?\n"))).alias("place", "part"))
    found = parts.filter("trim(part) != ''").select("id", "place", digest(F.col("part")).alias("digest")).join(known, "digest")
    return found.groupBy("id", "license_id").agg(F.max(F.col("place") == 0).alias("whole_text"), F.sum((F.col("place") > 0).cast("long")).alias("lines"))
