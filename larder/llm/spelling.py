"""Spelling variants: words that are one letter apart, and the common form that each belongs to.

Words within one edit are found by pivotal grams. All bigrams have one order, the rarest first. Each
word indexes two bigrams that don't overlap (its pivots), of which one edit leaves at least one whole,
and probes the index with its prefix: the first three bigrams in that order, which hold the pivots.
An edit lies behind the first pivot or before the second. So the first only meets the same bigram
where everything up to it is equal, and the second where everything from it on is equal, in words of
fitting length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import stored

RUN = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GRAM_SLOTS = 1 << 16  # bigrams are counted by a hash of this many values, so that their counts are of bounded size
KEYS = "key binary, word string, n bigint, last bigint, pivot boolean"


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other letters unchanged."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``word`` for every run of Latin letters in the texts, A-Z in lower case. NULL texts have none."""
    runs = docs.select(docs[id_col].alias("id"), F.explode(F.regexp_extract_all(docs[text_col], F.lit(RUN), F.lit(0))).alias("run"))
    return runs.select("id", lower_ascii(F.col("run")).alias("word"))


def frequent_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct words (column ``word``) of at least ``min_length`` letters that occur ``min_count`` times: ``word``, ``n``."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def gram_slot(gram: Column) -> Column:
    return F.crc32(gram.cast("binary")) % GRAM_SLOTS


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many bigrams of the words fall into each slot."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    slots = words.select(F.explode(F.transform(places, lambda i: gram_slot(F.substring("word", i, 2)))).alias("slot"))
    counts = np.zeros(GRAM_SLOTS, np.int64)
    for slot, n in slots.groupBy("slot").count().toLocalIterator():
        counts[slot] = n
    return counts


def cheapest_pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two bigrams that don't overlap and are the rarest together, from (place, cost) by place.

    One pass: the best pair that ends at a place joins it to the best single one that ends two places before.
    """
    none = (1 << 62, -1)
    near, far, pair = none, none, (1 << 62, -1, -1)  # far: the best single bigram two or more places back
    previous = -1
    for place, cost in grams:
        if place > previous + 1:
            far = min(far, near)
        pair = min(pair, (far[0] + cost, far[1], place))
        far, near = min(far, near), (cost, place)
        previous = place
    return pair[1], pair[2]


def gram_keys(counts: np.ndarray):
    """Function that turns Arrow batches of (word, n) into index and probe rows."""
    from zlib import crc32

    order = np.empty(GRAM_SLOTS, np.int64)
    order[np.argsort(counts, kind="stable")] = np.arange(GRAM_SLOTS)
    known: dict[str, int] = {}

    def rank(gram: str) -> int:
        """Place of a bigram in the order of all bigrams; those of one slot are told apart by their letters."""
        if gram not in known:
            known[gram] = int(order[crc32(gram.encode()) % GRAM_SLOTS]) << 42 | ord(gram[0]) << 21 | ord(gram[1])
        return known[gram]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ranks = [rank(word[i:i + 2]) for i in range(len(word) - 1)]
                last = sorted(ranks)[2]
                prefix = [i for i, r in enumerate(ranks) if r <= last]
                pivots = cheapest_pivots([(i, int(counts[crc32(word[i:i + 2].encode()) % GRAM_SLOTS])) for i in prefix])
                for i in prefix:
                    for side, text, pivot in (("<", word[:i + 2], pivots[0]), (">", word[i:], pivots[1])):
                        found.append((f"{side}{len(word)}{text}", word, n, last, False))
                        if i == pivot:
                            found += [(f"{side}{size}{text}", word, n, last, True) for size in range(len(word) - 1, len(word) + 2)]
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, [pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.bool_()])], names=["key", "word", "n", "last", "pivot"])

    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``word``, ``n``) that differ by one inserted, deleted or replaced letter:
    ``word``, ``n``, ``near``, ``near_n``, each pair in both directions.

    Words need four letters or more, as shorter ones don't have two bigrams apart and a third.
    """
    keys = stored(words.mapInArrow(gram_keys(gram_counts(words)), KEYS), "gram-keys")
    index = keys.where("pivot").select("key", "word", "n", "last")
    probes = keys.where("NOT pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"))
    # Of two words, the one whose prefix ends first is found through its pivots.
    met = index.join(probes, "key").where("last <= near_last AND word <> near").where(F.levenshtein("word", "near", 1) == 1)
    swapped = [F.col(c).alias(name) for c, name in (("near", "word"), ("near_n", "n"), ("word", "near"), ("n", "near_n"))]
    return met.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(*swapped)))).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends. Every round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """One row per distinct word (``word``, ``n``) with the common word that it is a variant of.

    ``form`` is the most frequent word one letter away (ties: the first in code-point order) if it
    occurs at least ``ratio`` times as often (2 or more), else NULL with ``form_n``. ``root`` is where
    following forms ends, the word itself if it has none. ``n_near`` counts the words one letter away.
    """
    words = stored(words.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    taken = -F.col("best.less") >= ratio * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("best.form")).alias("form"),
                                F.when(taken, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
