"""Language identification by word frequencies, backing off to character n-grams.

A word that the model knows adds its log frequency in each language. An unseen word
is scored by the longest of its character n-grams that are known, then by shorter
ones. The model is learned with Spark from labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.workers import held
from larder.session import stored

LETTERS = regex.compile(r"\p{L}+")
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of known words and of n-grams (words padded with spaces)."""

    languages: tuple[str, ...]
    words: tuple[tuple[str, tuple[float, ...]], ...]
    grams: tuple[tuple[str, tuple[float, ...]], ...]
    longest: int


def log_frequencies(counts: DataFrame, key: str, languages: list[str], most: int) -> tuple:
    """The ``most`` frequent keys with their smoothed log frequency in each language."""
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    top = counts.groupBy(key).agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    rows = top.orderBy(F.desc("n"), key).limit(most).collect()
    return tuple((r[key], tuple(math.log((r.by.get(x, 0) + 0.5) / (totals.get(x, 0) + 0.5 * len(rows))) for x in languages))
                 for r in rows)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    texts_per_language: int = 2000, most_words: int = 40_000, most_grams: int = 40_000, longest: int = 4) -> LanguageModel:
    """Learn from the labelled texts (rows without a text or label are skipped).

    About ``texts_per_language`` whole texts of each language are used, chosen by a hash of
    their id; this bound, ``most_words`` and ``most_grams`` fix the size of the model.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / n)).otherwise(share)
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter("word != ''")
    words = stored(words.groupBy("lang", "word").agg(F.count("*").alias("n")), "language-words")
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))), lambda i, n=n: F.substring(padded, i, F.lit(n)))
        for n in range(1, longest + 1)]))
    grams = words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    languages = sorted(sizes)
    return LanguageModel(tuple(languages), log_frequencies(words, "word", languages, most_words),
                         log_frequencies(grams, "gram", languages, most_grams), longest)


class Identifier:
    """Scores texts; keeps the scores of stretches of text between white space, those of known words for good."""

    def __init__(self, model: LanguageModel, max_cached: int = 100_000):
        self.languages, self.longest = model.languages, model.longest
        self.words = {word: i for i, (word, _) in enumerate(model.words)}
        self.grams = {gram: i for i, (gram, _) in enumerate(model.grams, len(self.words) + 1)}
        frequencies = [f for _, f in model.words] + [(0.0,) * len(self.languages)] + [f for _, f in model.grams]
        self.frequencies = np.array(frequencies).reshape(len(frequencies), -1)
        self.places = dict(self.words)
        self.scores = np.ones((len(self.words) + max_cached, len(self.languages) + 1))
        self.scores[:len(self.words), :-1] = self.frequencies[:len(self.words)]

    def rows_of(self, word: str) -> list[int]:
        """Rows of ``frequencies`` whose mean scores the word: its own, or those of its longest known n-grams."""
        if word in self.words:
            return [self.words[word]]
        padded = f" {word} "
        for n in range(self.longest, 0, -1):
            rows = [row for i in range(len(padded) - n + 1) if (row := self.grams.get(padded[i:i + n]))]
            if rows:
                return rows
        return []

    def learn(self, chunks: list[str]) -> None:
        """Score new chunks: the sum over their words, and in the last column the number of words."""
        rows, weights, starts, counts = [], [], [], []
        for chunk in chunks:
            words = [chunk] if chunk.isalpha() else LETTERS.findall(chunk)
            starts.append(len(rows))
            counts.append(len(words))
            rows.append(len(self.words))  # a row of zeros, so that no chunk is without one
            weights.append(0.0)
            for word in words:
                own = self.rows_of(word)
                rows += own
                weights += [1 / len(own)] * len(own) if own else []
        begin = len(self.places)
        end = begin + len(chunks)
        self.scores[begin:end, :-1] = np.add.reduceat(self.frequencies[rows] * np.array(weights)[:, None], starts)
        self.scores[begin:end, -1] = counts
        self.places.update(zip(chunks, range(begin, end)))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and its posterior probability with equal priors; ``und`` and 0 without letters."""
        totals = np.zeros(self.scores.shape[1])
        chunks = (text or "").lower().split()
        for start in range(0, len(chunks), 10_000):
            part = chunks[start:start + 10_000]
            found = list(map(self.places.get, part))
            if None in found:
                new = {chunk for chunk, place in zip(part, found) if place is None}
                if len(self.places) + len(new) > len(self.scores):
                    self.places = dict(self.words)
                    new = set(part).difference(self.places)
                self.learn(sorted(new))
                found = list(map(self.places.get, part))
            totals += self.scores[found].sum(axis=0)
        if not totals[-1] or not self.languages:
            return UNDETERMINED, 0.0
        odds = np.exp(totals[:-1] - totals[:-1].max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``doc`` (struct of the row's own columns), ``lang_pred`` and ``score`` (0 to 1) for each row.

    Only the text is looked at, all of it. A text that is NULL or has no letter, or any
    text under a model without languages, gives ``und`` with score 0.
    """
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = held(Identifier, model)
        for column in texts:
            found = [identifier.identify(t) for t in column.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                                             ["lang", "score"])

    identify.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(identify, "lang string, score double")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), found(docs[text_col]).alias("found"))
    return rows.select("doc", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
