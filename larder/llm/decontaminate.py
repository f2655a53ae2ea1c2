"""Search for benchmark passages in documents, allowing for edits.

Texts are compared by their letters and digits alone, whatever their script, with case
folded, so changed case, punctuation or line breaks cost nothing. A passage of m characters
that occurs with at most e edits shares at least m + 1 - q - q * e of its q-grams with the
document, all on neighbouring diagonals (position in the document minus position in the
passage). Shared q-grams are counted per passage in overlapping bands of diagonals; regions
that reach this count are verified by an alignment within the band.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrow import text_runs
from larder.session import scratch_dir, stored

Q = 8  # characters of a q-gram, but for short passages
SLOTS = 22  # bits of the table that screens q-grams
MIX = 0x9E3779B97F4A7C15


@cache
def folded_characters() -> np.ndarray:
    """For each code point its folded form, or 0 if it is no letter, digit or mark."""
    kept = (ord(c.casefold()[0]) if unicodedata.category(c)[0] in "LNM" else 0 for c in map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(kept, np.uint32, sys.maxunicode + 1)


def comparable(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded letters and digits of UTF-8 bytes, and where the bytes of each begin and end."""
    begin = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.append(data, np.zeros(3, np.uint8))
    code = data[begin].astype(np.uint32)
    width = 1 + (code >= 0xC0) + (code >= 0xE0) + (code >= 0xF0)
    wide = np.flatnonzero(width > 1)
    value, size = code[wide] & (0x7F >> width[wide]).astype(np.uint32), width[wide]
    for k in (1, 2, 3):
        value = np.where(size > k, value << 6 | padded[begin[wide] + np.minimum(k, size)] & 0x3F, value)
    code[wide] = np.minimum(value, sys.maxunicode)
    letters = folded_characters()[code]
    kept = np.flatnonzero(letters)
    return letters[kept], begin[kept], begin[kept] + width[kept]


def grams(text: np.ndarray, q: int) -> np.ndarray:
    """A number for every run of ``q`` characters; different runs may share one, which only costs a verification."""
    count = max(0, len(text) - q + 1)
    value = np.zeros(count, np.uint64)
    for k in range(q):
        value = value * np.uint64(MIX) + text[k:k + count]
    return value ^ value >> np.uint64(32)


def slots(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(MIX)) >> np.uint64(64 - SLOTS)


def edit_budget(length: int, percent: int) -> int:
    """Allowed edits: the given share of the passage."""
    return length * percent // 100


def gram_size(length: int, percent: int) -> int:
    """Longest q-gram, up to ``Q``, of which one is left unchanged by the allowed edits."""
    return min(Q, length // (edit_budget(length, percent) + 1))


@dataclass
class Passages:
    """q-gram index of passages with one size of q-grams."""

    ids: list
    texts: list[np.ndarray]
    percent: int
    q: int = Q

    def __post_init__(self) -> None:
        values = [grams(t, self.q) for t in self.texts]
        value = np.concatenate([*values, np.empty(0, np.uint64)])
        order = np.argsort(value, kind="stable")
        self.values, self.first = np.unique(value[order], return_index=True)
        self.first = np.append(self.first, len(value))
        self.item = np.repeat(np.arange(len(values)), [len(v) for v in values])[order]
        self.at = np.concatenate([*(np.arange(len(v)) for v in values), np.empty(0, int)])[order].astype(int)
        self.screen = np.zeros(1 << SLOTS, bool)
        self.screen[slots(self.values)] = True
        length = np.array([len(t) for t in self.texts], int)
        self.edits = np.array([edit_budget(n, self.percent) for n in length], int)
        self.least = length + 1 - self.q - self.q * self.edits

    def regions(self, text: np.ndarray) -> list[tuple[int, int, int]]:
        """(passage, lowest and highest diagonal) of the bands with enough shared q-grams."""
        value = grams(text, self.q)
        at = np.flatnonzero(self.screen[slots(value)])
        found = np.searchsorted(self.values, value[at])
        real = found < len(self.values)
        real[real] = self.values[found[real]] == value[at[real]]
        at, found = at[real], found[real]
        if not len(at):
            return []
        copies = self.first[found + 1] - self.first[found]
        entry = np.repeat(self.first[found] - (copies.cumsum() - copies), copies) + np.arange(copies.sum())
        item, diagonal = self.item[entry], np.repeat(at, copies) - self.at[entry]
        width = self.edits[item] + 1
        band = (diagonal + len(text)) // width  # each band reaches over the next one
        keys = np.concatenate([item * (4 * len(text) + 4) + band, item * (4 * len(text) + 4) + band - 1])
        keys, counts = np.unique(keys, return_counts=True)
        item, band = keys // (4 * len(text) + 4), keys % (4 * len(text) + 4)
        good = counts >= self.least[item]
        low = band * (self.edits[item] + 1) - len(text)
        return list(zip(item[good].tolist(), low[good].tolist(), (low + 2 * self.edits[item] + 1)[good].tolist()))


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``passage`` into a stretch of ``text`` within the diagonals
    ``low`` to ``high``: (edits, begin, end), or None above ``most``."""
    for start in range(max(low, 0), min(high, len(text) - len(passage)) + 1):
        if text[start] == passage[0] and np.array_equal(text[start:start + len(passage)], passage):
            return 0, start, start + len(passage)
    low, high = low - most, high + most
    diagonals = np.arange(low, high + 1)
    far = len(passage) + len(text) + 1
    cost, begin = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far), diagonals.copy()
    steps = np.arange(len(diagonals))
    for i, letter in enumerate(passage):
        at = diagonals + i  # place in the text of the letter that this one is set against
        inside = (at >= 0) & (at < len(text))
        equal = np.zeros(len(at), bool)
        equal[inside] = text[at[inside]] == letter
        same = np.where(inside, cost + ~equal, far)
        above = np.append(cost[1:] + 1, far)
        new, source = np.minimum(same, above), np.where(same <= above, begin, np.append(begin[1:], 0))
        run = np.minimum.accumulate((new - steps) * len(steps) * 2 + steps)  # insertions move along the row
        best = run % (len(steps) * 2)
        cost, begin = new[best] + steps - best, source[best]
        cost[(at + 1 < 0) | (at + 1 > len(text))] = far
        if cost.min() > most:
            return None
    best = int(cost.argmin())
    return int(cost[best]), int(begin[best]), int(diagonals[best] + len(passage))


def index_passages(ids: list, texts: list[str], percent: int, least_letters: int) -> list[Passages]:
    """The passages with at least ``least_letters`` letters and digits, by the size of their q-grams."""
    by_size: dict[int, tuple[list, list]] = {}
    for name, text in zip(ids, texts):
        letters = comparable(np.frombuffer(text.encode(), np.uint8))[0]
        if len(letters) >= max(1, least_letters):
            group = by_size.setdefault(gram_size(len(letters), percent), ([], []))
            group[0].append(name)
            group[1].append(letters)
    return [Passages(*group, percent, q) for q, group in sorted(by_size.items())]


def passage_finder(indexes: list[Passages], item_type: pa.DataType):
    """A function from Arrow batches of texts to lists of the passages found in each."""
    kind = pa.list_(pa.struct([("item_id", item_type), ("begin", pa.int64()), ("end", pa.int64()), ("edits", pa.int32()), ("similarity", pa.float64())]))

    def hits(passages: Passages, text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, tuple]]:
        """(row, passage, (edits, begin, end) in the row's letters), the best one of each stretch."""
        best: dict[tuple[int, int, int], tuple] = {}
        for item, low, high in passages.regions(text):
            passage = passages.texts[item]
            row = int(np.searchsorted(bounds, min(max(low + len(passage) // 2, 0), len(text) - 1), side="right")) - 1
            a, b = int(bounds[row]), int(bounds[row + 1])
            hit = align(passage, text[a:b], low - a, high - a, int(passages.edits[item]))
            if hit:
                key = row, item, hit[2] // max(1, len(passage) // 2)
                best[key] = min(best.get(key, hit), hit)
        for (row, item, _), hit in sorted(best.items()):
            yield row, item, hit

    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found: list[list[dict]] = [[] for _ in range(len(column))]
            for first, _, data, offsets in text_runs(column, 1 << 20):
                text, begins, ends = comparable(data)
                bounds = np.searchsorted(begins, offsets)
                for passages in indexes:
                    for row, item, (edits, begin, end) in hits(passages, text, bounds):
                        a = int(bounds[row])
                        found[first + row].append({
                            "item_id": passages.ids[item], "begin": int(begins[a + begin] - offsets[row]), "end": int(ends[a + end - 1] - offsets[row]),
                            "edits": edits, "similarity": 1 - edits / len(passages.texts[item])})
            yield pa.array(found, kind)

    find.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return find


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text: str = "text",
                  percent: int = 10, block_bytes: int = 4_000_000, least_letters: int = 8) -> DataFrame:
    """``doc`` (struct of the document's own columns) and ``found``, the list of passages in it:
    item id, first and last byte of the stretch in the UTF-8 text, edits, similarity.

    Up to ``percent`` edits (below 50) per hundred letters and digits are allowed. Passages with fewer than
    ``least_letters`` of them are single words, which clean documents hold too, and are found nowhere, as is
    NULL; NULL and empty texts hold none. Repeated benchmark rows count once.

    The benchmark is sent to the tasks in blocks of about ``block_bytes``. With more than one block, what is
    found of each is written before the next is read, so the benchmark may have any size.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[text_col].alias("text"))
    items = benchmark.select(benchmark[item_col].alias("id"), benchmark[item_text].alias("text")).filter("text is not null").distinct()
    kind = found_type(dict(items.dtypes)["id"])
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes

    def search(k: int):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toArrow()
        indexes = index_passages(block.column("id").to_pylist(), block.column("text").to_pylist(), percent, least_letters)
        return F.arrow_udf(passage_finder(indexes, block.schema.field("id").type), kind)("text")

    if blocks == 1:
        return rows.select("doc", search(0).alias("found"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "searched-documents")
    path = f"{scratch_dir(docs.sparkSession, 'found-passages')}/table"
    for k in range(blocks):
        rows.select("row", search(k).alias("found")).filter("size(found) > 0").write.mode("append").parquet(path)
    found = docs.sparkSession.read.schema(f"row bigint, found {kind}").parquet(path).groupBy("row").agg(F.flatten(F.collect_list("found")).alias("found"))
    return rows.join(found, "row", "left").select("doc", F.coalesce("found", F.array().cast(kind)).alias("found"))


def found_type(item_type: str) -> str:
    return f"array<struct<item_id:{item_type},begin:bigint,end:bigint,edits:int,similarity:double>>"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", percent: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    return find_passages(docs, benchmark, text_col, percent=percent).filter("size(found) = 0").select("doc.*")
