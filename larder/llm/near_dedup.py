"""Near-duplicate documents: an inverted join on MinHash signatures, confirmed on full sets.

1. Each document gets its set of word shingles and a signature of ``COORDINATES`` values.
   Documents with equal sets form a class; one of them stands for it from here on.
2. Classes are posted under each (coordinate, value) pair. Two sets above the similarity
   bound agree in at least ``required`` coordinates, so they meet in the prefix of
   ``COORDINATES - required + 1`` coordinates: only that prefix is posted. Values that one
   class alone has are skipped. Within a posting list agreeing coordinates are counted, and
   one link is kept for each two groups that the list connects, never all pairs.
3. Components of these links hold every pair that can be similar enough. Within each, full
   sets are compared, skipping classes that are already connected.

Long lists and large components are cut into blocks, and each pair of blocks is a unit of
work of its own, so none grows with the largest group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import Forest, connected_components
from larder.llm.shingles import mixed, shingle_sets
from larder.llm.workers import release_held
from larder.session import stored

COORDINATES = 64
MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
LIST_BLOCK = 2_000  # classes of a posting list compared at once
SET_BLOCK = 1_000_000  # shingles of a component compared at once


def required_matches(similarity: float, miss: float = 1e-6) -> int:
    """Coordinates in which two sets of this similarity agree, but for a chance of ``miss``."""
    below = 0.0
    for t in range(COORDINATES + 1):
        below += math.comb(COORDINATES, t) * similarity**t * (1 - similarity) ** (COORDINATES - t)
        if below > miss:
            return max(t, 1)
    return COORDINATES


def signature(shingles: np.ndarray) -> np.ndarray:
    """The upper half of the smallest image of the set under each of the permutations."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        np.minimum(least, (part[:, None] * MULTIPLIERS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_held()
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for s in shingle_sets(batch.column(2)):
            sizes.append(len(s))
            digests.append(np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(s)) if len(s) else 0], np.uint64).tobytes())
            signatures.append(signature(s).tobytes() if len(s) else b"")
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["row", "id", "n", "digest", "signature"])


def in_blocks(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """Deal the rows of each ``group`` to ``blocks`` blocks and repeat each row for every
    pair of blocks it is in; units of work (``group``, ``p``, ``q``) come out contiguous."""
    own = F.pmod(F.xxhash64("row"), F.col(blocks))
    pairs = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1)))
    pairs = pairs.withColumns({"p": F.least("own", "other"), "q": F.greatest("own", "other")}).drop("own", "other", blocks)
    return pairs.repartition(group, "p", "q").sortWithinPartitions(group, "p", "q")


def per_unit(work: Callable[[pa.RecordBatch, np.ndarray], list[tuple[int, int]]]) -> Callable:
    """Turn ``work`` on whole units into a function on sorted Arrow batches. It gets several
    units at once with the number of each row's unit, and returns links between rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        rest: list[pa.RecordBatch] = []

        def links(table: pa.RecordBatch, unit: np.ndarray) -> pa.RecordBatch:
            found = work(table, unit)
            rows = table.column("row").to_numpy()
            a, b = (rows[np.array([x[k] for x in found], np.int64)] for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        def numbered(table: pa.RecordBatch) -> np.ndarray:
            keys = np.stack([table.column(c).to_numpy() for c in (0, "p", "q")])
            return np.append(0, (keys[:, 1:] != keys[:, :-1]).any(axis=0).cumsum())

        for batch in batches:
            if not len(batch):
                continue
            rest.append(batch)
            if all(batch.column(c)[len(batch) - 1] == rest[0].column(c)[0] for c in (0, "p", "q")):
                continue
            table = pa.concat_batches(rest)
            unit = numbered(table)
            whole = int(np.searchsorted(unit, unit[-1]))
            rest = [table.slice(whole)]
            if whole:
                yield links(table.slice(0, whole), unit[:whole])
        if rest:
            table = pa.concat_batches(rest)
            yield links(table, numbered(table))

    return run


def matching_signatures(required: int) -> Callable:
    """Links between classes of a posting list that agree in ``required`` coordinates."""
    def work(table: pa.RecordBatch, unit: np.ndarray) -> list[tuple[int, int]]:
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint64).reshape(len(table), -1).view(np.uint8)
        forest = Forest(len(table))
        left, lag = np.arange(len(table)), 1
        while True:
            left = left[left + lag < len(table)]
            left = left[unit[left] == unit[left + lag]]
            if not len(left):
                return forest.links
            apart = left[forest.root[left] != forest.root[left + lag]]
            for part in np.array_split(apart, 1 + len(apart) // 20_000):
                agree = np.count_nonzero(marks[part] == marks[part + lag], axis=1) >= required
                forest.join(part[agree], part[agree] + lag)
            lag += 1

    return per_unit(work)


def similar_sets(percent: int) -> Callable:
    """Links between classes of a component whose full sets are similar enough."""
    def work(table: pa.RecordBatch, unit: np.ndarray) -> list[tuple[int, int]]:
        links = []
        for start, end in zip(*(f(unit) for f in (lambda u: np.flatnonzero(np.append(True, u[1:] != u[:-1])),
                                                  lambda u: np.flatnonzero(np.append(u[1:] != u[:-1], True)) + 1))):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles").slice(start, end - start)]
            order = np.argsort([len(s) for s in sets], kind="stable")
            sizes = np.array([len(sets[i]) for i in order])
            values, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
            begins = np.append(0, sizes.cumsum())
            inside, forest = np.zeros(len(values), bool), Forest(len(order))
            for i in range(len(order) - 1):
                last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
                if last <= i + 1 or (forest.root[i + 1:last] == forest.root[i]).all():
                    continue
                inside[ids[begins[i]:begins[i + 1]]] = True
                common = np.add.reduceat(inside[ids[begins[i + 1]:begins[last]]], begins[i + 1:last] - begins[i + 1], dtype=np.int64)
                inside[ids[begins[i]:begins[i + 1]]] = False
                near = i + 1 + np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:last] - common))
                forest.join(np.full(len(near), i), near)
            links += [(start + order[a], start + order[b]) for a, b in forest.links]
        return links

    return per_unit(work)


def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_held()
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column(3))], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:3], sets], ["component", "row", "blocks", "shingles"])


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document with the group of near copies that it belongs to.

    Two documents are linked when their sets of five-word shingles overlap by at least
    ``percent`` % of their union; groups are the components of these links. Returns ``doc``
    (struct of the document's own columns), ``n_shingles``, ``component_id`` (the smallest id
    of the group) and ``kept`` (true for one row of the group, which has that id). A text that
    is NULL, empty or white space is linked with nothing. NULL ids come last in a group.
    """
    content = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")),
                     "near-dedup-content")
    kind = dict(docs.dtypes)[id_col]
    own_id, text = F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text")
    prints = stored(content.select("row", own_id, text).mapInArrow(
        fingerprints, f"row bigint, id {kind}, n bigint, digest binary, signature binary"), "near-dedup-signatures")
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    classes = stored(prints.filter("n > 0").groupBy("n", "digest").agg(F.min(first).alias("first"), F.first("signature").alias("signature"))
                     .withColumn("row", F.col("first.row")), "near-dedup-classes")

    required = required_matches(percent / 100)
    posted = COORDINATES - required + 1
    keys = F.transform(F.sequence(F.lit(0), F.lit(posted - 1)), lambda k: F.xxhash64(k, F.substring("signature", k * 4 + 1, F.lit(4))))
    postings = classes.select("row", F.explode(keys).alias("list"))
    shared = postings.groupBy("list").agg(F.count("*").alias("size")).filter("size > 1")
    marks = F.concat(*[F.substring("signature", 4 * k + 1, 1) for k in range(COORDINATES)])
    lists = postings.join(shared, "list").join(classes.select("row", marks.alias("marks")), "row").select(
        "list", "row", "marks", F.ceil(F.col("size") / LIST_BLOCK).alias("blocks"))
    links = in_blocks(lists, "list", "blocks").mapInArrow(matching_signatures(required), "a bigint, b bigint")

    members = connected_components(links).withColumnRenamed("node", "row").join(classes.select("row", "n"), "row")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / SET_BLOCK).alias("blocks"))
    members = stored(members.join(blocks, "component").select("component", "row", "blocks"), "near-dedup-members")
    sets = members.join(content.select("row", text), "row").select("component", "row", "blocks", "text").mapInArrow(
        with_sets, "component bigint, row bigint, blocks bigint, shingles binary")
    similar = in_blocks(sets, "component", "blocks").mapInArrow(similar_sets(percent), "a bigint, b bigint")

    groups = connected_components(similar).withColumnRenamed("node", "row")
    placed = classes.select("n", "digest", "row", "first").join(groups, "row", "left").withColumn("group", F.coalesce("component", "row"))
    heads = placed.groupBy("group").agg(F.min("first").alias("head"))
    heads = stored(placed.join(heads, "group").select("n", "digest", "head"), "near-dedup-heads")
    found = prints.select("row", "id", "n", "digest").join(heads, ["n", "digest"], "left").select(
        "row", F.col("n").alias("n_shingles"), F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
        F.coalesce(F.col("head.row") == F.col("row"), F.lit(True)).alias("kept"))
    return content.join(found, "row").select("doc", "n_shingles", "component_id", "kept")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with the documents' own columns."""
    return find_near_copies(docs, id_col, text_col, percent).filter("kept").select("doc.*")
