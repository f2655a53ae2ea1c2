"""Documents packed into training sequences of one length, without padding and with few cuts.

Documents are cut into pieces of at most a sequence. How many pieces there are of each length is a
table with no more rows than a sequence has tokens, whatever the corpus, and sequences are planned
from it alone: the longest piece left is joined by the choice of other lengths that comes closest to a
full sequence (minimum bin slack), and that choice is repeated while pieces of its lengths last. Pieces
that no choice can bring to a full sequence are laid end to end and cut where a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.arrow import text_runs
from larder.llm.word_ids import WordIds
from larder.llm.workers import held
from larder.session import stored

PLAN = "length int, first bigint, last bigint, per_sequence bigint, sequence bigint, place bigint"


def encoded(docs: DataFrame, spec: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", run_bytes: int = 4 << 20) -> DataFrame:
    """``id`` and ``ids``: the token ids of each whole text and ``end_id``, as little-endian 32-bit integers.

    Texts are encoded in runs of about ``run_bytes``: a run looks up each of its distinct words once.
    """
    end = np.int32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(WordIds, spec)
        for batch in batches:
            for start, end_row, _, _ in text_runs(batch.column(1), run_bytes):
                part = batch.slice(start, end_row - start)
                ids = encoder.ids_of([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([i + end for i in ids], pa.binary())], names=["id", "ids"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(docs[id_col].alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, f"id {kind}, ids binary")


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length, the longest one among them, come closest to ``capacity`` together.

    Bit s of ``reach`` tells whether the lengths looked at so far can add up to s. Each length is taken
    in steps of 1, 2, 4 and so on, and the sums before every step are kept to trace the choice back.
    """
    longest = max(counts)
    room = capacity - longest
    within = (1 << room + 1) - 1
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        copies = min(counts[length] - (length == longest), room // length)
        step = 1
        while copies > 0 and not reach >> room & 1:
            step = min(step, copies)
            steps.append((length, step, reach))
            reach |= reach << length * step & within
            copies -= step
            step *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {longest: 1}
    for length, step, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + step
            total -= length * step
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple], dict[int, int], int]:
    """Which pieces of each length go where: rows of ``PLAN``, the pieces left over, and the number of sequences.

    A row places the pieces ``first`` to ``last`` - 1 of a length, ``per_sequence`` of them in each
    sequence from ``sequence`` on, starting at ``place``.
    """
    left, taken, rest, plan, sequences = dict(counts), dict.fromkeys(counts, 0), {}, [], 0
    while left:
        used = closest_fill(left, capacity)
        if sum(length * n for length, n in used.items()) < capacity:
            longest = max(left)
            rest[longest] = left.pop(longest)
            continue
        repeats, place = min(left[length] // n for length, n in used.items()), 0
        for length, n in used.items():
            plan.append((length, taken[length], taken[length] + n * repeats, n, sequences, place))
            taken[length] += n * repeats
            left[length] -= n * repeats
            place += n * length
            if not left[length]:
                del left[length]
        sequences += repeats
    return plan, rest, sequences


def plan_rest(rest: dict[int, int], counts: dict[int, int], capacity: int) -> tuple[list[tuple], list[int]]:
    """Where the pieces left over lie end to end, as rows of ``PLAN`` with ``sequence`` -1, and the
    places after the last full sequence at which to cut, so that each part is a power of two long."""
    rows, total = [], 0
    for length, n in sorted(rest.items(), reverse=True):
        rows.append((length, counts[length] - n, counts[length], n, -1, total))
        total += length * n
    cuts, place = [], total - total % capacity
    for power in range(capacity.bit_length(), -1, -1):
        if total % capacity >> power & 1:
            place += 1 << power
            cuts.append(place)
    return rows, cuts


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 (``rank``). Those of a frequent length are numbered in
    many parts, which a small table of counts then shifts."""
    part = pieces.withColumn("part", F.shiftright("key", 33))
    counts = part.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("key", "start")) - 1
    return part.withColumn("own", own).join(counts.select("length", "part", before.alias("before")), ["length", "part"]).select(
        "key", "start", "length", (F.col("own") + F.col("before")).alias("rank"))


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Sequence and place of each piece (``key``, ``start``, ``length`` up to ``capacity``), some of them cut further."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, rest, sequences = plan_sequences(counts, capacity)
    rest_rows, cuts = plan_rest(rest, counts, capacity)
    table = pieces.sparkSession.createDataFrame(plan + rest_rows, PLAN)
    found = ranked(pieces).join(table, "length").where("rank >= first AND rank < last")
    turn = F.col("rank") - F.col("first")
    whole = found.where("sequence >= 0").select(
        "key", "start", "length", (F.col("sequence") + F.floor(turn / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("place") + turn % F.col("per_sequence") * F.col("length")).alias("offset"))
    # The others: a piece is cut at the end of its sequence, or at the cuts behind the last full one.
    begin, last_full = F.col("place") + turn * F.col("length"), cuts[-1] // capacity * capacity if cuts and cuts[-1] % capacity else 0
    end = begin + F.col("length")
    places = F.concat(F.array("begin", "end", F.ceil(F.col("end") / capacity) * capacity - capacity), F.array(*map(F.lit, cuts)).cast("array<bigint>"))
    bounds = F.array_sort(F.array_distinct(F.filter(places, lambda c: (c >= F.col("begin")) & (c <= F.col("end")))))
    parts = found.where("sequence < 0").withColumn("begin", begin).withColumn("end", end).withColumn("bounds", bounds).select(
        "key", "start", "begin", F.explode(F.transform(F.slice("bounds", F.lit(1), F.size("bounds") - 1), lambda b, i: F.struct(
            b.alias("from"), F.get("bounds", i + 1).alias("to")))).alias("cut"))
    starts = [last_full, *cuts[:-1]]  # of the short sequences
    number = F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<bigint>"), lambda s: s <= F.col("cut.from"))) if cuts else F.lit(0)
    short = (number > 0) & F.lit(bool(cuts))
    first = F.element_at(F.array(*map(F.lit, starts)).cast("array<bigint>"), F.greatest(number, F.lit(1)))
    return whole.unionByName(parts.select(
        "key", (F.col("start") + F.col("cut.from") - F.col("begin")).alias("start"), (F.col("cut.to") - F.col("cut.from")).alias("length"),
        F.when(short, sequences + last_full // capacity + number - 1).otherwise(sequences + F.floor(F.col("cut.from") / capacity)).alias("sequence_id"),
        F.when(short, F.col("cut.from") - first).otherwise(F.col("cut.from") % capacity).alias("offset")))


def pack_documents(docs: DataFrame, spec: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``id``, ``start`` (its document's tokens before it), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    ``spec`` is the content of the tokenizer's JSON file. Each document, also one with NULL or empty
    text, ends with ``end_id``. All sequences are full, but for the last few, which are powers of two
    long and hold less than one full sequence together. Repeated rows are documents of their own.
    """
    tokens = encoded(docs, spec, end_id, id_col, text_col).withColumn("key", F.monotonically_increasing_id())
    tokens = stored(tokens.withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("bigint")), "packed-tokens")
    starts = F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity).cast("bigint"))).alias("start")
    pieces = tokens.select("key", "doc_tokens", starts).select(
        "key", "start", F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity)).cast("int").alias("length"))
    placed = place_pieces(pieces, capacity)
    ids = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return tokens.join(placed, "key").select("id", "start", F.col("length").cast("bigint").alias("length"), ids.alias("ids"), "doc_tokens", "sequence_id", "offset")
