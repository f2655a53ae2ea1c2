"""Prefix trie of conversations: which conversations share their first turns, and what that saves.

Conversations are sorted by their turns, so those that share a prefix lie next to each other.
Each block of the sorted rows holds the number of shared first turns (LCP) of each two neighbours
and a sparse table of range minima over them. Every candidate prefix searches the left and the right
end of its stretch of rows by itself, by halving steps. A prefix whose stretch ends inside the block
is finished there; only those that reach a block's edge are put together across blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import stored

TURNS = "array<struct<digest: binary, words: int>>"
WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
NODE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("open", pa.bool_()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends", pa.string()), ("ends_sha256", pa.string()),
    # The first and last conversation of each partition, which its neighbours are compared with.
    ("part", pa.int32()), ("side", pa.int32()), ("digests", pa.binary()), ("words", pa.list_(pa.int64()))])
NODE_SQL = ("node binary, parent binary, open boolean, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
            "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string, "
            "part int, side int, digests binary, words array<bigint>")


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``turns``: a digest and the number of words of each turn.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, NULL
    first, ties by role and text; repeated rows are turns of their own. NULL role or text counts
    as empty. Rows without ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = rows.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    turns = rows.select("conv_id", place.alias("place"), F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("digest"),
                        F.regexp_count("text", F.lit(WORD)).alias("words"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "digest", "words"))).alias("turns"))
    return ordered.select(F.col("conv_id").cast("bigint"), F.transform(
        "turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


class RangeMinimum:
    """Sparse table: the minimum of every stretch of values whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << len(self.rows) - 1 <= len(values):
            last, half = self.rows[-1], 1 << len(self.rows) - 1
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of ``values[first..last]`` for each pair of places, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - (1 << k) + 1])
        return found

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far each place can go in the direction ``step`` (1 or -1) while the values between
        neighbours, ``values[i]`` for i - 1 and i, stay at ``least`` or more."""
        place = start.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            first = place + 1 if step > 0 else place - (1 << k) + 1
            inside = (first >= 1) & (first + (1 << k) <= len(self.rows[0]))
            moves = inside.copy()
            moves[inside] = self.rows[k][first[inside]] >= least[inside]
            place[moves] += step << k
        return place


def shared_turns(digests: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of first turns that each conversation shares with the one before it (-1 for the first)."""
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - starts[row]
    fits = (row > 0) & (place < sizes[row - 1])
    differs = np.ones(len(row), bool)
    differs[fits] = digests[fits] != digests[(starts[row - 1] + place)[fits]]
    shared = sizes.copy()
    np.minimum.at(shared, row[differs], place[differs])
    shared[:1] = -1
    return shared


def prefix_ids(digests: np.ndarray, starts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each turn that its conversation doesn't share with the one before, an id of the prefix that it ends."""
    ids = np.zeros(len(digests), "V16")
    path: list[bytes] = [ROOT]
    for first, end, kept in zip(starts[:-1].tolist(), starts[1:].tolist(), np.maximum(shared, 0).tolist()):
        del path[kept + 1:]
        for digest in digests[first + kept:end].tolist():
            path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
        ids[first + kept:end] = np.frombuffer(b"".join(path[kept + 1:]), "V16")
        ids[first:first + kept] = np.frombuffer(b"".join(path[1:kept + 1]), "V16")
    return ids


def block_nodes(conv: np.ndarray, digests: np.ndarray, words: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """The trie nodes of sorted conversations, with what these rows add to each node."""
    n, sizes = len(conv), np.diff(starts)
    shared = shared_turns(digests, starts)
    ids = prefix_ids(digests, starts, shared)
    minima = RangeMinimum(shared)
    # Candidates: what each two neighbours share, and each whole conversation.
    row = np.concatenate([np.arange(1, n), np.arange(n)])
    depth = np.concatenate([shared[1:], sizes])
    left, right = minima.reach(row, depth, -1), minima.reach(row, depth, 1)
    _, first, which = np.unique(left * (depth.max() + 1) + depth, return_index=True, return_inverse=True)
    branches = np.bincount(which[:n - 1], weights=sizes[1:] > shared[1:], minlength=len(first)).astype(np.int64)
    left, right, depth = left[first], right[first], depth[first]
    # Between a stretch and the next wider one lie prefixes that have the same conversations.
    above = np.maximum(shared[left], np.append(shared, -1)[right + 1])
    count = depth - above
    stretch = np.repeat(np.arange(len(left)), count)
    level = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count) + above[stretch] + 1
    l, r = left[stretch], right[stretch]
    deepest = level == depth[stretch]
    members = r - l + 1

    before = np.concatenate([[0], np.cumsum(words)])  # words before each turn
    total = np.concatenate([[0], np.cumsum(before[starts[1:]] - before[starts[:-1]])])
    new = before[starts[1:]] - before[starts[:-1] + np.maximum(shared, 0)]
    new = np.concatenate([[0], np.cumsum(new)])
    prefix = before[starts[l] + np.maximum(level - 1, 0)] - before[starts[l]]
    own = total[l + 1] - total[l] - prefix
    saved = total[r + 1] - total[l] - members * prefix - (new[r + 1] - new[l + 1]) - own
    leaf = np.concatenate([[0], np.cumsum(np.append(shared[1:] < sizes[:-1], False))])

    def at(rows: np.ndarray, depths: np.ndarray) -> list[bytes]:
        found = np.zeros(len(rows), "V16")
        found[depths > 0] = ids[(starts[rows] + depths - 1)[depths > 0]]
        return found.tolist()

    smallest = RangeMinimum(conv)
    is_open = (l == 0) | (r == n - 1)
    # The parent's stretch is the next wider one, or the same rows one turn less deep.
    parent_level = np.maximum(level - 1, 0)
    pl, pr = minima.reach(l, parent_level, -1), minima.reach(l, parent_level, 1)
    parent_conv = pa.array(smallest.between(pl, pr), mask=(pl == 0) | (pr == n - 1) | (level == 0))
    runs = np.flatnonzero((shared != sizes) | (sizes != np.append(-1, sizes[:-1])))  # where runs of equal conversations start
    names = [str(c) for c in conv.tolist()]
    texts = {(a, int(sizes[a])): ",".join(names[a:b]) for a, b in zip(runs.tolist(), np.append(runs[1:], n).tolist())}
    ends = [texts.get(key, "") for key in zip(l.tolist(), level.tolist())]
    digest = [None if o else hashlib.sha256(t.encode()).hexdigest() for t, o in zip(ends, is_open.tolist())]
    nothing = pa.nulls(len(l))
    return pa.RecordBatch.from_arrays([
        pa.array(at(l, level), pa.binary()), pa.array(at(l, parent_level), pa.binary()), pa.array(is_open), pa.array(smallest.between(l, r)),
        pa.array(level), parent_conv, pa.array(members),
        pa.array(np.where(deepest, branches[stretch], 0) + (sizes[l] > level)), pa.array(leaf[r] - leaf[l] + 1), pa.array(saved),
        pa.array([t if o and t else None for t, o in zip(ends, is_open.tolist())], pa.string()), pa.array(digest, pa.string()),
        *[nothing.cast(f.type) for f in list(NODE)[12:]]], schema=NODE)


def border_nodes(before: np.ndarray, after: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """What the sums over two neighbouring blocks count wrongly for the prefixes that the last
    conversation of the one (``before``) shares with the first of the other (``after``, ``words``)."""
    n = min(len(before), len(after))
    differs = np.flatnonzero(before[:n] != after[:n])
    shared = int(differs[0]) if len(differs) else n
    ids = prefix_ids(after[:shared], np.array([0, shared]), np.array([0]))
    level = np.arange(shared + 1)
    sums = np.concatenate([[0], np.cumsum(words[:shared])]).astype(np.int64)
    zero = np.zeros(shared + 1, np.int64)
    columns = {
        "node": pa.array([ROOT, *ids.tolist()], pa.binary()), "parent": pa.array([ROOT, ROOT, *ids.tolist()][:shared + 1], pa.binary()),
        "open": pa.array(zero == 0), "depth": pa.array(level), "n_convs": pa.array(zero), "n_children": pa.array(-(level < shared).astype(np.int64)),
        "n_leaves": pa.array(zero - (shared == len(before))), "saved_tokens": pa.array(sums[shared] - sums[np.maximum(level - 1, 0)])}
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(shared + 1, f.type)) for f in NODE], schema=NODE)


def sorted_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one partition of sorted conversations, block by block, then its first and last conversation."""
    first = last = None
    for batch in batches:
        if not len(batch):
            continue
        turns = batch.column(1)
        starts = turns.offsets.to_numpy().astype(np.int64)
        flat = turns.values.slice(starts[0], starts[-1] - starts[0])
        starts = starts - starts[0]
        digests = np.frombuffer(b"".join(flat.field("digest").to_pylist()), "V16")
        words = flat.field("words").to_numpy(zero_copy_only=False).astype(np.int64)
        rows = lambda i: (digests[starts[i]:starts[i + 1]], words[starts[i]:starts[i + 1]])
        if last is None:
            first = rows(0)
        else:
            yield border_nodes(last[0], *rows(0))
        yield block_nodes(batch.column(0).to_numpy(), digests, words, starts)
        last, part = rows(len(batch) - 1), batch.column(2)[0].as_py()
    if last is not None:
        edges = [{"part": part, "side": side, "digests": d.tobytes(), "words": w.tolist()} for side, (d, w) in enumerate([first, last])]
        yield pa.RecordBatch.from_pylist(edges, schema=NODE)


def partition_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield border_nodes(np.frombuffer(row["before"], "V16"), np.frombuffer(row["digests"], "V16"), np.array(row["words"], np.int64))


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node joined by commas; rows come sorted, and only one text is held at a time."""
    node, state = None, None
    result = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "joined": [state.hexdigest()]})
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            if key.as_py() == node:
                state.update(b",")
            else:
                if node is not None:
                    yield result()
                node, state = key.as_py(), hashlib.sha256()
            state.update(text.as_py().encode())
    if node is not None:
        yield result()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns (a node) of ``conversations`` (``conv_id``, distinct,
    and ``turns`` as ``conversation_turns`` gives them; an empty list belongs to the root alone).

    ``conv_id`` is the smallest conversation that starts with the sequence, ``depth`` its number of
    turns, ``parent_conv_id`` that of the sequence without its last turn (root: NULL), ``n_convs`` the
    conversations, ``n_children`` the sequences that are one turn longer, ``n_leaves`` those below that
    nothing continues (itself included), ``saved_tokens`` the words that need not be read again when
    shared prefixes are read once, and ``ends_sha256`` the digest of the ids of conversations that end
    here, ascending and joined by commas. An empty table has no node.
    """
    rows = stored(conversations.select("conv_id", "turns"), "trie-conversations")
    ordered = rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = stored(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(sorted_nodes, NODE_SQL), "trie-nodes")

    # One row per partition, so a single window holds them.
    edges = nodes.where("part IS NOT NULL").withColumn("before", F.lag("digests").over(Window.orderBy("part", "side")))
    borders = edges.where("side = 0 AND before IS NOT NULL").select("before", "digests", "words").mapInArrow(partition_borders, NODE_SQL)
    parts = nodes.where("open").unionByName(borders)
    joined = (nodes.where("open AND ends IS NOT NULL").select("node", "ends", "conv_id", F.substring_index("ends", ",", 1).cast("bigint").alias("first_end"))
              .repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends").mapInArrow(joined_digests, "node binary, joined string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = parts.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums)
    merged = stored(merged.join(joined, "node", "left").withColumn("ends_sha256", F.coalesce("joined", F.sha2(F.lit(""), 256))), "trie-wide-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    done = nodes.where("NOT open").select("node", "parent", *columns)
    wide = merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select("node", "parent", *columns)
    above = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id"))
    # Nodes that know their parent's conversation look up themselves, which spreads them evenly.
    looked_up = F.when(F.col("parent_conv_id").isNull() & (F.col("depth") > 0), F.col("parent")).otherwise(F.col("node"))
    found = done.unionByName(wide).join(above, looked_up == F.col("above"), "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "above_conv_id"))
    return found.withColumn("parent_conv_id", parent).select(*columns)
