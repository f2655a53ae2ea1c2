"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their text, so equal texts have equal keys and stay
in one shard. The key boundaries between shards are found by counting: each round
sums the exact bytes that fall between evenly spaced probes, keeps the interval in
which a boundary must lie, and probes it again until the bytes below each boundary
are within the tolerance. The rows themselves move once, to their final place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import stored

KEY_BITS = 62


def text_key(text: Column) -> Column:
    """Position of a text in the global order: equal texts share it."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - KEY_BITS)


def find_splitters(rows: DataFrame, shards: int, tolerance: float = 0.001, probes: int = 256) -> list[int]:
    """``shards - 1`` ascending key boundaries; a row belongs above a boundary when its
    key is not smaller. ``rows`` has ``key`` (0 to 2**62 - 1) and ``size``. The driver
    sees at most ``shards * probes`` sums per round, and there are at most eight rounds."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    found: dict[int, int] = {}
    searching = {k: (0, 1 << KEY_BITS, 0) for k in range(1, shards)}
    while searching and total:
        cells = sorted({(lo, hi) for lo, hi, _ in searching.values()})
        step = {c: max(1, -(-(c[1] - c[0]) // probes)) for c in cells}
        place = F.lit(None)
        for i, (lo, hi) in enumerate(cells):
            inside = (F.col("key") >= lo) & (F.col("key") < hi)
            bucket = F.expr(f"(key - {lo}L) div {step[lo, hi]}L")
            place = F.when(inside, F.struct(F.lit(i).alias("cell"), bucket.alias("bucket"))).otherwise(place)
        sums = {(r.cell, r.bucket): r.bytes for r in rows.select(place.alias("p"), "size").filter("p is not null")
                .groupBy("p.cell", "p.bucket").agg(F.sum("size").alias("bytes")).collect()}
        for k, (lo, hi, below) in list(searching.items()):
            i, width, target = cells.index((lo, hi)), step[lo, hi], total * k / shards
            start, seen = lo, below
            while start + width < hi and seen + sums.get((i, (start - lo) // width), 0) < target:
                seen += sums.get((i, (start - lo) // width), 0)
                start += width
            end = min(hi, start + width)
            after = seen + sums.get((i, (start - lo) // width), 0)
            off, edge = min((abs(target - seen), start), (abs(after - target), end))
            if off <= allowed or width == 1:
                found[k] = edge
                del searching[k]
            else:
                searching[k] = (start, end, seen)
    return [found.get(k, 0) for k in range(1, shards)]


def shard_by_bytes(rows: DataFrame, shards: int = 8, rows_per_part: int = 20_000) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows that have ``id``, ``key`` and ``size``.

    Shards hold near-equal sums of ``size`` as far as rows with one key, which are
    never separated, allow. ``slot`` numbers the rows of a shard from 0 without gaps.
    Each shard is written as parts of about ``rows_per_part`` rows, dealt by id, so a
    key that holds a third of all rows is still spread over many tasks.
    """
    rows = stored(rows, "shard-rows")
    splitters = find_splitters(rows, shards)
    shard = sum(((F.col("key") >= s).cast("int") for s in splitters), F.lit(0))
    parts = 1 + rows.count() // (shards * rows_per_part)
    placed = rows.withColumns({"shard": shard, "part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")})
    sizes = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("shard", "part").orderBy("key", "id")
    numbered = placed.withColumn("place", F.row_number().over(own) - 1)
    return numbered.join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place")).drop("start", "place", "part")


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write whole documents under ``path/shard=N``; ``placed`` is the output of
    ``shard_by_bytes``. Ids are unique."""
    where = placed.select(F.col("id").alias("_id"), "shard", "slot")
    docs.join(where, docs[id_col] == where["_id"]).drop("_id").write.partitionBy("shard").parquet(path)
