"""Repeated and nearly repeated lines: a segment-partition join within an edit distance.

How many edits are allowed grows with the longer line of a pair. A line that is at most ``k``
edits away from another leaves at least one of the other's ``k + 1`` segments unchanged. Each
distinct line is indexed by the segments that its own length asks for, and probes the index with
its substrings of the sizes that segments of such lines have. Segments only meet substrings of
lines of fitting length, near their own place. Pairs that meet are verified by their edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import stored

BLOCK = 256  # letters cut out of a line at once, as finding a place in a text takes time in proportion to it


def allowed_edits(length: Column, edits: int, percent: int, short_percent: int) -> Column:
    """``percent`` % of the letters, or ``edits`` if that is more, but then at most ``short_percent`` %."""
    share = lambda p: F.floor(length * p / 100)
    return F.greatest(share(percent), F.least(F.lit(edits), share(short_percent))).cast("int")


def length_class(length: Column, percent: int) -> Column:
    """Number of a range of lengths; each range ends where the allowed edits could reach from its start."""
    return F.floor(F.log(length.cast("double")) / math.log(100 / (100 - percent))).cast("int")


def class_width(number: Column, percent: int) -> Column:
    """Letters in a stretch of places, for all lines of a length class."""
    return F.ceil(F.pow(F.lit(100 / (100 - percent)), number + 1) * percent / 100).cast("int") + 4


def computed_once(values: dict[str, Column], use: Callable[[Column], Column]) -> Column:
    """``use`` of a struct of ``values``, which are not worked out anew for each element of an array made from them."""
    return F.get(F.transform(F.array(F.struct(*[v.alias(k) for k, v in values.items()])), use), F.lit(0))


def part_key(number: Column, stretch: Column, text: Column) -> Column:
    return F.xxhash64(number.cast("int"), stretch.cast("int"), text)


def index_keys(line: Column, length: Column, allowed: Column, percent: int) -> Column:
    """Keys of the ``allowed + 1`` segments, for each length class and stretch of places where the
    segment can be found in a line that is not longer.

    Of the segments, one is unchanged with at most as many edits before it as segments, and at most
    as many behind it as are left: this bounds how far it is shifted.
    """
    size = F.floor(length / (allowed + 1)).cast("int")

    def keys(i: Column) -> Column:
        place = i * size
        first, last = F.greatest(place - i, F.lit(0)), place + F.least(i, allowed - i)
        text = F.substring(line, place + 1, size)
        classes = F.sequence(length_class(F.greatest(length - allowed, F.lit(1)), percent), length_class(length, percent))
        return F.flatten(F.transform(classes, lambda c: F.transform(
            F.sequence(F.floor(first / class_width(c, percent)), F.floor(last / class_width(c, percent))), lambda s: part_key(c, s, text))))

    return F.flatten(F.transform(F.sequence(F.lit(0), allowed), keys))


def probe_keys(line: Column, length: Column, number: Column, width: Column, sizes: Column) -> Column:
    """Keys of all substrings of the given sizes, for a length class and the width of its stretches."""
    def keys(size: Column, start: Column) -> Column:
        block = {"text": F.substring(line, start + 1, F.lit(BLOCK) + size)}
        return computed_once(block, lambda b: F.transform(
            F.sequence(F.lit(0), F.least(F.lit(BLOCK - 1), length - size - start)),
            lambda i: part_key(number, F.floor((start + i) / width), F.substring(b["text"], i + 1, size))))

    return F.flatten(F.transform(F.filter(sizes, lambda size: size <= length), lambda size: F.flatten(
        F.transform(F.sequence(F.lit(0), length - size, F.lit(BLOCK)), lambda start: keys(size, start)))))


def segment_sizes(length: Column, edits: int, percent: int, short_percent: int) -> Column:
    """Sizes of the segments of all lines that are as long, or longer by no more than their allowed edits."""
    longest = F.greatest(F.ceil(length * 100 / (100 - percent)).cast("int"), length + edits)
    allowed = lambda n: allowed_edits(n, edits, percent, short_percent)
    fitting = F.filter(F.sequence(length, longest), lambda n: n - allowed(n) <= length)
    return F.array_distinct(F.transform(fitting, lambda n: F.floor(n / (allowed(n) + 1)).cast("int")))


def link_lines(lines: DataFrame, edits: int = 2, percent: int = 10, short_percent: int = 20) -> DataFrame:
    """Pairs of distinct lines (``key``, ``line``) that are near: ``a``, ``b`` and ``distance``.

    At most ``percent`` % of the letters of the longer line may differ. In short lines it may be
    ``edits`` letters, if these are at most ``short_percent`` %.
    """
    rule = (edits, percent, short_percent)
    length = F.length("line")
    sized = {"line": F.col("line"), "length": length, "allowed": allowed_edits(length, *rule)}
    number = length_class(length, percent)
    probing = {"line": F.col("line"), "length": length, "number": number, "width": class_width(number, percent), "sizes": segment_sizes(length, *rule)}
    index = lines.filter(sized["allowed"] > 0).select(F.col("key").alias("a"), F.explode(computed_once(
        sized, lambda v: index_keys(v["line"], v["length"], v["allowed"], percent))).alias("part"))
    probes = lines.select(F.col("key").alias("b"), F.explode(computed_once(
        probing, lambda v: probe_keys(v["line"], v["length"], v["number"], v["width"], v["sizes"]))).alias("part"))
    pairs = stored(index.join(probes, "part").filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    # Written first, so that its size is known and most lines need not be moved to meet it.
    involved = stored(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "line-involved")
    texts = stored(lines.join(involved, "key").select("key", "line"), "line-texts")
    most = allowed_edits(F.greatest(F.length("a_line"), F.length("b_line")), *rule)
    verified = pairs.join(texts.toDF("a", "a_line"), "a").join(texts.toDF("b", "b_line"), "b").select(
        "a", "b", F.call_function("levenshtein", F.col("a_line"), F.col("b_line"), most).alias("distance"))
    return verified.filter("distance >= 0")


def find_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 10) -> DataFrame:
    """One row per line with a letter, digit or sign in it: ``id``, ``line_number`` (from 1),
    ``class_id`` (equal lines share it), ``links`` (different lines within ``percent`` % edits)
    and ``kept``: no equal or near line comes earlier in the table.

    NULL and empty texts have no lines. White space at the ends of a line is ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), F.posexplode(F.split(docs[text_col], "\n")).alias("place", "raw"))
    rows = rows.select("id", (F.col("place") + 1).alias("line_number"), F.btrim("raw", F.lit(" \t\r\f\v")).alias("line")).filter("line != ''")
    rows = rows.withColumns({"key": F.monotonically_increasing_id(), "digest": F.unhex(F.md5("line"))})
    lines = stored(rows, "lines")
    firsts = lines.groupBy("digest").agg(F.min("key").alias("class_id"))
    classes = stored(lines.select("line", "key").groupBy("line").agg(F.min("key").alias("key")), "line-classes")
    links = stored(link_lines(classes, percent=percent), "line-links")
    near = links.select(F.col("a").alias("class_id"), F.col("b").alias("other")).union(links.select("b", "a"))
    near = near.groupBy("class_id").agg(F.count("*").alias("links"), F.min("other").alias("earliest"))
    found = lines.join(firsts, "digest").select("id", "line_number", "key", "class_id").join(near, "class_id", "left")
    return found.select("id", "line_number", "class_id", F.coalesce("links", F.lit(0)).alias("links"),
                        ((F.col("key") == F.col("class_id")) & (F.coalesce("earliest", "key") >= F.col("key"))).alias("kept"))
