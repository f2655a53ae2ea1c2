"""Connected components of a graph held in a DataFrame, and of small graphs inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``edges``
    (bigint columns ``a`` and ``b``; repeated edges and loops are allowed).

    Every round hangs the neighbours of a node under its smallest neighbour, first the
    larger ones, then the smaller ones, until only stars are left. The minimum per node
    is combined map-side, and each round is checkpointed.
    """
    def tally(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    links = materialize(edges.filter("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    seen = tally(links)
    while seen[0]:
        both = links.union(links.select("lo", "hi")).toDF("u", "v")
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(lowest, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = materialize(smaller.union(lowest).distinct())
        now = tally(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(links.select("lo", "lo").distinct())


class Forest:
    """Components of the nodes 0 to n - 1; keeps one link for each two components that it joins."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add links between ``a[k]`` and ``b[k]``; those within a component are ignored."""
        apart = self.root[a] != self.root[b]
        if not apart.any():
            return
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while x in above:
                x = above[x]
            return x

        for i, j in zip(a[apart].tolist(), b[apart].tolist()):
            x, y = top(int(self.root[i])), top(int(self.root[j]))
            if x != y:
                above[max(x, y)] = min(x, y)
                self.links.append((i, j))
        moved = np.arange(len(self.root))
        for x in above:
            moved[x] = top(x)
        self.root = moved[self.root]
