"""Connected components of large link tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions.jsonudf import ship_package


class Forest:
    """Disjoint sets whose representative is the smallest member."""

    def __init__(self) -> None:
        self._parent: dict[int, int] = {}

    def find(self, a: int) -> int:
        parent, root = self._parent, a
        while (above := parent.get(root, root)) != root:
            root = above
        while (above := parent.get(a, a)) != root:
            parent[a], a = root, above
        return root

    def union(self, a: int, b: int) -> bool:
        """Join two sets; false if they were one already."""
        a, b = sorted((self.find(a), self.find(b)))
        if a == b:
            return False
        self._parent[b] = a
        return True

    def links(self) -> Iterable[tuple[int, int]]:
        """Every member other than a representative, with its representative."""
        return [(self.find(a), a) for a in list(self._parent) if self.find(a) != a]


def _spanning(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect what a task's links connect, one for each further member."""
    forest, limit = Forest(), 1_000_000
    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            forest.union(a, b)
        if len(forest._parent) > limit:
            yield pd.DataFrame(forest.links(), columns=["a", "b"])
            forest = Forest()
    yield pd.DataFrame(forest.links(), columns=["a", "b"]).astype("int64")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``a, b`` links; a component is its smallest id.

    Links are first thinned within tasks.  Then large and small stars alternate: each id's
    neighbours are linked to the smallest of them, until all links lead to a smallest id.
    The number of rounds grows with the logarithm of the longest path.
    """
    ship_package(links.sparkSession)
    edges = links.select("a", "b").filter("a <> b").mapInPandas(_spanning, "a long, b long")
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b"))
        large = large.filter("a <> b").distinct()
        # Every link now goes from a smaller to a larger id.
        nearest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = (large.join(nearest, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
                 .filter("a <> b").distinct())
        edges = small.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    return (edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
            .unionByName(edges.select(F.col("a").alias("id"), F.col("a").alias("component"))).distinct())
