"""Exact Jaccard links between documents' word shingles, searched with count-vector R-trees.

Documents with the same shingle set form a class.  Classes whose signatures agree in any
band form families, which spread over the tasks.  Within a family every class is a point:
its shingles are hashed into groups and the group counts are its coordinates.  The sum of
coordinate minima bounds the overlap of two sets, and of a set with all sets below a tree
node, so most pairs are never compared.  The others are verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions.jsonudf import ship_package
from pageloom.llm.components import connected_components
from pageloom.llm.hashing import WordHashes, mix, shingle_set
from pageloom.llm.streams import sorted_groups

WORDS, PERCENT = 5, 80
GROUPS, LEAF, BLOCK = 64, 16, 4096
# Two sets at a Jaccard index of 0.8 agree in a band of four minima with a probability of
# 0.41, hence in none of 32 bands with one of 5 in 100 million.
BANDS, ROWS = 32, 4
_MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One number for each band of minimum hashes of a set that isn't empty."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[start:start + 2048, None] * _MULTIPLIERS).min(axis=0))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(ROWS, BANDS):
        keys = mix(keys * np.uint64(31) + row)
    return keys.view(np.int64)


@dataclass
class _Node:
    start: int
    end: int
    upper: np.ndarray  # largest count of each group below the node
    smallest: int      # smallest set below the node
    parts: list[_Node]


class CountTree:
    """R-tree over the group counts of shingle sets."""

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT):
        self._percent = percent
        self._sizes = np.array([len(s) for s in sets], np.int64)
        self._counts = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                                 for s in sets])
        self._order = np.argsort(self._sizes, kind="stable")
        self._sets = sets
        self._root = self._build(0, len(sets))

    def _build(self, start: int, end: int) -> _Node:
        own = self._order[start:end]
        if end - start > LEAF:
            counts = self._counts[own]
            widest = int(np.argmax(counts.max(axis=0) - counts.min(axis=0)))
            own = self._order[start:end] = own[np.argsort(counts[:, widest], kind="stable")]
            middle = (start + end) // 2
            parts = [self._build(start, middle), self._build(middle, end)]
        else:
            parts = []
        return _Node(start, end, self._counts[own].max(axis=0), int(self._sizes[own].min()), parts)

    def _enough(self, overlap: np.ndarray, size: int, others: np.ndarray) -> np.ndarray:
        """Whether an overlap suffices: 100 * overlap >= percent * (size + other - overlap)."""
        return (100 + self._percent) * overlap >= self._percent * (size + others)

    def links(self) -> list[tuple[int, int]]:
        """Links that connect all sets which linked sets connect.

        Pairs that earlier links connect already aren't compared any more.
        """
        label, found = np.arange(len(self._sets)), []
        for i, own in enumerate(self._sets):
            waiting = [self._root]
            while waiting:
                node = waiting.pop()
                members = self._order[node.start:node.end]
                if (label[members] == label[i]).all() or not self._enough(
                        np.minimum(self._counts[i], node.upper).sum(), len(own), node.smallest):
                    continue
                if node.parts:
                    waiting += node.parts
                    continue
                bound = np.minimum(self._counts[i], self._counts[members]).sum(axis=1)
                for j in members[self._enough(bound, len(own), self._sizes[members])].tolist():
                    if label[i] != label[j]:
                        overlap = len(np.intersect1d(own, self._sets[j], assume_unique=True))
                        if self._enough(overlap, len(own), len(self._sets[j])):
                            found.append((i, j))
                            label[label == label[j]] = label[i]
        return found


def shingle_links(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when ``100 * intersection >= percent * union`` of their distinct
    lower-cased shingles.  ``component_id`` is the smallest id that links lead to.  Null and
    empty texts have no shingles and no links.  Rows that share an id are one document to
    links; rows with a null id have a null component.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text in batch["text"]:
                own = shingle_set(text, words, hashes)
                found.append((len(own), xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None,
                              band_keys(own) if len(own) else None))
            result = pd.DataFrame(found, columns=["n", "digest", "bands"])
            yield result.assign(id=batch["id"].to_numpy())

    kind = docs.schema[id_col].dataType.simpleString()
    signatures = (rows.withColumn("id", F.col("id").cast("string"))
                  .mapInPandas(signed, "id string, n long, digest binary, bands array<long>")
                  .withColumn("id", F.col("id").cast(kind)).checkpoint())
    classes = (signatures.filter("digest is not null and id is not null")
               .groupBy("digest").agg(F.min("id").alias("class"), F.any_value("bands").alias("bands")))
    banded = classes.select("class", F.posexplode("bands").alias("band", "key"))
    shared = (banded.groupBy("band", "key").agg(F.min("class").alias("a"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    families = connected_components(banded.join(shared, ["band", "key"]).select("a", F.col("class").alias("b")))
    families = families.select("id", F.col("component").alias("family")).checkpoint()

    # Large families are compared block by block, so that no task holds all of one.
    large = (families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
             .filter("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    cells = (families.join(large, "family", "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("id", "family", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    # Copies are left out: a class is compared by the one text that its smallest id has.
    first = (rows.join(families.select("id"), "id", "left_semi"))
    cell = ["family", "low", "high"]

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for group in sorted_groups(batches, cell):
            if len(group) > 1:
                ids = group["id"].tolist()
                tree = CountTree([shingle_set(text, words, hashes) for text in group["text"]], percent)
                yield pd.DataFrame([(ids[i], ids[j]) for i, j in tree.links()], columns=["a", "b"]).astype("int64")

    links = (cells.join(first, "id").filter("text is not null").repartition(*cell).sortWithinPartitions(*cell)
             .mapInPandas(searched, "a long, b long"))
    copies = (signatures.join(classes.select("digest", "class"), "digest")
              .select(F.col("class").alias("a"), F.col("id").alias("b")).filter("a <> b"))
    joined = connected_components(links.unionByName(copies))
    return (signatures.join(joined, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that links lead from to a smaller id.

    Of rows with the same id and text one stays.  Rows with a null id all stay.
    """
    groups = shingle_links(docs, words, percent, id_col, text_col)
    others = groups.filter(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    repeated = docs.groupBy(id_col).count().filter("count > 1").select(id_col)
    stays = docs.join(others, id_col, "left_anti").select(*docs.columns)
    return (stays.join(repeated, id_col, "left_anti")
            .unionByName(stays.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col]))
            .select(*docs.columns))
