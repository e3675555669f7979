"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Vectors are normalised.  Each table projects them on random Gaussian directions and cuts every
projection into steps of one width; the step numbers form the bucket.  The number of directions
grows with the logarithm of the number of vectors, so that unlike vectors rarely meet, and the
number of tables follows from the wanted recall.  All pairs within a bucket are checked exactly.
A pair counts in the first table only in which it meets, so partial counts from all tables add up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions.jsonudf import ship_package
from pageloom.llm.components import Forest, connected_components
from pageloom.llm.hashing import mix
from pageloom.llm.streams import sorted_groups
from pageloom.llm.tables import written

WIDTH, BLOCK = 3.0, 1024
STRANGERS, MISSED = 0.1, 1e-4


def same_step(cosine: float) -> float:
    """Probability that two vectors at a cosine fall into the same step of a random direction."""
    ratio = WIDTH / math.sqrt(2 - 2 * min(cosine, 1 - 1e-12))
    return math.erf(ratio / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio ** 2 / 2))


def table_plan(count: int, least: float) -> tuple[int, int]:
    """Tables, and directions for each, for a number of vectors and the least cosine of a link.

    A vector meets ``STRANGERS`` unrelated ones in a table on average, and a pair at exactly the
    least cosine is missed with a probability of ``MISSED``.
    """
    directions = max(1, math.ceil(math.log(max(count, 2) / STRANGERS) / -math.log(same_step(0.0))))
    return math.ceil(math.log(MISSED) / math.log1p(-same_step(least) ** directions)), directions


def projections(size: int, tables: int, directions: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and shifts for vectors of a size, the same on every machine."""
    rng = np.random.default_rng(seed)
    return rng.standard_normal((size, tables, directions)), rng.uniform(0, WIDTH, (tables, directions))


def bucket_keys(unit: np.ndarray, directions: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Bucket of each normalised vector in each table, as 32-bit numbers."""
    keys = np.empty((len(unit), len(shifts)), "<u4")
    for table, shift in enumerate(shifts):
        steps = np.floor((unit @ directions[:, table] + shift) / WIDTH).astype(np.int64).view(np.uint64)
        key = np.full(len(unit), table, np.uint64)
        for step in steps.T:
            key = mix(key * np.uint64(31) + step)
        keys[:, table] = key >> np.uint64(32)
    return keys


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Links:
    """Link counts and connecting links that a task has found."""

    def __init__(self, least: float, dtype: str):
        self._least, self._dtype = least, dtype
        self._counts: Counter = Counter()
        self._forest = Forest()

    def check(self, group: pd.DataFrame) -> None:
        """Check the pairs of a bucket, or those between two blocks of a large one."""
        table, low, high = (int(group[c].iloc[0]) for c in ("table", "low", "high"))
        if low == high:
            self._pairs(group, group, table)
        else:
            block = group["block"].to_numpy()
            self._pairs(group[block == low], group[block == high], table)

    def _pairs(self, left: pd.DataFrame, right: pd.DataFrame, table: int) -> None:
        if not len(left) or not len(right) or left is right and len(left) == 1:
            return
        stacked = lambda side, column, dtype: np.frombuffer(
            b"".join(side[column]), dtype).reshape(len(side), -1)
        a, b = (_unit(stacked(side, "vector", self._dtype)) for side in (left, right))
        linked = a @ b.T >= self._least
        if left is right:
            np.fill_diagonal(linked, False)
        rows, columns = np.nonzero(linked)
        if not len(rows):
            return
        if table:
            # Pairs that met in an earlier table were counted there.
            p, q = (stacked(side, "keys", "<u4")[:, :table] for side in (left, right))
            for start in range(0, len(rows), 100_000):
                part = slice(start, start + 100_000)
                met = (p[rows[part]] == q[columns[part]]).any(axis=1)
                linked[rows[part][met], columns[part][met]] = False
        ids, others = left["id"].tolist(), right["id"].tolist()
        totals = [(ids, linked @ right["copies"].to_numpy())]
        if left is not right:
            totals.append((others, left["copies"].to_numpy() @ linked))
        for names, found in totals:
            for i in np.flatnonzero(found).tolist():
                self._counts[names[i]] += int(found[i])
        waiting = np.ones(len(others), bool)
        for i in np.flatnonzero(linked.any(axis=1)).tolist():
            # Vectors linked to an earlier one here need one more link only, not each of theirs.
            near = np.flatnonzero(linked[i])
            for j in [*near[waiting[near]].tolist(), *near[~waiting[near]].tolist()]:
                self._forest.union(ids[i], others[j])
            waiting[near] = False

    def rows(self) -> pd.DataFrame:
        """Counts as ``a, a, n`` and connecting links as ``a, b, 0``."""
        return pd.DataFrame([*((a, a, n) for a, n in self._counts.items()),
                             *((a, b, 0) for a, b in self._forest.links())],
                            columns=["a", "b", "n"]).astype("int64")


def near_duplicates(embeddings: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Two vectors link at a cosine of ``least`` or more.  Vectors that are null, empty or zero,
XX    """
    ship_package(embeddings.sparkSession)
    dtype = "<f4" if "float" in embeddings.schema[vector_col].dataType.simpleString() else "<f8"
    vector = F.col(vector_col)
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col(id_col).alias("id"), F.when(sound, vector).alias("vector"))
    # Exact copies are one class: their links are counted, not searched.
    classes = written(rows.filter("vector is not null and id is not null").groupBy("vector")
                      .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    tables, directions = table_plan(classes.count(), least)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, tuple] = {}
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                if size not in known:
                    known[size] = projections(size, tables, directions)
                own = np.stack(part["vector"].to_list()).astype(dtype)
                keys = bucket_keys(_unit(own), *known[size])
                yield pd.DataFrame({"id": part["id"], "copies": part["copies"], "size": size,
                                    "vector": [v.tobytes() for v in own],
                                    "keys": [k.tobytes() for k in keys], "buckets": list(keys.astype("i8"))})

    hashes = written(classes.mapInPandas(hashed, "id long, copies long, size int, vector binary, keys binary, "
                                                 "buckets array<long>"), "buckets")
    bucket = ["size", "table", "key"]
    # Most buckets hold one vector; only the others' vectors travel.
    members = hashes.select("id", "size", F.posexplode("buckets").alias("table", "key"))
    shared = members.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    cells = (members.join(shared.withColumn("blocks", blocks).drop("n"), bucket)
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .join(hashes.select("id", "copies", "vector", "keys"), "id"))
    cell = [*bucket, "low", "high"]

    def checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = _Links(least, dtype)
        for group in sorted_groups(batches, cell):
            if len(group) > 1:
                found.check(group)
        yield found.rows()

    partial = (cells.select(*cell, "block", "id", "copies", "vector", "keys")
               .repartition(*cell).sortWithinPartitions(*cell)
               .mapInPandas(checked, "a long, b long, n long"))
    partial = written(partial, "partial-links")
    counts = partial.filter("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    joined = connected_components(partial.filter("a <> b"))
    links = (classes.select("vector", F.col("id").alias("class"), "copies")
             .join(counts, "class", "left")
             .join(joined.withColumnRenamed("id", "class"), "class", "left"))
    component = F.coalesce("component", "class", "id")
    return (rows.join(links, "vector", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("id").isNull() | F.col("class").isNull(), F.lit(0))
                    .otherwise(F.col("copies") - 1 + F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
                    F.when(F.col("id").isNotNull(), component).alias("component_id"),
                    (component == F.col("id")).alias("kept")))
