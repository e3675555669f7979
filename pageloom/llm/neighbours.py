"""Nearest neighbours by largest inner product, found with randomly rotated one-bit codes.

Every vector is moved by a common centre and rotated; the signs of its components are its
code.  From the code and two numbers per vector an inner product can be estimated without
the vector, with a bound on the error.  Only vectors whose upper bound reaches a query's
current k-th best are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageloom.functions.jsonudf import ship_package
from pageloom.llm.tables import written

CENTRE_ROWS = 1_000      # vectors that the common centre is fitted on; it affects speed only
QUERY_BLOCK = 4096       # queries that a task holds at a time
STRIP = 1024             # vectors that they are compared with at a time
DEVIATIONS = 3.5         # width of the error bound; a neighbour is missed about once in 4,000


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation for vectors of a size, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, the factor of their estimates and its error.

    With ``s`` the signs as +1 and -1, ``factor * (q @ s)`` estimates the inner product of a
    rotated query ``q`` with ``vector - centre``; the error is ``error * |q|`` at one standard
    deviation.
    """
    size = vectors.shape[1]
    moved = (vectors - centre) @ rotation(size)
    square, total = (moved ** 2).sum(axis=1), np.abs(moved).sum(axis=1)
    factor = np.divide(square, total, out=np.zeros_like(total), where=total > 0)
    error = np.sqrt(np.maximum(factor ** 2 * size - square, 0) / max(size - 1, 1))
    return np.packbits(moved >= 0, axis=1), factor, error


class _Search:
    """The best neighbours so far of a block of queries."""

    def __init__(self, k: int, centre: np.ndarray):
        self._k, self._centre = k, centre
        self._blocks: list[pd.DataFrame] = []
        self._ids = None

    def add_queries(self, rows: pd.DataFrame) -> None:
        self._blocks.append(rows)

    def _start(self) -> None:
        rows = pd.concat(self._blocks)
        self._ids, self._own = rows["id"].to_numpy(), _matrix(rows["vector"])
        size = self._own.shape[1]
        self._rotated = (self._own @ rotation(size)).astype(np.float32)
        self._norms = np.linalg.norm(self._own, axis=1).astype(np.float32)[:, None] * np.float32(DEVIATIONS)
        self._offset = (self._own @ self._centre).astype(np.float32)[:, None]
        self._least = np.full(len(rows), -np.inf)
        self.best = pd.DataFrame({"query": np.empty(0, int), "id": np.empty(0, int), "score": np.empty(0)})

    def add(self, rows: pd.DataFrame) -> None:
        if not self._blocks:
            return
        if self._ids is None:
            self._start()
        for start in range(0, len(rows), STRIP):
            self._add_strip(rows.iloc[start:start + STRIP])

    def _add_strip(self, rows: pd.DataFrame) -> None:
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"])
        codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
        signs = np.unpackbits(codes, axis=1, count=vectors.shape[1]).astype(np.float32) * 2 - 1
        likely = self._rotated @ signs.T * rows["factor"].to_numpy(np.float32) + self._offset
        doubt = self._norms * rows["error"].to_numpy(np.float32)
        likely[self._ids[:, None] == ids] = -np.inf
        if len(rows) >= self._k:
            # At least k vectors reach the k-th largest lower bound.
            sure = np.partition(likely - doubt, -self._k, axis=1)[:, -self._k]
            self._least = np.maximum(self._least, sure)
        chosen = likely + doubt >= self._least[:, None] - 1e-5 * np.abs(self._norms)
        queries, found = np.nonzero(chosen & (likely > -np.inf))
        scores = np.concatenate([np.empty(0)] + [
            # Row sums, unlike a matrix product, are the same for equal vectors everywhere.
            (self._own[queries[i:i + 50_000]] * vectors[found[i:i + 50_000]]).sum(axis=1)
            for i in range(0, len(queries), 50_000)])
        near = scores >= self._least[queries] - 1e-9 * np.abs(scores)
        new = pd.DataFrame({"query": queries[near], "id": ids[found[near]], "score": scores[near]})
        self.best = (pd.concat([self.best, new]).sort_values(["query", "score", "id"], ascending=[True, False, True])
                     .groupby("query").head(self._k))
        full = self.best.groupby("query")["score"].agg(["size", "min"])
        full = full[full["size"] == self._k]
        self._least[full.index] = np.maximum(self._least[full.index], full["min"])

    def rows(self) -> pd.DataFrame:
        """The best neighbours found, ``query_id, vec_id, score``."""
        if self._ids is None:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.DataFrame({"query_id": self._ids[self.best["query"]], "vec_id": self.best["id"],
                             "score": self.best["score"]})


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def index_vectors(embeddings: DataFrame, k: int, id_col: str, vector_col: str) -> tuple[DataFrame, dict]:
    """Codes of all usable vectors, written to the shared folder, and the centre of each vector size.

    Of equal vectors only the ``k`` + 1 smallest ids can be among the ``k`` nearest of any
    query; ``candidate`` marks them.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = (embeddings.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & sound))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(CENTRE_ROWS).toArrow().to_pandas()["vector"]
    centres = {size: np.mean(np.stack(group.to_list()), axis=0) for size, group in sample.groupby(sample.map(len))}

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                own = np.stack(part["vector"].to_list())
                codes, factor, error = encode(own, centres.get(size, np.zeros(size)))
                yield pd.DataFrame({"id": part["id"], "size": size, "vector": [v.tobytes() for v in own],
                                    "code": [c.tobytes() for c in codes], "factor": factor, "error": error})

    codes = rows.mapInPandas(coded, "id long, size int, vector binary, code binary, factor double, error double")
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return written(codes.withColumn("candidate", copy <= k + 1), "codes"), centres


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of every query, nearest first.

    ``is_query`` is a condition on the column ``id``.  The score is the inner product in
    double precision; ties go to the smaller id.  A query is not its own neighbour, but other
    rows with the same vector are.  Vectors that are null, empty or zero, or that hold null or
    non-finite components, are neither queries nor neighbours.  Vectors of different sizes are
    never compared.  Ids are taken as unique; an empty table gives no rows.

    Queries and vectors meet in blocks: a task holds a block of queries while its share of the
    vectors streams past.
    """
    ship_package(embeddings.sparkSession)
    index, centres = index_vectors(embeddings, k, id_col, vector_col)
    asked = index.filter(is_query)
    vectors = index.filter("candidate")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    # Both the number of tasks for a block and the share of each grow with the root of the table.
    shares = int(vectors.count() ** 0.5 / 32) + 1
    number = lambda parts, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    cell = ["size", "block", "share"]
    columns = [*cell, "id", "vector", "code", "factor", "error"]
    cells = (asked.withColumn("code", F.lit(None).cast("binary")).withColumn("block", number(blocks, 1))
             .withColumn("share", every(shares)).select(*columns)
             .unionByName(vectors.withColumn("block", every(blocks)).withColumn("share", number(shares, 2))
                          .select(*columns)))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, search = None, None
        for batch in batches:
            for key, part in batch.groupby(cell):
                if key != current:
                    if search:
                        yield search.rows()
                    current, search = key, _Search(k, centres.get(key[0], np.zeros(key[0])))
                queries = part["code"].isna()
                if queries.any():
                    search.add_queries(part[queries])
                if not queries.all():
                    search.add(part[~queries])
        if search:
            yield search.rows()

    found = (cells.repartition(*cell).sortWithinPartitions(*cell, F.col("code").isNotNull())
             .mapInPandas(searched, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
