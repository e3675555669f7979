"""Packing token pieces into sequences of fixed length with a grouping genetic algorithm.

Pieces are dealt into blocks of bounded size.  Several islands evolve packings of a block;
crossover hands whole well-filled sequences from one packing to another, drops those that
would hold a piece twice and best-fits what was displaced.  Between epochs the best packing
of each island migrates to the next.  Sequences that stay badly filled are packed once more
together with those of other blocks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions.jsonudf import ship_package
from pageloom.llm.tokens import text_encoder

BLOCK, ISLANDS, EPOCHS, POPULATION, GENERATIONS = 4096, 3, 2, 4, 8
_WELL_FILLED = 0.995


def token_pieces(docs: DataFrame, definition: str, length: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each encoded text plus ``end_id``.

    Only texts longer than ``length`` are cut.  Null and empty texts hold the end id alone.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(definition)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    rows.append((row, piece, start, len(part), crc32(part.tobytes())))
            cuts = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            cuts.insert(0, "doc_id", batch["doc_id"].to_numpy()[cuts.pop("row").to_numpy(int)])
            yield cuts

    # Ids travel as text, which keeps nulls and large numbers intact in pandas.
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def best_fit(sizes: np.ndarray, order: np.ndarray, bins: np.ndarray, room: list[int],
             capacity: int) -> None:
    """Put the pieces in ``order`` into the fullest sequence with room, opening new ones.

    ``bins`` takes each piece's sequence; ``room`` is what is left in each sequence.
    """
    free = sorted((left, i) for i, left in enumerate(room))
    for piece in order.tolist():
        size = int(sizes[piece])
        at = bisect_left(free, (size, -1))
        if at < len(free):
            left, i = free.pop(at)
        else:
            left, i = capacity, len(room)
            room.append(capacity)
        room[i] = left - size
        bins[piece] = i
        if room[i]:
            insort(free, (room[i], i))


def fitness(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Mean squared fill of the sequences in use, which rewards full ones."""
    fill = np.bincount(bins, weights=sizes)
    return float(np.square(fill[fill > 0] / capacity).mean())


def crossover(sizes: np.ndarray, into: np.ndarray, giver: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """A packing that takes over well-filled sequences of ``giver`` whole."""
    fill = np.bincount(giver, weights=sizes)
    good = np.flatnonzero(fill >= np.quantile(fill[fill > 0], 0.5))
    injected = np.isin(giver, good[rng.random(len(good)) < rng.uniform(0.3, 0.9)])
    broken = np.isin(into, np.unique(into[injected]))
    child = np.full(len(sizes), -1)
    _, child[injected] = np.unique(giver[injected], return_inverse=True)
    count = int(child.max()) + 1
    _, kept = np.unique(into[~broken], return_inverse=True)
    child[~broken] = kept + count
    placed = child >= 0
    room = (capacity - np.bincount(child[placed], weights=sizes[placed])).astype(int).tolist()
    displaced = np.flatnonzero(~placed)
    best_fit(sizes, displaced[np.argsort(-sizes[displaced], kind="stable")], child, room, capacity)
    return child


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after some generations, starting from the elites and fresh ones."""
    rng = np.random.default_rng(seed)
    population = list(elites)
    while len(population) < POPULATION:
        bins = np.full(len(sizes), -1)
        noise = rng.uniform(1, 1 + 0.1 * len(population), len(sizes))
        best_fit(sizes, np.argsort(-sizes * noise, kind="stable"), bins, [], capacity)
        population.append(bins)
    rated = sorted(((fitness(sizes, p, capacity), i, p) for i, p in enumerate(population)),
                   key=lambda x: (-x[0], x[1]))
    for generation in range(GENERATIONS):
        a, b = rng.choice(len(rated), 2, replace=False)
        child = crossover(sizes, rated[a][2], rated[b][2], capacity, rng)
        rated.append((fitness(sizes, child, capacity), POPULATION + generation, child))
        rated = sorted(rated, key=lambda x: (-x[0], x[1]))[:POPULATION]
    return rated[0][2]


def _evolve_islands(blocks: DataFrame, capacity: int) -> DataFrame:
    """``block, items, sizes, bins``: the best packing that any island found for a block."""
    def generation(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for block, island, epoch, sizes, elites in zip(
                    batch["block"], batch["island"], batch["epoch"], batch["sizes"], batch["elites"]):
                own = np.asarray(sizes, np.int64)
                best = evolve(own, [np.asarray(e, np.int64) for e in elites], capacity,
                              seed=hash((int(block), int(island), int(epoch))) % 2 ** 32)
                found.append((best.astype(np.int32), fitness(own, best, capacity)))
            yield batch[["block", "island", "items", "sizes"]].assign(
                bins=[f[0] for f in found], fitness=[f[1] for f in found])

    schema = ("block long, island int, items array<long>, sizes array<int>, "
              "bins array<int>, fitness double")
    islands = (blocks.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
               .withColumn("elites", F.expr("cast(array() as array<array<int>>)")))
    for epoch in range(EPOCHS):
        if epoch:
            # An island keeps its own best packing and takes in its neighbour's.
            moved = evolved.select("block", (F.col("island") + 1).alias("_to"), "bins")
            both = evolved.select("block", F.col("island").alias("_to"), "bins").unionByName(moved)
            elites = (both.groupBy("block", (F.col("_to") % ISLANDS).alias("island"))
                      .agg(F.sort_array(F.collect_list("bins")).alias("elites")))
            islands = evolved.select("block", "island", "items", "sizes").join(elites, ["block", "island"])
        evolved = (islands.withColumn("epoch", F.lit(epoch))
                   .select("block", "island", "epoch", "items", "sizes", "elites")
                   .mapInPandas(generation, schema))
        evolved = evolved.checkpoint()
    best = F.max_by(F.struct("items", "sizes", "bins"), F.struct("fitness", -F.col("island")))
    return evolved.groupBy("block").agg(best.alias("best")).select("block", "best.*")


def _pack_once(items: DataFrame, count: int, capacity: int, turn: int) -> DataFrame:
    """``item, size, sequence_id, offset, fill`` for ``item, size`` rows."""
    blocks = max(1, -(-count // BLOCK))
    dealt = (items.groupBy(F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(blocks)).alias("block"))
             .agg(F.sort_array(F.collect_list(F.struct("item", "size"))).alias("rows"))
             .select("block", F.col("rows.item").alias("items"),
                     F.col("rows.size").cast("array<int>").alias("sizes")))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, own, sizes, bins in zip(*(batch[c] for c in ("block", "items", "sizes", "bins"))):
                order = np.argsort(bins, kind="stable")
                found = pd.DataFrame({"item": own[order], "size": sizes[order], "bin": bins[order]})
                by_bin = found.groupby("bin")["size"]
                found["offset"] = by_bin.cumsum() - found["size"]
                found["fill"] = by_bin.transform("sum")
                found["sequence_id"] = (turn << 60) + (int(block) << 16) + found.pop("bin").astype("int64")
                yield found

    return _evolve_islands(dealt, capacity).mapInPandas(
        places, "item long, size long, offset long, fill long, sequence_id long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence exceeds ``capacity``.

    ``pieces`` needs a ``length`` of 1 to ``capacity``.  Pieces of full length make up a
    sequence each.
    """
    ship_package(pieces.sparkSession)
    # Item numbers must not change when a lost task runs again, hence the checkpoints.
    kept = pieces.checkpoint().withColumn("item", F.monotonically_increasing_id()).checkpoint()
    full = kept.filter(F.col("length") >= capacity)
    items = kept.filter(F.col("length") < capacity).select("item", F.col("length").alias("size"))
    first = _pack_once(items, items.count(), capacity, 0).checkpoint()
    loose = first.filter(F.col("fill") < _WELL_FILLED * capacity)
    again = _pack_once(loose.select("item", "size"), loose.count(), capacity, 1)
    packed = (first.filter(F.col("fill") >= _WELL_FILLED * capacity).unionByName(again)
              .select("item", "sequence_id", "offset"))
    whole = full.withColumn("sequence_id", -1 - F.col("item")).withColumn("offset", F.lit(0).cast("long"))
    return kept.join(packed, "item").unionByName(whole).drop("item")
