"""A token store: raw id payloads with constant-time access by document id.

Documents lie in ascending id order in shards of bounded size.  Each shard row holds the
ids of its documents one after another, and a minimal perfect hash over its document ids:
the hash leads to a slot with a stored fingerprint and the document's place, so a key is
found without a search and a foreign key is recognised.  The files are Parquet, written by
Spark, so that retried tasks leave no partial shards and any shared file system will do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.functions.jsonudf import ship_package
from pageloom.llm.hashing import mix
from pageloom.llm.tables import written
from pageloom.llm.tokens import text_encoder

SHARD_IDS = 1 << 18
_SHARD = ("part int, shard int, before long, n_ids long, n_null int, least_key long, "
          "largest_key long, keys binary, offsets binary, "
          "payload binary, level_sizes binary, bits binary, fingerprints binary, places binary, "
          "copies binary")
_DOCUMENT = "id long, start long, n_tokens long, ids binary"


def _level_hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))


@dataclass
class PerfectHash:
    """Minimal perfect hash: each key sets the first free bit among its level positions.

    A key's slot is the number of bits set before its own; ``n`` keys get slots 0 to n-1.
    """

    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels, rest = [], [np.zeros(0, bool)], keys
        while len(rest):
            size = 2 * len(rest) + 1
            at = (_level_hash(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[at]]
        return cls(np.array(sizes, "<i8"), np.concatenate(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was not in the build gets any slot or -1."""
        rank = np.cumsum(self.bits) - 1
        found, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + (_level_hash(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            found[open_[hit]] = rank[at[hit]]
            open_, base = open_[~hit], base + size
        return found


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_level_hash(keys, 1000) >> np.uint64(32)).astype("<u4")


def _shard_row(part: int, shard: int, before: int, n_null: int, keys: list[int],
               documents: list[np.ndarray], dtype: str) -> dict:
    own = np.array(keys, "<i8")
    offsets = np.cumsum([0, *map(len, documents)])
    distinct, places, copies = np.unique(own[n_null:], return_index=True, return_counts=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    tables = {"fingerprints": fingerprint(distinct), "places": places + n_null, "copies": copies}
    ordered = {}
    for name, values in tables.items():
        ordered[name] = np.zeros(len(distinct), "<u4")
        ordered[name][slots] = values
    return {"part": part, "shard": shard, "before": before, "n_ids": int(offsets[-1]),
            "n_null": n_null, "least_key": int(distinct[0]) if len(distinct) else None,
            "largest_key": int(distinct[-1]) if len(distinct) else None, "keys": own.tobytes(), "offsets": offsets.astype("<i8").tobytes(),
            "payload": np.concatenate(documents).astype(dtype).tobytes(),
            "level_sizes": index.sizes.tobytes(), "bits": np.packbits(index.bits).tobytes(),
            **{name: values.tobytes() for name, values in ordered.items()}}


def write_token_store(docs: DataFrame, definition: str, path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the shards to ``path``.

    Null and empty texts hold the end id alone.  Rows with a null id come first and are
    read in order only; rows that share an id stay together and are found together.
    """
    ship_package(docs.sparkSession)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = text_encoder(definition), TaskContext.get().partitionId()
        shard = before = size = n_null = 0
        keys, documents = [], []
        dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
        for batch in batches:
            for key, missing, text in zip(batch["key"], batch["missing"], batch["text"]):
                ids = np.append(encoder.encode(text), np.uint32(end_id))
                keys.append(key)
                documents.append(ids)
                n_null += missing
                size += len(ids)
                if size >= SHARD_IDS:
                    yield pd.DataFrame([_shard_row(part, shard, before, n_null, keys, documents, dtype)])
                    shard, before, size, n_null, keys, documents = shard + 1, before + size, 0, 0, [], []
        if documents:
            yield pd.DataFrame([_shard_row(part, shard, before, n_null, keys, documents, dtype)])

    key = F.col(id_col).cast("long")
    rows = docs.select(F.coalesce(key, F.lit(0)).alias("key"), key.isNull().cast("int").alias("missing"),
                       F.col(text_col).alias("text"))
    order = [F.col("missing").desc(), F.col("key"), F.col("text")]
    (rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
     .mapInPandas(shards, _SHARD).write.parquet(path))


def _documents(row: pd.Series, asked: np.ndarray | None = None) -> pd.DataFrame:
    """Documents of a shard, each found through the shard's hash: all, or those with ``asked`` ids."""
    read = lambda name, dtype: np.frombuffer(row[name], dtype)
    sizes, keys, offsets = read("level_sizes", "<i8"), read("keys", "<i8"), read("offsets", "<i8")
    bits = np.unpackbits(read("bits", np.uint8))[:sizes.sum()].astype(bool)
    n_null = row["n_null"] if asked is None else 0
    wanted = np.unique(keys[n_null:]) if asked is None else asked
    slots = PerfectHash(sizes, bits).slots(wanted)
    known = slots >= 0
    known[known] = read("fingerprints", "<u4")[slots[known]] == fingerprint(wanted[known])
    if asked is not None:
        # Fingerprints of 32 bits can agree by chance; the stored id decides.
        known[known] = keys[read("places", "<u4")[slots[known]]] == wanted[known]
        wanted, slots = wanted[known], slots[known]
    elif not known.all():
        raise ValueError(f"token store: shard {row['part']}/{row['shard']} misses indexed documents")
    places, copies = read("places", "<u4")[slots], read("copies", "<u4")[slots]
    within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    at = np.concatenate([np.arange(n_null), np.repeat(places, copies) + within]).astype(int)
    width = len(row["payload"]) // max(row["n_ids"], 1)
    payload = np.frombuffer(row["payload"], f"<u{width}").astype("<u4")
    ids = pd.array([None] * n_null + np.repeat(wanted, copies).tolist(), dtype="Int64")
    return pd.DataFrame({"id": ids, "start": row["first"] + offsets[at],
                         "n_tokens": offsets[at + 1] - offsets[at],
                         "ids": [payload[offsets[i]:offsets[i + 1]].tobytes() for i in at]})


def _with_first(store: DataFrame, shards: DataFrame) -> DataFrame:
    """``shards`` with the number of ids in the whole ``store`` before each as ``first``."""
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each range partition of the writing job, so the running total and the
    # broadcast stay small at any corpus size.
    bases = parts.selectExpr("part", "sum(n) over (order by part) - n as base")
    return (shards.join(F.broadcast(bases), "part")
            .withColumn("first", F.col("base") + F.col("before")))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit numbers.
    """
    ship_package(spark)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                yield _documents(row)

    store = spark.read.schema(_SHARD).parquet(path)
    return _with_first(store, store).mapInPandas(documents, _DOCUMENT)


def find_documents(spark: SparkSession, path: str, wanted: DataFrame,
                   id_col: str = "doc_id") -> DataFrame:
    """The stored documents with the ids of ``wanted``, in the columns of ``read_token_store``.

    An id leads to the shards whose smallest and largest ids enclose it, and there to its
    document through the shard's hash.  Only files with such shards are read.  Ids that the
    store doesn't hold give no row.
    """
    ship_package(spark)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                yield _documents(row, np.array(row["asked"], np.int64))

    store = spark.read.schema(_SHARD).parquet(path)
    ranges = (store.select("part", "shard", "least_key", "largest_key",
                           F.col("_metadata.file_path").alias("file"))
              .filter(F.col("least_key").isNotNull()))
    # Ids find their range partition first, so that they are compared with its shards only.
    parts = ranges.groupBy("part").agg(F.min("least_key").alias("low"), F.max("largest_key").alias("high"))
    ids = wanted.select(F.col(id_col).cast("long").alias("asked")).dropna().distinct()
    placed = (ids.join(F.broadcast(parts), F.col("asked").between(F.col("low"), F.col("high")))
              .select("asked", "part").join(ranges, "part")
              .filter(F.col("asked").between(F.col("least_key"), F.col("largest_key"))))
    hits = written(placed.groupBy("part", "shard", "file").agg(F.collect_list("asked").alias("asked")),
                   "token-store-hits")
    files = [unquote(r.file) for r in hits.select("file").distinct().collect()]
    shards = spark.read.schema(_SHARD).parquet(*(files or [path]))
    return (_with_first(store, shards.join(hits.drop("file"), ["part", "shard"]))
            .mapInPandas(documents, _DOCUMENT))
