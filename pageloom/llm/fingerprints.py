"""Document fingerprints from content-defined chunks.

A gear hash rolls over the UTF-8 bytes; where its bits meet a mask a chunk ends.  The mask
is strict before the normal chunk length and lenient after it, which keeps lengths near the
norm.  An edit moves only the boundaries around it, so the chunk digests elsewhere survive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions.jsonudf import ship_package

_LAST = -(1 << 63)
SHORTEST, NORMAL, LONGEST = 16, 64, 256
_STRICT, _LENIENT = np.uint32(0xFE000000), np.uint32(0xF8000000)
_GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """Gear hash after each byte: the sum of the last 32 bytes' numbers, each shifted by its age."""
    total = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        total[step:] = total[step:] + (total[:-step] << np.uint32(step))
    return total


def chunk_ends(data: bytes) -> list[int]:
    """End of each chunk; none for no data."""
    hashes, size, ends, start = gear_hashes(data), len(data), [], 0
    lenient = np.flatnonzero(hashes & _LENIENT == 0)
    strict = lenient[hashes[lenient] & _STRICT == 0]
    lenient, strict = [*(lenient + 1).tolist(), size], [*(strict + 1).tolist(), size]
    s = l = 0
    while start < size:
        while strict[s] < min(start + SHORTEST, size):
            s += 1
        if strict[s] <= start + NORMAL:
            end = strict[s]
        else:
            while lenient[l] < min(start + NORMAL, size):
                l += 1
            end = min(lenient[l], start + LONGEST)
        ends.append(end)
        start = end
    return ends


def chunk_digests(text: str | None) -> dict[str, int]:
    """Length in bytes of each distinct chunk of a whole text by its digest."""
    data, found, start = text.encode("utf-8") if text else b"", {}, 0
    for end in chunk_ends(data) if data else []:
        found[xxhash.xxh3_64_hexdigest(data[start:end])[:8]] = end - start
        start = end
    return found


def fingerprint(digests: dict[str, int]) -> str:
    """Chunk digests with their lengths as text; empty for an empty text."""
    return " ".join(f"{digest}:{digests[digest]}" for digest in sorted(digests))


def likeness(a: dict[str, int], b: dict[str, int]) -> float:
    """Share of the shorter side's distinct chunks, by length, that the other side has too.

    Two empty texts are alike (1), an empty and another text are not (0).
    """
    if not a or not b:
        return float(not a and not b)
    shared = sum(a[digest] for digest in a.keys() & b.keys())
    return shared / min(sum(a.values()), sum(b.values()))


def with_next_text(docs: DataFrame, compare: Callable[[str, str], tuple], schema: str,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``compare(text, next text)`` for every document, by descending id.

    The next document of the last one is the first.  Null ids come last, null texts are
    empty, rows that share an id follow each other by descending text.

    Documents are sorted in ranges of the id; only the first row of each range is copied,
    to serve as the next one of the range before.
    """
    spark = docs.sparkSession
    ship_package(spark)
    slices = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("key"),
                       F.col(id_col).isNull().alias("missing"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cuts = rows.approxQuantile("key", [i / slices for i in range(1, slices)], 0.25 / slices)
    cuts = F.lit(sorted({int(cut) for cut in cuts})) if cuts else F.array().cast("array<bigint>")
    rows = rows.withColumn("slice", F.size(F.filter(cuts, lambda cut: F.col("key") >= cut)))
    # At most one row per range reaches the driver.
    firsts = sorted(rows.groupBy("slice").agg(F.max("key").alias("key")).collect(), reverse=True)
    if not firsts:
        return spark.createDataFrame([], f"doc_id long, {schema}")
    before = [firsts[i - 1].slice for i in range(len(firsts))]
    targets = spark.createDataFrame([(r.key, s) for r, s in zip(firsts, before)], "key long, to int")
    borrowed = (rows.join(F.broadcast(targets), "key").groupBy(F.col("to").alias("slice"))
                .agg(F.max("text").alias("text")))
    order = [F.desc("slice"), F.asc("borrowed"), F.desc("key"), F.desc("missing"), F.desc("text")]
    dealt = (rows.withColumn("borrowed", F.lit(False))
             .unionByName(borrowed.withColumn("borrowed", F.lit(True)), allowMissingColumns=True)
             .repartition("slice").sortWithinPartitions(*order))
    names = ["doc_id", *(part.split()[0] for part in schema.split(", "))]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            found = []
            for key, missing, text, own in zip(batch["key"], batch["missing"], batch["text"],
                                               batch["borrowed"]):
                if held is not None:
                    found.append((held[0], *compare(held[1], text)))
                held = None if own else (None if missing else int(key), text)
            result = pd.DataFrame(found, columns=names)
            yield result.assign(doc_id=pd.array([f[0] for f in found], dtype="Int64"))

    return dealt.mapInPandas(compared, f"doc_id long, {schema}")


def compare_edited(text: str, following: str) -> tuple:
    """A text's fingerprint against that of an edited copy and of the next text.

    The edited copy has its second half replaced by as many first characters of the next.
    """
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    own, other, successor = map(chunk_digests, (text, edited, following))
    return (len(text), sha256(edited.encode("utf-8")).hexdigest(), fingerprint(own),
            fingerprint(other), likeness(own, other), likeness(own, successor))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints hold against an edit of half the text, for every document."""
    return with_next_text(docs, compare_edited, "n_chars long, edited_sha256 string, "
                          "fingerprint string, edited_fingerprint string, near_edited double, "
                          "near_next double", id_col, text_col)
