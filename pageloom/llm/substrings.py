"""Removal of word passages that occur earlier in the corpus.

Every window of consecutive words is routed by an anchor, the smallest hash among the word
groups inside it, so that equal windows meet.  Only windows whose anchor occurs more than
once can repeat.  Equal stretches of text under an anchor are known by their digests alone;
where stretches differ, one copy of each is gathered into shards.  Each shard gets a
compressed FM-index, and a backward search of its windows finds which occur where first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pageloom.functions.jsonudf import ship_package
from pageloom.llm.fmindex import FmIndex
from pageloom.llm.hashing import WordHashes, mix, rolling, split_words
from pageloom.llm.streams import whole_groups
from pageloom.llm.tables import written, written_for_now

WINDOW, GRAM, SHARD_WORDS = 20, 4, 1_000_000


def anchored_runs(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, start, count``: runs of windows that share their anchor, in order."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = rolling(hashes, gram)
    choices = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1)
    at = choices.argmin(axis=1) + np.arange(len(choices))
    starts = np.append(0, np.flatnonzero(at[1:] != at[:-1]) + 1)
    return grams[at[starts]].view(np.int64), starts, np.diff(np.append(starts, len(at)))


def first_places(stretches: pd.DataFrame, window: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Document and start of the first occurrence of each window of each stretch.

    ``stretches`` has ``words`` (32-bit word hashes), and ``doc, start`` of its first copy.
    """
    texts = [np.frombuffer(words, "<u4") for words in stretches["words"]]
    sizes = np.array([len(text) for text in texts])
    _, symbols = np.unique(np.concatenate(texts), return_inverse=True)
    bounds = np.cumsum(sizes)[:-1]
    spaced = np.insert(symbols + 1, bounds, 0)
    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.append(0, bounds + np.arange(1, len(texts)))
    low, found = FmIndex(np.append(spaced, 0), window).intervals(spaced, begins[owner] + offset, window)
    doc = stretches["doc"].to_numpy()[owner]
    start = stretches["start"].to_numpy()[owner] + offset
    again = np.flatnonzero(found > 1)
    order = again[np.lexsort((start[again], doc[again], low[again]))]
    if len(order):
        heads = np.append(True, low[order[1:]] != low[order[:-1]])
        first = order[heads][np.cumsum(heads) - 1]
        doc[order], start[order] = doc[first], start[first]
    cuts = np.cumsum(counts)[:-1]
    return np.split(doc, cuts), np.split(start, cuts)


def stretch_digests(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """One digest for the words that each run of windows covers, the same wherever they stand."""
    base = np.uint64(0x9E3779B97F4A7C15)
    back = np.uint64(pow(int(base), -1, 1 << 64))
    powers = np.cumprod(np.full(len(hashes), base))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    shifts = np.append(np.uint64(1), np.cumprod(np.full(len(hashes), back)))
    return mix((sums[starts + counts + window - 1] - sums[starts]) * shifts[starts]).view(np.int64)


def _searched_shard(stretches: list[pd.DataFrame], window: int) -> pd.DataFrame:
    """The stretches with a window that starts earlier elsewhere, and where each window does first."""
    shard = pd.concat(stretches, ignore_index=True)
    docs, starts = first_places(shard, window)
    moved = [bool((found != doc).any() or (at != start + np.arange(len(at))).any())
             for found, at, doc, start in zip(docs, starts, shard["doc"], shard["start"])]
    return shard[["anchor", "digest"]].assign(docs=docs, starts=starts)[moved]


@F.pandas_udf(BinaryType())
def _compressed(texts: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor(level=3).compress
    return texts.map(lambda text: None if text is None else pack(text.encode("utf-8")))


def decompress(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _later_windows(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``row, text, later``: runs of each document's windows that also start earlier.

    ``row`` holds the other columns; ``text`` is compressed.  A run of ``n`` windows is the number ``start * window + n - 1``.
    """
    ship_package(docs.sparkSession)
    others = F.struct(*(c for c in docs.columns if c != text_col))
    rows = docs.select(others.alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
                       .alias("doc"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    # Whole texts are shuffled twice, which costs half as much when they travel compressed.
    packed = rows.withColumn("text", _compressed("text"))
    place, kind = ["doc", "copy"], ["anchor", "digest"]

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = hashes.of(split_words(text))
                anchors, starts, counts = anchored_runs(words, window, GRAM)
                found.append((anchors, starts, counts, stretch_digests(words, starts, counts, window)))
            sizes = [len(own[0]) for own in found]
            joined = [np.concatenate(column) for column in zip(*found)] if found else [[]] * 4
            yield pd.DataFrame({"doc": np.repeat(batch["doc"].to_numpy(), sizes),
                                "copy": np.repeat(batch["copy"].to_numpy(), sizes), "anchor": joined[0],
                                "start": joined[1], "count": joined[2], "digest": joined[3]})

    found = rows.select(*place, "text").mapInPandas(
        runs, "doc long, copy long, anchor long, start int, count int, digest long")
    with written_for_now(found, "anchors") as every:
        # Joins split the rows of a frequent key only where both sides come straight from a shuffle,
        # so the narrow sides of the two joins that meet every row are written first.
        repeated = every.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
        with written_for_now(repeated, "repeated-anchors") as repeated:
            shared = written(every.join(repeated, "anchor"), "shared-anchors")
    # Equal stretches need no search: their first copy stands for all.
    kinds = written(shared.groupBy(*kind).agg(F.min(F.struct("doc", "start", "copy", "count")).alias("first")),
                    "stretches")
    varied = kinds.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    wanted = (kinds.join(varied, "anchor").groupBy(F.col("first.doc").alias("doc"), F.col("first.copy").alias("copy"))
              .agg(F.collect_list(F.struct("first.start", "first.count", *kind)).alias("runs")))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for doc, text, own in zip(batch["doc"], batch["text"], batch["runs"]):
                words = (hashes.of(decompress(text).split()) >> np.uint64(32)).astype("<u4")
                found += [(run["anchor"], run["digest"], doc, run["start"],
                           words[run["start"]:run["start"] + run["count"] + window - 1].tobytes()) for run in own]
            yield pd.DataFrame(found, columns=[*kind, "doc", "start", "words"])

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for part in whole_groups(batches, "anchor"):
            held.append(part.drop_duplicates(kind))
            size += int(held[-1]["words"].map(len).sum()) // 4
            if size >= SHARD_WORDS:
                yield _searched_shard(held, window)
                held, size = [], 0
        if size:
            yield _searched_shard(held, window)

    moved = (packed.join(wanted, place).select("doc", "text", "runs")
             .mapInPandas(stretches, "anchor long, digest long, doc long, start int, words binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(searched, "anchor long, digest long, docs array<long>, starts array<int>"))
    firsts = written(kinds.join(moved, kind, "left"), "first-places")
    run = F.col("start").cast("long") * window
    copied = (F.col("first.doc") != F.col("doc")) | (F.col("first.start") != F.col("start"))
    single = F.filter(F.sequence(F.lit(0), F.col("count") - 1),
                      lambda i: (F.element_at("docs", i + 1) != F.col("doc"))
                      | (F.element_at("starts", i + 1) != F.col("start") + i))
    later = (F.when(F.col("docs").isNotNull(), F.transform(single, lambda i: run + i * window))
             .when(copied, F.array(run + F.col("count") - 1)))
    gone = (shared.join(firsts, kind).select(*place, later.alias("later"))
            .filter(F.size("later") > 0).groupBy(*place).agg(F.flatten(F.collect_list("later")).alias("later")))
    return packed.join(gone, place, "left").select("row", "text", "later")


def _stripped(text: Column, later: Column, window: int) -> Column:
    """``n_words, n_removed, kept`` of a text without the words of its later windows."""
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def strip(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        found = []
        for text, runs in zip(texts, windows):
            raw = None if text is None else decompress(text)
            words = raw.split() if raw else []
            if runs is None:
                found.append((len(words), 0, None if raw is None else raw.decode("utf-8")))
                continue
            starts, more = np.divmod(runs, window)
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + more + window, -1)
            stays = np.cumsum(edges)[:-1] == 0
            left = b" ".join([word for word, stay in zip(words, stays.tolist()) if stay])
            found.append((len(words), int((~stays).sum()), left.decode("utf-8")))
        return pd.DataFrame(found, columns=["n_words", "n_removed", "kept"])
    return strip(text, later)


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every document.

    A word goes if any window of ``window`` words around it also starts earlier: in a
    document of a smaller id, or earlier in its own.  ``kept`` is the text as it was where
    nothing goes, and else the other words joined by blanks; a null text stays null.  Rows
    that share an id and a text count as one place.  Null ids come after all others.
    """
    found = _later_windows(docs, window, id_col, text_col)
    stripped = _stripped(F.col("text"), F.col("later"), window)
    return found.select(F.col(f"row.{id_col}").alias(id_col), stripped.alias("left")).select(id_col, "left.*")


def strip_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The documents with all their columns, their texts without passages that occur earlier."""
    found = _later_windows(docs, window, id_col, text_col)
    stripped = _stripped(F.col("text"), F.col("later"), window)["kept"]
    return found.select(*(stripped.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
