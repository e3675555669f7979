"""Byte-level BPE as Spark expressions.

Bytes are held as characters U+0000 to U+00FF.  A word starts as an array of its bytes; a
fold merges, again and again, the adjacent pair of the lowest rank, looked up in a literal
rank map.  The words that recur most are folded once and looked up from then on.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Splits a text into words that are encoded separately.  ``\\s`` of the pattern's origin is
# Unicode white space, which Java names differently.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
         r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
COMMON_WORDS = 1 << 18
_BYTES = "ISO-8859-1"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def literal_map(entries: Iterable[tuple[str, object]], value_type: str, buckets: int) -> Column:
    """A literal map as an array of small maps, since Spark searches a map entry by entry."""
    held: list[dict[str, object]] = [{} for _ in range(buckets)]
    for key, value in entries:
        held[xxhash.xxh64_intdigest(key.encode("utf-8"), seed=42) % buckets][key] = value
    return F.from_json(F.lit(json.dumps(held)), f"array<map<string,{value_type}>>")


def look_up(table: Column, buckets: int, key: Column) -> Column:
    """The value of a key in a ``literal_map`` of a power of two buckets; null if absent."""
    bucket = F.element_at(table, F.xxhash64(key).bitwiseAND(F.lit(buckets - 1)).cast("int") + 1)
    return F.try_element_at(bucket, key)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated, and sent to the tasks, only once."""
    return F.element_at(F.transform(F.array(value), body), 1)


class BytePairs:
    """Encoding and decoding expressions for a vocabulary of ranked tokens."""

    _BUCKETS = 1 << 13

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = literal_map(((t.decode(_BYTES), r) for t, r in ranks.items()), "int", self._BUCKETS)
        pieces = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            pieces[rank] = token.decode(_BYTES)
        self._pieces = F.from_json(F.lit(json.dumps(pieces)), "array<string>")

    def _merge_once(self, state: Column, rank: Callable[[Column], Column]) -> Column:
        """Merge the leftmost adjacent pair of the lowest rank; unchanged if none has a rank.

        ``ranks`` holds the rank of each two neighbours in ``parts``; only those beside the
        merged pair are looked up again.
        """
        parts, ranks = state["parts"], state["ranks"]

        def merged(at: Column) -> Column:
            before = F.slice(ranks, F.lit(1), F.greatest(at - 2, F.lit(0)))
            return bind(F.concat(F.element_at(parts, at), F.element_at(parts, at + 1)), lambda pair: F.struct(
                F.concat(F.slice(parts, F.lit(1), at - 1), F.array(pair), F.slice(parts, at + 2, F.size(parts)))
                .alias("parts"),
                F.concat(before, F.array(rank(F.concat(F.element_at(parts, at - 1), pair)),
                                         rank(F.concat(pair, F.element_at(parts, at + 2)))),
                         F.slice(ranks, at + 2, F.size(ranks))).alias("ranks")))
        return bind(F.array_position(ranks, F.array_min(ranks)).cast("int"),
                    lambda at: F.when(at.isNull(), state).otherwise(merged(at)))

    def _encode_word(self, word: Column, rank: Callable[[Column], Column]) -> Column:
        """Ids of one word, given as its bytes; a word that is itself a token needs no merging."""
        steps = F.sequence(F.lit(2), F.greatest(F.length(word), F.lit(2)))
        # Nulls at both ends give every pair two neighbours, and no rank to pairs with them.
        edge = F.array(F.lit(None).cast("string"))
        start = bind(F.concat(edge, F.split(word, ""), edge), lambda parts: F.struct(
            parts.alias("parts"), F.zip_with(F.slice(parts, F.lit(1), F.size(parts) - 1), F.slice(parts, 2, F.size(parts)),
                                             lambda a, b: rank(F.concat(a, b))).alias("ranks")))
        folded = lambda: F.aggregate(steps, start, lambda state, _: self._merge_once(state, rank),
                                     lambda state: F.slice(state["parts"], F.lit(2), F.size(state["parts"]) - 2))
        return bind(rank(word), lambda whole: F.when(whole.isNotNull(), F.array(whole))
                    .otherwise(F.transform(folded(), rank)))

    def encode(self, words: Column, known: Column | None = None) -> Column:
        """Ids of a sequence of words.

        ``known`` is a ``literal_map`` of recurring words to their ids; all others are folded.
        """
        def encoded(ranks: Column, table: Column | None = None) -> Column:
            rank = lambda token: look_up(ranks, self._BUCKETS, token)
            fold = lambda word: self._encode_word(word, rank)
            if table is None:
                return F.flatten(F.transform(words, fold))
            return F.flatten(F.transform(words, lambda word: F.coalesce(
                look_up(table, self._BUCKETS, word), fold(word))))
        if known is None:
            return bind(self._ranks, lambda ranks: encoded(ranks))
        return bind(self._ranks, lambda ranks: bind(known, lambda table: encoded(ranks, table)))

    def decode(self, ids: Column) -> Column:
        """The bytes that a sequence of ids stands for."""
        pieces = F.transform(ids, lambda i: F.element_at(self._pieces, i + 1))
        return F.encode(F.array_join(pieces, ""), _BYTES)


def split_words(text: Column) -> Column:
    """Words of a text as their bytes."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), 0)
    return F.transform(words, lambda word: F.decode(F.encode(word, "UTF-8"), _BYTES))


def common_words(words: DataFrame, pairs: BytePairs, most: int = COMMON_WORDS) -> Column:
    """A ``literal_map`` with the ids of the words that recur most in a ``word`` column.

    It holds at most ``most`` words of up to 64 bytes, whatever the size of the corpus.
    """
    counts = (words.filter(F.length("word") <= 64).groupBy("word").count().filter("count > 1")
              .withColumn("level", F.floor(8 * F.log2("count")))).persist()
    # Counts by level are a few hundred numbers; take whole levels from the top while they fit.
    levels = counts.groupBy("level").count().orderBy(F.desc("level")).collect()
    total, lowest = 0, None
    for row in levels:
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    chosen = counts.filter(F.col("level") >= lowest) if lowest is not None else counts.limit(0)
    known = chosen.select("word", pairs.encode(F.array("word")).alias("ids")).toPandas()
    counts.unpersist()
    return literal_map(zip(known["word"], map(list, known["ids"].map(lambda ids: [int(i) for i in ids]))),
                       "array<int>", pairs._BUCKETS)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` for every whole text: its token ids, and their bytes again.

    Null and empty texts have no ids.  Special tokens are never produced.
    """
    pairs = BytePairs(ranks)
    words = split_words(F.col(text_col))
    known = common_words(docs.select(F.explode(words).alias("word")), pairs)
    encoded = docs.select(F.col(id_col), pairs.encode(words, known).alias("ids"))
    return encoded.withColumn("decoded", pairs.decode(F.col("ids")))
