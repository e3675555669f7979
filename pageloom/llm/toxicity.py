"""Toxicity scores for text that may be disguised.

Disguised words (leetspeak, spaced-out letters, stretched letters) are read through a
noisy channel: every input character offers a few intended ones, and a Viterbi search
picks the likeliest reading under a character trigram model counted over all documents.
The restored words are then judged by term weights learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pageloom.functions.jsonudf import ship_package
from pageloom.llm.hashing import WordHashes, shingle_set
from pageloom.llm.labels import labelled_sample

MAX_TRAINING_ROWS = 20_000
LEAST_SHARE = 0.005
_CACHE_LIMIT = 200_000

# Symbols of the character model: 0 between words, a-z, the letters U+00DF-U+00FF, and
# one for all other letters.
_A, _LATIN, _OTHER, _SIZE = 1, 27, 60, 64

# What each look-alike character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
# Costs in nats: reading a look-alike as a letter, dropping a separator inside a word,
# ending the word at it, and dropping a repeated letter (the second in a row, then further).
_READ, _JOIN, _BREAK, _SECOND, _FURTHER = 0.7, 0.4, 2.0, 3.5, 0.5

_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*][^\W_]){2,}(?![^\W_])")
_STRETCHED = re.compile(r"([^\W\d_])\1")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
# Look-alikes inside a word, or at its beginning or end, also next to quotation marks and such.
_HIDDEN = re.compile(r"[^\W\d_][\d@$!|+(€.\-_*]+[^\W\d_]|(?:^|[\W_])[\d@$!|+(€]+[^\W\d_]{2,}"
                     r"|[^\W\d_]{2,}[\d@$!|+(€]+(?:[\W_]|$)")
# Letters that share a look-alike are one letter in an outline; other marks leave no trace.
_OUTLINE = str.maketrans({"l": "i"} | {mark: letters[0] for mark, letters in LOOKALIKES.items()})
_TRACELESS = re.compile(r"[\W_]+")
_REPEATED = re.compile(r"(.)\1+", re.DOTALL)
_MARKS = frozenset(mark for mark in LOOKALIKES if not mark.isdigit())


def _symbol_table() -> np.ndarray:
    """Model symbol of each code point up to U+0250; the last entry serves all above."""
    table = np.zeros(0x251, np.int64)
    for code in range(0x250):
        low = chr(code).lower()[0]
        if "a" <= low <= "z":
            table[code] = _A + ord(low) - 97
        elif 0xDF <= ord(low) <= 0xFF and low.isalpha():
            table[code] = _LATIN + ord(low) - 0xDF
        elif low.isalpha():
            table[code] = _OTHER
    table[0x250] = _OTHER
    return table


_SYMBOL = _symbol_table()


def _trigrams(text: str) -> np.ndarray:
    codes = np.frombuffer(f"  {text}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _SYMBOL[np.minimum(codes, 0x250)]
    return (symbols[:-2] * _SIZE + symbols[1:-1]) * _SIZE + symbols[2:]


def _portions(texts: Iterable[str | None], size: int = 1_000_000) -> Iterator[str]:
    """Whole texts, blank-separated, in portions of about ``size`` characters."""
    held, length = [], 0
    for text in texts:
        if text:
            held.append(text)
            length += len(text)
        if length >= size:
            yield "  ".join(held)
            held, length = [], 0
    yield "  ".join(held)


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(_SIZE ** 3, np.int64)
    for batch in batches:
        for portion in _portions(batch["text"]):
            total += np.bincount(_trigrams(portion), minlength=_SIZE ** 3)
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"trigram": seen, "n": total[seen]})


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Negative log-probability of each character given the two before it.

    Counted over the whole text of every document.  The table has one entry for each of
    64^3 trigrams, whatever the size of the corpus.
    """
    counts = (docs.select(F.col(text_col).alias("text"))
              .mapInPandas(_count_trigrams, "trigram long, n long")
              .groupBy("trigram").agg(F.sum("n").alias("n")).toPandas())
    cube = np.zeros(_SIZE ** 3)
    cube[counts["trigram"].to_numpy(int)] = counts["n"].to_numpy(float)
    cube = cube.reshape(_SIZE, _SIZE, _SIZE)
    single = (cube.sum(axis=(0, 1)) + 1) / (cube.sum() + _SIZE)
    pairs = cube.sum(axis=0)
    double = (pairs + 20 * single) / (pairs.sum(axis=1, keepdims=True) + 20)
    triple = (cube + 20 * double) / (cube.sum(axis=2, keepdims=True) + 20)
    return -np.log(triple).astype(np.float32)


def _options(char: str, before: str, before_that: str) -> list[tuple[str, float]]:
    """Intended characters for an input character; '' drops it, ' ' ends the word."""
    if char.isalpha():
        found = [(char, 0.0)]
        if char == before:
            found.append(("", _FURTHER if char == before_that else _SECOND))
        return found
    found = [(letter, _READ) for letter in LOOKALIKES.get(char, "")]
    if not char.isdigit():
        found.append(("", _JOIN))
    return [*found, (" ", _BREAK)]


def restore(word: str, cost: np.ndarray) -> str:
    """The likeliest intended reading of a lower-cased disguised word."""
    symbol = lambda c: int(_SYMBOL[min(ord(c), 0x250)])
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for i, char in enumerate(word):
        options = _options(char, word[i - 1] if i else "", word[i - 2] if i > 1 else "")
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (so_far, path) in states.items():
            for letter, price in options:
                if letter:
                    c = symbol(letter)
                    total = so_far + price + float(cost[a, b, c])
                    state, trail = (b, c), (letter, path)
                else:
                    total, state, trail = so_far + price, (a, b), path
                if state not in after or total < after[state][0]:
                    after[state] = (total, trail)
        states = after
    _, path = min(((total + float(cost[a, b, 0]), path) for (a, b), (total, path) in states.items()),
                  key=lambda x: x[0])
    letters = []
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters))


def words_and_runs(text: str) -> set[str]:
    """Distinct lower-cased words of a text, with each spaced-out run as one more word."""
    low = text.lower()
    found = set(low.split())
    found.update(_SPACED.findall(low))
    return found


def terms(word: str, cost: np.ndarray) -> set[str]:
    """Terms to judge a word by: its restored words and their beginnings."""
    bare = _EDGES.sub("", word)
    readings = [bare]
    if _STRETCHED.search(word) or _HIDDEN.search(word) or " " in word:
        readings += restore(word, cost).split() + restore(bare, cost).split()
    found = set()
    for reading in readings:
        if reading:
            found.add(reading)
            found.update(f"{reading[:n]}-" for n in (4, 5, 6) if len(reading) > n)
    return found


def outline(word: str) -> str:
    """What all readings of a disguised word have in common, once each."""
    return _REPEATED.sub(r"\1", _TRACELESS.sub("", word.translate(_OUTLINE)))


class TermFilter:
    """Tells quickly that no reading of a word can be or begin with one of some terms.

    A reading keeps the order of the letters and only joins, parts, replaces or repeats them, so
    its outline lies within that of the word.  Words where this may fail are always admitted:
    those with a look-alike sign within them, several such signs, or rare numerals.
    """

    def __init__(self, terms: Iterable[str]):
        terms = list(terms)
        self._heads = {term[:3] for term in terms}
        outlines = {outline(term) for term in terms}
        self._size = min(map(len, outlines), default=1)
        self._outlines = {found[:self._size] for found in outlines}

    def admits(self, word: str) -> bool:
        bare = _EDGES.sub("", word)
        if bare[:3] in self._heads:
            return True
        if not (_STRETCHED.search(word) or _HIDDEN.search(word) or " " in word):
            return False
        marks = _MARKS.intersection(word)
        if len(marks) > 1 or marks.intersection(bare) or not (word.isascii() or bare.isalpha()):
            return True
        found, size = outline(word), self._size
        return any(found[i:i + size] in self._outlines for i in range(len(found) - size + 1))


@dataclass
class ToxicityModel:
    """Character model, term weights and the logistic curve from evidence to score."""

    cost: np.ndarray
    weights: dict[str, float]
    slope: float = 1.0
    bias: float = 0.0
    _cache: dict[str, float] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self._filter = TermFilter(self.weights)

    def evidence(self, text: str | None) -> float:
        """Summed weight of the three weightiest words of a whole text."""
        if not text:
            return 0.0
        if len(self._cache) > _CACHE_LIMIT:
            self._cache.clear()
        found, cache, admits = [], self._cache, self._filter.admits
        for word in words_and_runs(text):
            weight = cache.get(word)
            if weight is None:
                weight = max((self.weights.get(t, 0.0) for t in terms(word, self.cost)),
                             default=0.0) if admits(word) else 0.0
                if len(word) <= 64:
                    cache[word] = weight
            if weight:
                found.append(weight)
        return sum(sorted(found)[-3:])

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, self.slope * evidence + self.bias))))

    def score(self, text: Column) -> Column:
        """Score column (0 to 1) for a text column; null and empty texts get the base rate."""
        @F.pandas_udf(DoubleType())
        def toxic(texts: pd.Series) -> pd.Series:
            return pd.Series([self.probability(self.evidence(t)) for t in texts], dtype="float64")
        return toxic(text)


def term_weights(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int,
                 least_share: float = LEAST_SHARE) -> dict[str, float]:
    """Log-odds of the terms that toxic documents hold significantly more often.

    A term counts from three toxic documents and ``least_share`` of them on, so that words
    that are rare by nature don't pass by chance.
    """
    weights, least = {}, max(3, least_share * n_toxic)
    for term, hits in toxic.items():
        if hits < least:
            continue
        p, q = (hits + 0.5) / (n_toxic + 1), (clean[term] + 0.5) / (n_clean + 1)
        pooled = (hits + clean[term]) / (n_toxic + n_clean)
        error = math.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_clean)) or 1.0
        if p > 3 * q and (p - q) / error > 6:
            weights[term] = math.log(p / q)
    return weights


def family(text: str, hashes: WordHashes) -> int:
    """A number that near copies of a text mostly share: its smallest shingle hash."""
    found = shingle_set(text, 5, hashes)
    return int(found[0] >> np.uint64(1)) if len(found) else 0


def fit_curve(evidence: Iterable[float], labels: Iterable[int]) -> tuple[float, float]:
    """Slope and bias of a ridge-regularised logistic regression on one variable."""
    x, y = np.asarray(list(evidence), float), np.asarray(list(labels), float)
    rows, weights = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, -3.0])
    ridge = np.diag([0.05, 0.01])

    def loss(w: np.ndarray) -> float:
        z = rows @ w
        return float(np.logaddexp(0, z).sum() - y @ z + 0.5 * w @ ridge @ w)

    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -60, 60)))
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + ridge
        step = np.linalg.solve(hessian, rows.T @ (y - p) - ridge @ weights)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-8:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, eligible: Column, label: str = "toxic",
                 max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Count the character model over all documents and learn weights from labelled ones.

    At most ``max_rows`` labelled documents that ``eligible`` admits are used.  Their terms
    are counted in the tasks; only terms found in three or more of them reach the driver.
    """
    ship_package(docs.sparkSession)
    cost = character_model(docs)
    sample = labelled_sample(docs, labels, label, eligible, max_rows).persist()

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic in zip(batch["text"], batch["label"]):
                found = {t for word in words_and_runs(text) for t in terms(word, cost)}
                counts.update((t, toxic) for t in found)
            yield pd.DataFrame({"term": [t for t, _ in counts], "toxic": [k for _, k in counts],
                                "n": list(counts.values())})

    table = (sample.mapInPandas(held, "term string, toxic int, n long")
             .groupBy("term").agg(F.sum(F.col("toxic") * F.col("n")).alias("toxic"),
                                  F.sum((1 - F.col("toxic")) * F.col("n")).alias("clean"))
             .filter("toxic >= 3").collect())
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    weights = term_weights(Counter({r.term: r.toxic for r in table}),
                           Counter({r.term: r.clean for r in table}),
                           sizes.get(1, 0), sizes.get(0, 0)) if len(sizes) == 2 else {}

    def by_family(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = [(family(text, hashes), sorted({t for word in words_and_runs(text)
                                                   for t in terms(word, cost) if t in weights}))
                    for text in batch["text"]]
            yield pd.DataFrame(rows, columns=["family", "terms"])

    # Copies of one toxic document count once, or their other words would look toxic too.
    families: dict[int, set[str]] = {}
    for row in sample.filter("label = 1").select("text").mapInPandas(
            by_family, "family long, terms array<string>").collect():
        families.setdefault(row.family, set()).update(row.terms)
    weights = term_weights(Counter(t for found in families.values() for t in found),
                           Counter({r.term: r.clean for r in table}),
                           len(families), sizes.get(0, 0)) if weights else {}
    model = ToxicityModel(cost, weights)

    @F.pandas_udf(DoubleType())
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(t) for t in texts], dtype="float64")

    points = sample.select(evidence("text").alias("x"), "label").collect()
    model.slope, model.bias = fit_curve([r.x for r in points], [r.label for r in points])
    sample.unpersist()
    return model
