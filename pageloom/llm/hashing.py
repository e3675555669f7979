"""Word and shingle hashing shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash

_CACHE_LIMIT = 100_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Words ``[^\\x20\\x09-\\x0D]+`` of a text as UTF-8; none for a null text."""
    return text.encode("utf-8").split() if text else []


def lower_ascii(text: str | None) -> bytes:
    """UTF-8 of a text with A-Z lower-cased and every other character unchanged."""
    return text.encode("utf-8").lower() if text else b""


class WordHashes(dict):
    """64-bit word hashes, remembered for recurring words; memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE_LIMIT:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (finaliser of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """One order-sensitive hash for each run of ``width`` consecutive words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * _MIX + hashes[i:i + count]
    return mix(total)


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased word shingles of a text.

    A text with fewer words than ``width`` has one shingle, its whole word sequence;
    a text without words has none.
    """
    words = lower_ascii(text).split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(rolling(hashes.of(words), min(width, len(words))))
