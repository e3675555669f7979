"""A compressed full-text index over word numbers, searched backward for many patterns at once."""

from __future__ import annotations

import numpy as np

# Patterns that are searched together, as each takes over 100 bytes meanwhile.
_SEARCHED_AT_ONCE = 50_000


class WaveletMatrix:
    """Packed bits by level, from the highest bit of the symbols down, with running bit counts."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self._levels = []
        for level in reversed(range(levels)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64 + 64, bool)), bitorder="little")
            blocks = packed[:len(packed) // 8 * 8].view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(blocks), dtype=np.int64))
            self._levels.append((level, blocks, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each position leads for its symbol; differences count the symbol in between."""
        for level, blocks, before, zeros in self._levels:
            block = at >> 6
            inside = blocks[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[block] + np.bitwise_count(inside)
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at


class FmIndex:
    """Backward search for patterns of up to ``depth`` words; symbol 0 separates texts."""

    def __init__(self, symbols: np.ndarray, depth: int):
        order, known = symbols.astype(np.int64), 1
        while known < depth:
            after = np.append(order[known:], np.zeros(min(known, len(order)), np.int64))
            _, order = np.unique(order * (int(order.max()) + 1) + after, return_inverse=True)
            known *= 2
        suffixes = np.argsort(order, kind="stable")
        counts = np.bincount(symbols)
        self._first = np.cumsum(counts) - counts
        levels = max(1, int(symbols.max()).bit_length())
        self._tree = WaveletMatrix(symbols[suffixes - 1], levels)
        every = np.arange(len(counts))
        self._base = self._tree.follow(every, np.zeros(len(counts), np.int64))
        self._size = len(symbols)

    def intervals(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First position and number of occurrences of each pattern: ``length`` symbols of ``text`` from a start.

        The search of a pattern ends early, with a number of 1, once one occurrence is left.
        """
        blocks = np.array_split(starts, len(starts) // _SEARCHED_AT_ONCE + 1)
        low, found = zip(*(self._search(text, block, length) for block in blocks))
        return np.concatenate(low), np.concatenate(found)

    def _search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        going = np.arange(len(starts))
        for place in reversed(range(length)):
            symbols = text[starts[going] + place]
            both = self._tree.follow(np.tile(symbols, 2), np.concatenate([low[going], high[going]]))
            both += np.tile(self._first[symbols] - self._base[symbols], 2)
            low[going], high[going] = both[:len(going)], both[len(going):]
            going = going[high[going] - low[going] > 1]
        return low, high - low
