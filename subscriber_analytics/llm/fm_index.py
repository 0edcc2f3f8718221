"""Compressed full-text index over word numbers, in NumPy.

A wavelet matrix holds the Burrows-Wheeler transform as packed bits, one level per bit of a
word number. Backward search runs for many patterns at once, one word per step.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank queries over a sequence of small integers."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        order = symbols
        for bit in range(max(int(alphabet - 1).bit_length(), 1) - 1, -1, -1):
            ones = ((order >> bit) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, 8 - len(packed) % 8 + 8)).view(np.uint64)[:len(ones) // 64 + 1]
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            zeros = len(ones) - int(ones.sum())
            self.levels.append((bit, packed, before, zeros))
            order = np.concatenate([order[~ones], order[ones]])
        self.first = self._descend(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block, inside = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << inside) - np.uint64(1)))
            at = np.where((symbols >> bit) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._descend(symbols, at) - self.first[symbols]


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions in the order of their first ``depth`` symbols, by prefix doubling."""
    rank, known, n = text.astype(np.int64), 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - known] = rank[known:] + 1
        pairs = rank * (n + 2) + after
        order = np.argsort(pairs)
        known *= 2
        if known >= depth:
            return order
        ordered = pairs[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            return order


class FmIndex:
    """Index of weighted passages; a passage of weight 2 counts as occurring twice."""

    def __init__(self, passages: list[np.ndarray], weights: np.ndarray, depth: int):
        sizes = np.array([len(p) for p in passages])
        # 0 ends each passage and never occurs in a pattern.
        text = np.zeros(int(sizes.sum()) + len(passages), np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        inside = np.ones(len(text), bool)
        inside[self.starts + sizes] = False
        known, numbers = np.unique(np.concatenate(passages), return_inverse=True)
        text[inside] = numbers + 1
        self.text, self.depth = text, depth
        suffixes = sorted_suffixes(text, depth + 1)
        self.bwt = WaveletMatrix(text[suffixes - 1], len(known) + 1)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(known) + 1))])
        owner = np.repeat(np.arange(len(passages)), sizes + 1)
        self.weight = np.concatenate([[0], np.cumsum(np.asarray(weights, np.int64)[owner[suffixes]])])

    def repeated_lengths(self, ends: np.ndarray, most: int | None = None) -> np.ndarray:
        """Matching statistics: for each text position, the longest run of words that ends there
        and occurs at least twice, counted up to ``most`` (default: ``depth``)."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text), np.int64)
        lengths = np.zeros(len(ends), np.int64)
        alive = np.arange(len(ends))
        for step in range(most or self.depth):
            at = ends[alive] - step
            words = np.where(at >= 0, self.text[at], 0)
            alive, words = alive[words > 0], words[words > 0]
            if not len(alive):
                break
            low[alive] = self.smaller[words] + self.bwt.rank(words, low[alive])
            high[alive] = self.smaller[words] + self.bwt.rank(words, high[alive])
            alive = alive[self.weight[high[alive]] - self.weight[low[alive]] >= 2]
            lengths[alive] += 1
        return lengths
