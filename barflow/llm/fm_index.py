"""A full-text index over a sequence of numbers: counts and finds patterns by backward search.

All operations work on arrays of patterns or positions at once.
"""

from __future__ import annotations

import numpy as np

#: Every so many text positions the index keeps a suffix position.
SAMPLE_EVERY = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        beyond = np.zeros(len(text), np.int64)
        beyond[: len(text) - step] = rank[step:] + 1 if step < len(text) else 0
        key = rank * (len(text) + 1) + beyond
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Counts how often a symbol occurs in a prefix, in one step per bit of the symbol."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start, end = (np.where(one, zeros + ones[i], i - ones[i]) for i in (start, end))
        return end - start


class FMIndex:
    """Index of ``text``, an array of positive numbers; a closing 0 is added."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.append(text, 0).astype(np.int64)
        suffixes = suffix_array(text)
        self.last = text[suffixes - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.ranks = WaveletMatrix(self.last, int(text.max()).bit_length())
        self.sampled = np.where(suffixes % SAMPLE_EVERY == 0, suffixes, -1)

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern row, text position) of every occurrence of equally long patterns."""
        row = np.flatnonzero((patterns < len(self.before) - 1).all(axis=1))
        low, high = np.zeros(len(row), np.int64), np.full(len(row), len(self.last))
        for place in reversed(range(patterns.shape[1])):
            symbol = patterns[row, place]
            low, high = (self.before[symbol] + self.ranks.rank(symbol, i) for i in (low, high))
            row, low, high = (x[low < high] for x in (row, low, high))
        count = high - low
        at = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        return np.repeat(row, count), self._positions(at)

    def _positions(self, at: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest one that was kept."""
        found, steps, open_ = np.zeros(len(at), np.int64), 0, np.arange(len(at))
        while len(open_):
            kept = self.sampled[at]
            done = kept >= 0
            found[open_[done]] = kept[done] + steps
            open_, at = open_[~done], at[~done]
            at = self.before[self.last[at]] + self.ranks.rank(self.last[at], at)
            steps += 1
        return found
