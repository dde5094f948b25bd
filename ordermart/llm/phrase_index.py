"""FM-index over a sequence of word numbers.

Stores the Burrows-Wheeler transform of the sequence in a wavelet matrix,
whose ranks drive backward search: a phrase's occurrences are one range of
suffixes, narrowed word by word from the phrase's end. Only some suffix
positions are stored; the others are found by stepping back to one of them.
All phrases of one length are searched at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Zeros are separators and count as
    different from each other, earlier ones first, so that no comparison
    runs past one."""
    n = len(symbols)
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + breaks.sum()).astype(np.int64)
    width = 0
    while True:
        after = np.zeros(n, np.int64)
        if width:
            after[:-width or None] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        moved = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = moved
        if moved[-1] == n - 1:
            return order
        width = width * 2 or 1
        if width >= n:
            return order


class PhraseIndex:
    def __init__(self, symbols: np.ndarray, sample: int = 16):
        """``symbols``: word numbers from 1, each passage closed by a 0."""
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.transform = before
        # A passage's first word is always stored, so stepping back never crosses a separator.
        self.stored = (order % sample == 0) | (before == 0)
        self.positions = order[self.stored]
        self.stored_before = np.cumsum(self.stored) - 1
        self.top = int(symbols.max())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for bit in range(self.top.bit_length() - 1, -1, -1):
            ones = before >> bit & 1 == 1
            self.levels.append((bit, len(before) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)))
            before = np.concatenate([before[~ones], before[ones]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``upto`` of the transform."""
        start, end = np.zeros(len(symbol), np.int64), upto
        for bit, zeros, ones in self.levels:
            up = symbol >> bit & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each row of ``phrases``."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.transform), np.int64)
        for symbol in phrases.T[::-1]:
            inside = np.minimum(symbol, self.top)
            low = self.smaller[inside] + self.rank(inside, low)
            high = np.where(symbol <= self.top, self.smaller[inside] + self.rank(inside, high), low)
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the given suffixes."""
        found = np.zeros(len(suffixes), np.int64)
        waiting, at, steps = np.arange(len(suffixes)), suffixes.copy(), 0
        while len(waiting):
            here = self.stored[at]
            found[waiting[here]] = self.positions[self.stored_before[at[here]]] + steps
            waiting, at = waiting[~here], at[~here]
            symbol = self.transform[at]
            at = self.smaller[symbol] + self.rank(symbol, at)
            steps += 1
        return found
