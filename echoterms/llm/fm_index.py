"""A compressed full-text index over words, searched backwards for many streams at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of a symbol before a place, from one bit row per level with sampled sums."""

    def __init__(self, symbols: np.ndarray, kinds: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(kinds - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            sums = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((bit, packed, sums, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(kinds)
        self.first = self._place(every, np.zeros(kinds, np.int64))

    def _place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, sums, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = sums[word] + np.bitwise_count(packed[word] & below)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._place(symbol, at) - self.first[symbol]


class FMIndex:
    """Texts of numbered words, searchable for matches of up to ``width`` words.

    Suffixes are sorted as deep as matches go, which is all that backward search needs. Symbol 0 ends
    each text; words count from 1.
    """

    def __init__(self, texts: list[np.ndarray], width: int) -> None:
        self.width = width
        joined = np.concatenate([part for text in texts for part in (text, np.zeros(1, np.int64))])
        order, classes = self._sorted(joined, width)
        self.starts = np.r_[0, np.cumsum(np.bincount(joined))]
        self.tree = WaveletTree(joined[order - 1], int(joined.max()) + 1)
        new = np.r_[True, classes[order][1:] != classes[order][:-1]]
        #: For each row, the first row whose suffix has the same first ``width`` words.
        self.match_start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        self.order = order

    @staticmethod
    def _sorted(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the order of their next ``width`` symbols, and a number for those symbols.

        Ranks of half as many symbols are paired until ``width`` is reached; the last pair may overlap.
        """
        rank, depth = text, 1
        while True:
            step = min(depth, width - depth)
            after = np.zeros_like(rank)
            after[: len(rank) - step] = rank[step:] + 1
            pair = rank * (int(rank.max()) + 2) + after
            order = np.argsort(pair, kind="stable")
            depth += step
            rank = np.empty_like(pair)
            rank[order] = np.cumsum(np.r_[0, pair[order][1:] != pair[order][:-1]])
            if depth >= width:
                return order, rank

    def least(self, values: np.ndarray) -> np.ndarray:
        """For each row, the least of the places' values among all matches of its first ``width`` words."""
        firsts = np.flatnonzero(self.match_start == np.arange(len(self.order)))
        least = np.minimum.reduceat(values[self.order], firsts)
        return np.repeat(least, np.diff(np.r_[firsts, len(self.order)]))

    def windows(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """For every window of ``width`` words of texts that the index holds, the first row that matches it.

        All texts are read backwards in step. A match grows by a word at its front; beyond ``width`` it is
        cut to the enclosing match of that length. As the index holds the texts no match is ever empty,
        so its first row is enough.
        """
        lengths = np.array([len(t) for t in texts])
        by_length = np.argsort(-lengths, kind="stable")
        flat, ends = np.concatenate(texts), np.cumsum(lengths)
        found = np.zeros(len(flat), np.int64)
        row = np.zeros(len(texts), np.int64)
        active = len(texts)
        for step in range(int(lengths.max())):
            while lengths[by_length[active - 1]] <= step:
                active -= 1
            at = ends[by_length[:active]] - 1 - step
            symbol = flat[at]
            row = self.starts[symbol] + self.tree.count(symbol, row[:active])
            if step >= self.width:
                row = self.match_start[row]
            found[at] = row
        return [found[end - n : end - self.width + 1] for end, n in zip(ends, lengths, strict=True)]
