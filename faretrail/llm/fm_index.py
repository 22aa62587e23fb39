"""An FM-index over word numbers: finds every occurrence of many phrases at once.

The text is a list of small integers.  0 stands for a break that no phrase crosses;
every break counts as different from all others, and an indexed text ends with one.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in sorted order, by prefix doubling."""
    n = len(text)
    breaks = np.flatnonzero(text == 0)
    first = text.astype(np.int64) + len(breaks)
    first[breaks] = np.arange(len(breaks))
    return refined_order(first, 1, n)


def refined_order(first: np.ndarray, step: int, longest: int) -> np.ndarray:
    """All positions sorted by the text from there on, at least as far as ``longest`` symbols.

    ``first`` orders the positions by their first ``step`` symbols; each round doubles that.
    """
    n = len(first)
    order = np.argsort(first)
    # rank: how many suffixes are smaller by the symbols compared so far.
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = _group_starts(first[order])
    open_ = _tied(order, rank)
    while len(open_) and step < longest:
        key = rank[open_] * (n + 1) + rank[np.minimum(open_ + step, n)] + 1
        by_key = np.argsort(key)
        open_, key = open_[by_key], key[by_key]
        before = rank[open_]
        rank[open_] = before + _group_starts(key) - _group_starts(before)
        open_ = _tied(open_, rank)
        step *= 2
    return np.argsort(rank[:n], kind="stable") if len(open_) else _placed(rank[:n])


def _placed(rank: np.ndarray) -> np.ndarray:
    order = np.empty(len(rank), np.int64)
    order[rank] = np.arange(len(rank))
    return order


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For each of the sorted ``values``, the place where its run of equal values starts."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def _tied(order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The suffixes, still in order, that share their rank with a neighbour."""
    ranks = rank[order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = ranks[1:] == ranks[:-1]
    return order[same[1:] | same[:-1]]


class WaveletTree:
    """Counts how often a symbol occurs before a place in a sequence, level by level of its bits."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.shifts = range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1)
        self.zeros = []
        for shift in self.shifts:
            bit = (sequence >> shift) & 1
            zeros = np.zeros(len(sequence) + 1, np.int32)
            np.cumsum(bit == 0, out=zeros[1:])
            self.zeros.append(zeros)
            sequence = np.concatenate([sequence[bit == 0], sequence[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before its ``place``."""
        start = np.zeros_like(place)
        for shift, zeros in zip(self.shifts, self.zeros):
            one = (symbol >> shift) & 1 == 1
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            place = np.where(one, zeros[-1] + place - zeros[place], zeros[place])
        return place - start


class FMIndex:
    """The index of one text; ``sample`` is the distance of the suffix positions it keeps."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 16):
        order = suffix_order(text)
        self.before = np.where(order > 0, text[order - 1], 0)
        self.tree = WaveletTree(self.before, symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        # Positions right after a break are kept too: a walk to the left never has to cross one.
        self.kept = (order % sample == 0) | (self.before == 0)
        self.kept_before = np.cumsum(self.kept) - self.kept
        self.positions = order[self.kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase.

        ``phrases`` has one phrase a row, aligned to the right and filled up with -1.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column >= 0) & (low < high))
            symbol = column[live]
            low[live] = self.smaller[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.tree.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes given by their place in sorted order."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            at = rows[walking]
            symbol = self.before[at]
            rows[walking] = self.smaller[symbol] + self.tree.rank(symbol, at)
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.positions[self.kept_before[rows]] + steps
