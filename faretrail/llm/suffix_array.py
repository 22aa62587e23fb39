"""Maximal repeats of many short texts, from an enhanced suffix array.

The suffixes that share enough bytes with another are sorted together.  Sorted neighbours with a long common
prefix form intervals, nested like a tree; a stack finds them in one scan over the prefix
lengths.  An interval is a maximal repeat if its suffixes do not all follow the same
byte: otherwise the repeat starts earlier and is found there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from faretrail.llm.words import span_hashes

#: Stands for the unknown byte before a text's first one; it differs from every byte and from itself.
OUTSIDE = 256
#: Symbols of nine bits (a byte or an end) that one number holds.
PACKED = 7


def _suffix_order(text: np.ndarray, ends: np.ndarray, starts: np.ndarray, run: np.ndarray, shared: int) -> np.ndarray:
    """``starts`` sorted by ``run`` and then by the bytes of their suffixes up to the end of each text.

    Suffixes of one run share their first ``shared`` bytes; ``run`` is ascending.  The end is a symbol below all
    bytes, so a suffix comes right before those that go on after it.
    """
    symbols = np.insert(text.astype(np.uint64) + np.uint64(1), ends, 0)
    padded = np.concatenate([symbols, np.zeros(PACKED, np.uint64)])
    codes = np.zeros(len(symbols), np.uint64)
    for i in range(PACKED):
        codes = codes << np.uint64(9) | padded[i : i + len(symbols)]
    owner = np.searchsorted(ends, starts, "right")
    at, stop = starts + owner + shared, ends[owner] + owner
    # The rank of a suffix is the first place of those it is still tied with.
    rank, tied = np.searchsorted(run, run), np.arange(len(starts))
    while len(tied):
        tied = tied[np.lexsort((codes[at[tied]], rank[tied]))]
        old, code, place = rank[tied], codes[at[tied]], np.arange(len(tied))
        parts = np.concatenate([[True], old[1:] != old[:-1]])
        split = parts | np.concatenate([[True], code[1:] != code[:-1]])
        rank[tied] = old + np.maximum.accumulate(place * split) - np.maximum.accumulate(place * parts)
        at[tied] += PACKED
        alone = split & np.append(split[1:], True)
        tied = tied[~alone & (at[tied] <= stop[tied])]
    return starts[np.argsort(rank, kind="stable")]


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, least: int, most: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` and ``b`` on are equal: at least ``least``, at most ``most``."""
    low, high = np.full(len(a), least), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hashes(text, a, a + middle) == span_hashes(text, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _changes(before: np.ndarray) -> np.ndarray:
    return (before[1:] != before[:-1]) | (before[1:] == OUTSIDE)


def _intervals(lengths: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first, last, common length) of every interval that follows different bytes.

    ``lengths[i]`` belongs to suffixes ``i`` and ``i + 1``.
    """
    # How often the byte before a suffix has differed from its predecessor's so far.
    changes = np.concatenate([[0], np.cumsum(_changes(before))]).tolist()
    stack: list[tuple[int, int]] = []  # first suffix and common length of the open intervals
    for i, length in enumerate([*lengths.tolist(), 0]):
        first = i
        while stack and stack[-1][1] > length:
            first, size = stack.pop()
            if changes[i] > changes[first]:
                yield first, i, size
        if length and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def maximal_repeats(text: np.ndarray, ends: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """All occurrences (start positions) and the length of every maximal repeat of at least ``least`` bytes.

    ``text`` holds the texts end to end, ``ends`` where each ends; a repeat lies within texts.
    """
    begins = np.concatenate([[0], ends[:-1]])
    left = np.repeat(ends, ends - begins) - np.arange(len(text))
    starts = np.flatnonzero(left >= least)
    hashed = span_hashes(text, starts, starts + least)
    by_hash = np.argsort(hashed, kind="stable")
    starts, hashed = starts[by_hash], hashed[by_hash]
    preceding = np.append(OUTSIDE, text[:-1].astype(np.int64))
    preceding[begins[ends > begins]] = OUTSIDE
    # Runs of suffixes that share their first bytes.  Those that all follow the same byte hold no maximal repeat.
    same = hashed[1:] == hashed[:-1]
    run = np.concatenate([[0], np.cumsum(~same)])[: len(starts)]
    telling = np.zeros(len(starts), bool)
    telling[1:] = same & _changes(preceding[starts])
    kept = np.bincount(run, telling, minlength=1)[run] > 0
    run = run[kept]
    order = _suffix_order(text, ends, starts[kept], run, least)
    before = preceding[order]
    lengths = np.zeros(max(0, len(order) - 1), np.int64)
    inside = np.flatnonzero(run[1:] == run[:-1])
    a, b = order[inside], order[inside + 1]
    lengths[inside] = _common(text, a, b, least, np.minimum(left[a], left[b]))
    for first, last, length in _intervals(lengths, before):
        yield order[first : last + 1], length
