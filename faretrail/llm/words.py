"""Texts as byte arrays inside tasks: bounded slices of a batch, and hashed words.

Everything here works on one buffer that holds the UTF-8 bytes of several texts end
to end, so that numpy does the work of a loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` end to end and their ``len(texts) + 1`` offsets; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``limit`` bytes of ``column``; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + _MIX
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_BYTE_CODES = mixed(np.arange(256))
_tables = {"up": _powers(_BASE, 1 << 16), "down": _powers(_BASE_INVERSE, 1 << 16)}


def span_hashes(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``buffer[start:end]`` of every span, equal for equal bytes anywhere."""
    n = len(buffer) + 1
    if n > len(_tables["up"]):
        size = 1 << (n - 1).bit_length()
        _tables.update(up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size))
    sums = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(_BYTE_CODES[buffer] * _tables["up"][: n - 1], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * _tables["down"][starts] + (ends - starts).astype(np.uint64))


#: Word bytes: digits, letters and every byte of a character beyond ASCII.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[ord("0") : ord("9") + 1] = WORD_BYTE[ord("a") : ord("z") + 1] = WORD_BYTE[ord("A") : ord("Z") + 1] = WORD_BYTE[128:] = True

#: Every byte with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def word_spans(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the buffer, and the index of the text it belongs to.

    A word is a longest run of digits, letters and characters beyond ASCII; texts never share one.
    """
    inside = np.zeros(len(buffer) + 2, bool)
    inside[1:-1] = WORD_BYTE[buffer]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joints = offsets[(offsets > 0) & (offsets < len(buffer))]
    joints = joints[inside[joints] & inside[joints + 1]]
    starts[joints] = ends[joints] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every lower-cased (A-Z) word of ``texts`` in order, and the first word of each text.

    The second array has ``len(texts) + 1`` entries: text ``i`` has words ``first[i]`` to ``first[i + 1]``.
    """
    buffer, offsets = text_buffer(texts)
    buffer = LOWER[buffer]
    starts, ends, owner = word_spans(buffer, offsets)
    return span_hashes(buffer, starts, ends), np.searchsorted(owner, np.arange(len(texts) + 1))
