"""DartMinHash: fast sketches of weighted sets.

Every element of a set is a column as high as its weight.  Hashed darts fall on the
column one after another, at moments and heights that depend on the element alone.
Those that fall below its weight hit, and each carries the number of a coordinate.  A
sketch keeps the earliest dart for every coordinate.  Two sets agree in a coordinate
with a chance equal to their weighted Jaccard similarity.

The darts needed do not grow with the set: the larger its weight, the sooner the throwing
stops.
"""

from __future__ import annotations

import math

import numpy as np

from faretrail.llm.words import mixed

#: Darts thrown at once: memory stays flat for many small sets as well as for one large set.
THROWN_AT_ONCE = 1 << 16
_STEP = np.uint64(0xD1342543DE82EF95)
_ID_BITS = np.uint64(33)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _slabs(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Columns cut at heights 1, 2, 4 and so on: hashed name, lower end, height of the slab, weight, owner."""
    names, lows, heights, tops, sets = [], [], [], [], []
    low, height, level = 0.0, 1.0, 0
    while len(elements):
        names.append(mixed(elements ^ mixed(np.array([level]))))
        lows.append(np.full(len(elements), low))
        heights.append(np.full(len(elements), height))
        tops.append(weights)
        sets.append(owners)
        low, height, level = low + height, low + height, level + 1
        higher = weights > low
        elements, weights, owners = elements[higher], weights[higher], owners[higher]
    return tuple(map(np.concatenate, (names, lows, heights, tops, sets))) if names else (np.empty(0),) * 5


def sketches(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, sets: int, size: int) -> np.ndarray:
    """The ``size`` coordinates of each of ``sets`` sets, one row a set.

    ``elements`` are 64-bit hashes, distinct within a set; ``owners`` is the number of the
    set of each.  An empty set has the same sketch as any other empty one.
    """
    # With so many darts on average, one coordinate in size * e^2 is left without any.
    expected = size * (math.log(size) + 2)
    best = np.full(sets * size, np.iinfo(np.uint64).max)
    names, lows, heights, tops, owners = _slabs(elements, weights.astype(np.float64), owners)
    if len(names):
        until = expected / np.maximum(np.bincount(owners, tops * (lows == 0), minlength=sets), 1e-9)[owners]
        now, thrown = np.zeros(len(names)), 0
        while len(names):
            count = max(1, min(64, THROWN_AT_ONCE // len(names)))
            with np.errstate(over="ignore"):
                darts = mixed(names[:, None] + np.arange(thrown + 1, thrown + count + 1, dtype=np.uint64) * _STEP)
            waits = -np.log(_uniform(darts)) / heights[:, None]
            waits[:, 0] += now
            moments = np.cumsum(waits, axis=1)
            darts = mixed(darts)
            hit = moments < until[:, None]
            if heights.max() > 1 or tops.min() < 1:
                hit &= lows[:, None] + heights[:, None] * _uniform(mixed(darts)) < tops[:, None]
            place = np.broadcast_to(owners[:, None] * size, darts.shape)[hit] + (darts[hit] % np.uint64(size)).astype(np.int64)
            # The moment leads, so that the least value is the earliest dart.
            moment = moments[hit].astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(best, place, moment << _ID_BITS | darts[hit] >> (np.uint64(64) - _ID_BITS))
            now, thrown = moments[:, -1], thrown + count
            going = now < until
            names, lows, heights, tops, owners, until, now = (a[going] for a in (names, lows, heights, tops, owners, until, now))
    return (best & ((np.uint64(1) << _ID_BITS) - np.uint64(1))).reshape(sets, size)


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each of ``bands`` equal runs of coordinates."""
    parts = sketch.reshape(len(sketch), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mixed(keys ^ mixed(parts[:, :, i]))
    return keys
