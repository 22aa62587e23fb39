"""Removed bytes equal those found by counting every string, by suffix intervals and by digests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest


from faretrail.llm.repeats import remove_repeats, repeated_spans
from faretrail.llm.suffix_array import maximal_repeats

SIZE = 200


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)

    def plain(n):
        return "".join(rng.choices("abcdé ", k=n))

    passages = [plain(n) for n in (190, 199, 200, 260, 900)]
    out = [plain(rng.randint(0, 400)) + rng.choice(passages) + plain(rng.randint(0, 300)) for _ in range(60)]
    long = plain(3000)
    return [*out, long, long[:1500] + "X" + long[1501:], long, "ab" * 700, "z" * 205, "", None, "\0" * 450, plain(199)]


def brute(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + SIZE] for t in data for i in range(len(t) - SIZE + 1))
    for t in data:
        hit = np.zeros(len(t), bool)
        for i in range(len(t) - SIZE + 1):
            if count[t[i : i + SIZE]] > 1:
                hit[i : i + SIZE] = True
        edges = np.count_nonzero(hit & ~np.concatenate([[False], hit[:-1]])) if len(t) else 0
        yield len(t), int(hit.sum()), int(edges), bytes(b for b, h in zip(t, hit) if not h)


def test_removed_bytes_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == dict(enumerate(brute(texts)))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_crowded_anchors_give_the_same_spans(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    covered = [
        {(r.row, b) for r in repeated_spans(rows, most).select("row", "start", "end").distinct().collect() for b in range(r.start, r.end)}
        for most in (4000, 1)
    ]
    assert covered[0] == covered[1] and covered[0]


def test_maximal_repeats_have_all_occurrences():
    parts = [b"xabcdefy", b"zabcdefw", b"qabcdefghk", b"rabcdefghk"]
    text = np.frombuffer(b"".join(parts), np.uint8)
    found = {bytes(text[p[0] : p[0] + n]): sorted(p.tolist()) for p, n in maximal_repeats(text, np.cumsum([len(p) for p in parts]), 5)}
    assert found == {b"abcdef": [1, 9, 17, 27], b"abcdefghk": [17, 27]}


def test_repeats_at_the_end_of_a_text_are_whole():
    """Every byte of a repeated string is covered, also where a text ends within another's longer repeat."""
    rng = random.Random(3)
    cases = [["xabcdefg", "xabcdefgx1", "xabcdefgxz"]]
    cases += [["".join(rng.choices("ab\0", k=rng.randint(5, 14))) for _ in range(rng.randint(2, 6))] for _ in range(300)]
    for parts in cases:
        text, ends = np.frombuffer("".join(parts).encode(), np.uint8), np.cumsum([len(p) for p in parts])
        covered = np.zeros(len(text), bool)
        for places, length in maximal_repeats(text, ends, 5):
            for place in places:
                covered[place : place + length] = True
        count = Counter(p[i : i + 5] for p in parts for i in range(len(p) - 4))
        expected = [any(count[p[i : i + 5]] > 1 for i in range(max(0, b - 4), min(b, len(p) - 5) + 1)) for p in parts for b in range(len(p))]
        assert covered.tolist() == expected, parts
