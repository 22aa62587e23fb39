"""Periodic runs of words against a search that tries every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from faretrail.llm.periodic_runs import find_periodic_runs, find_runs, run_report


def every_run(words: list) -> list[tuple[int, int, int]]:
    """All runs of one text, by trying every period from every start."""
    runs = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            if j > i and len(stretch) >= max(24, 3 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                runs.append((i, len(stretch), q))
            i = max(j, i + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def kept_words(words: list, runs: list) -> list:
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def made_up_text(rng: random.Random) -> list[str]:
    """Random words with periodic stretches, some nested or side by side."""
    words = []
    for _ in range(rng.randint(1, 6)):
        part = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randint(1, rng.choice([3, 9, 40, 90])))
        words += part * rng.choice([1, 1, 2, 3, 7, 30])
        if rng.random() < 0.5:
            words = words * rng.choice([1, 2, 4])
        words = words[:900]
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(400)]
    names = np.random.default_rng(1).integers(0, 2**63, 128).astype(np.uint64)
    first = np.cumsum([0, *map(len, texts)])
    found = find_runs(np.array([names[ord(w)] for t in texts for w in t], np.uint64), first)
    want = [(start + first[i], length, q) for i, t in enumerate(texts) for start, length, q in every_run(t)]
    assert len(want) > 400 and max(q for _, _, q in want) > 64
    assert [tuple(r) for r in found.tolist()] == want


def test_report_and_collapsed_text(spark):
    rng = random.Random(6)
    texts = [rng.choice([" ", "\n\t", "\x0b"]).join(made_up_text(rng)) for _ in range(60)]
    texts += [None, "", " \t\n ", "é" * 5000, "a a " * 30, "  lead and trail  ", "x " * 200_000, ("tick tock " * 12).strip(), "a" + " b" * 23, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(report) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words) if len(words) < 1000 else [(0, 200_000, 1)]
        digest = hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        collapsed = hashlib.sha256(" ".join(kept_words(words, runs)).encode()).hexdigest()
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        milli = best and 1000 * best[1] // best[2]
        assert tuple(report[i]) == (i, len(runs), *(best or (None,) * 3), milli, digest, collapsed), i


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "la " * 40, "old")], "doc_id long, text string, runs string")
    row = find_periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 40, 1)] and row.collapsed == "la"
    assert find_periodic_runs(docs.limit(0)).count() == 0
