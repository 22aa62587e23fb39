"""Benchmark passages found by the index equal those found by comparing every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from faretrail.llm.contamination import drop_contaminated, find_contamination
from faretrail.llm.fm_index import FMIndex, suffix_order

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, size=10):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        n = min(size, len(item_words))
        windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for at in range(len(doc) - n + 1):
            if tuple(doc[at : at + n]) in windows:
                hit |= set(range(at, at + n))
                found.add(item or "")
    return len(doc), hit, sorted(found)


def test_suffix_order_sorts_all_suffixes():
    rng = np.random.default_rng(5)
    for size in (1, 2, 50, 400):
        text = rng.integers(0, 4, size)
        order = suffix_order(text)
        breaks = np.cumsum(text == 0)
        key = [(0, int(b)) if s == 0 else (1, int(s)) for s, b in zip(text, breaks)]
        assert order.tolist() == sorted(range(size), key=lambda i: key[i:])


def test_index_locates_every_occurrence():
    rng = np.random.default_rng(6)
    text = np.append(rng.integers(0, 5, 3000), 0)
    index = FMIndex(text, 5, sample=7)
    for size in (1, 2, 4):
        phrase = rng.integers(1, 5, size)
        low, high = index.search(np.concatenate([[-1], phrase])[None, :])
        found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert found == [i for i in range(len(text) - size + 1) if (text[i : i + size] == phrase).all()]


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "é1", "x", "naïve", "漢字", "ß"]
    items = [(str(i), " ".join(rng.choices(vocabulary[:6], k=rng.choice([12, 15, 25])))) for i in range(12)]
    # Made up for the test: a short item, a repeated one, an empty one, and one without an id.
    items += [("12", "漢字, ß! naïve"), ("3", items[3][1]), ("13", "..."), ("14", None), (None, "short é1 item")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(150)]
    for i in range(0, 150, 3):
        texts[i] = f"{texts[i]}--{rng.choice(items)[1]}\n{texts[i]}"
    return items, [*texts, None, "", "?!", "a" * 50_000, items[0][1].upper()]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_passages_equal_window_by_window_comparison(spark, cases, block_bytes):
    items, texts = cases
    docs = spark.createDataFrame([(i, t, "keep") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, hit, found = brute(texts[row.doc_id], items)
        assert row.n_words == n_words
        assert {w for p in row.passages for w in range(p.start, p.end)} == hit
        assert sorted(row["items"]) == found


def test_clean_rows_keep_all_their_columns(spark, cases):
    items, texts = cases
    docs = spark.createDataFrame([(i, t, "keep") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    clean = drop_contaminated(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(texts) if not brute(t, items)[1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).first()["items"] == []
    assert find_contamination(docs.limit(0), none).count() == 0
