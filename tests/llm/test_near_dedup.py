"""Near copies found by sketches equal those found by comparing all pairs; sketches estimate weighted similarity."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from faretrail.llm import near_dedup
from faretrail.llm.dart_minhash import sketches
from faretrail.llm.near_dedup import drop_near_copies, near_duplicate_classes

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
FIELDS = "doc_id long, text string, content string, id string"


def runs(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_agreement_is_weighted_similarity():
    rng = np.random.default_rng(1)
    names = rng.integers(0, 2**63, 300).astype(np.uint64)
    a = rng.uniform(0.1, 6, 300)
    b = np.where(rng.random(300) < 0.7, a, rng.uniform(0.1, 6, 300))
    sketch = sketches(np.tile(names, 2), np.concatenate([a, b]), np.repeat([0, 1], 300), 2, 4096)
    assert (sketch[0] == sketch[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=rng.choice([3, 60, 300]))) for _ in range(60)]
    for i in range(0, 60, 4):
        for edits in (0, 1, 3, 8):
            words = texts[i].split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edited"
            texts.append(("! " if edits else " ").join(words).upper())
    texts += ["", "", None, "...", "?", "Längere Wörter", "längere wörter", "x " * 30_000]
    return [(i, t, "c", None) for i, t in enumerate(texts)]


def classes_by_all_pairs(docs):
    sets = [runs(t) for _, t, *_ in docs]
    label = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return dict(enumerate(label))


def test_classes_equal_all_pairs(spark, docs):
    rows = near_duplicate_classes(spark.createDataFrame(docs, FIELDS)).collect()
    assert {r.id: r.class_id for r in rows} == classes_by_all_pairs(docs)
    assert len(rows) == len(docs)


@pytest.mark.parametrize("block", [1000, 3])
def test_links_among_texts_from_one_template(spark, monkeypatch, block):
    """Texts alike enough to share buckets, but linked only in pairs: no other text may hide a link."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    rng = random.Random(8)
    template = [f"t{i}" for i in range(178)]
    docs = []
    for i in range(0, 200, 2):
        pair = template + [f"pair{i}x{k}" for k in range(6)]
        docs += [(i + j, " ".join(pair + [f"own{i + j}x{k}" for k in range(20)]), "c", None) for j in (0, 1)]
    expected = classes_by_all_pairs(docs)
    assert len(set(expected.values())) == 100
    found = near_duplicate_classes(spark.createDataFrame(rng.sample(docs, len(docs)), FIELDS)).collect()
    assert {r.id: r.class_id for r in found} == expected


def test_one_document_of_each_class_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "c", "x"), (5, text.upper(), "c", "y"), (None, text, None, None), (7, None, "c", None), (7, None, "c", None), (8, "other", "c", "z")]
    df = spark.createDataFrame(rows, FIELDS)
    kept = drop_near_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("text IS NOT NULL").collect()) == [(0, text), (3, text), (8, "other")]
    assert kept.where("text IS NULL").count() == 2
    assert drop_near_copies(df.limit(0)).count() == 0


def test_documents_that_share_an_id_are_judged_apart(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "c", "a"), (2, text.upper(), "c", "b"), (2, "a text of its own", "c", "c"), (3, "twice under one id", "c", "d"), (3, "Twice under one id!", "c", "e")]
    kept = [r.id for r in drop_near_copies(spark.createDataFrame(rows, FIELDS)).collect()]
    assert len(kept) == 3 and {"a", "c"} < set(kept)
