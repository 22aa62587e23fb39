"""Exact copies by the digest index, within one batch and across batches."""

from __future__ import annotations

import hashlib

from faretrail.llm.exact_dedup import DigestIndex, drop_copies, new_index, verdicts

DOCS = "doc_id long, text string, digest string"


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_verdicts(spark):
    texts = ["Abc", "aBC", "ÄB", "äb", "Äb", None, "", "İ", "i̇", "x" * 100_000, "abc"]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    got = verdicts(spark.createDataFrame(rows, DOCS), new_index(spark, 4)).collect()
    assert len(got) == len(rows)
    for row in got:
        same = [i for i, t in enumerate(texts) if lowered(t) == lowered(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert row.digest.hex() == hashlib.sha256(lowered(texts[row.doc_id]).encode()).hexdigest()


def test_later_batches_lose_to_the_index(spark):
    index = new_index(spark, 4)
    first = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "b", None)], DOCS)
    assert sorted(r.text for r in drop_copies(first, index).collect()) == ["a", "b"]
    second = spark.createDataFrame([(9, "A", "x"), (8, "c", "y")], DOCS)
    kept = drop_copies(second, index)
    assert kept.columns == second.columns and [r.text for r in kept.collect()] == ["c"]
    assert drop_copies(second.limit(0), index).count() == 0


def test_a_batch_delivered_again(spark, tmp_path):
    """The same rows are dropped as a new batch and kept as the old one run again, also on an index opened anew."""
    path = str(tmp_path / "index")
    rows = spark.createDataFrame([(1, "a", "x"), (None, "b", None), (2, "A", "y")], DOCS)
    kept = lambda index, batch: sorted(r.text for r in drop_copies(rows, index, batch=batch).collect())
    index = DigestIndex(spark, path, 4)
    assert kept(index, "monday") == ["A", "b"]
    assert kept(index, "tuesday") == kept(index, None) == []
    again = DigestIndex(spark, path, 4)
    assert kept(again, "monday") == ["A", "b"] and kept(again, "wednesday") == []
    assert again.read().count() == 2
