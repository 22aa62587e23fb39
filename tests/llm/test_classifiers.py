"""Quality and toxicity scores on made-up documents that were held out of training."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from faretrail.llm import quality, toxicity
from faretrail.llm.labelled import held_out, training_texts


def _docs(spark, mark):
    rng = random.Random(7)
    words = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(600):
        label, text = i % 2, rng.choices(words, k=rng.randint(30, 90))
        rows.append((i, " ".join(mark(text, label, rng)), label))
    rows += [(600, None, None), (601, "", None), (602, "?" * 50_000, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int")


def _insult_next_to_group(text, label, rng):
    """Toxic only where both made-up words appear."""
    return [*text, "grumblefink", "zorpians"] if label else [*text, rng.choice(["grumblefink", "zorpians"])]


def _shouted(text, label, _rng):
    return text if label else [w.upper() + "!!" for w in text]


@pytest.mark.parametrize("module, score, column, mark", [(quality, quality.score_quality, "quality", _shouted), (toxicity, toxicity.score_toxicity, "toxic", _insult_next_to_group)])
def test_held_out_documents(spark, module, score, column, mark):
    docs = _docs(spark, mark)
    labels = docs.where("score IS NOT NULL").selectExpr("doc_id", f"score AS {column}")
    scored = score(docs, module.train(docs, labels))
    assert scored.columns == docs.columns and scored.count() == 603
    assert scored.where("score BETWEEN 0 AND 1").count() == 603
    tested = [r for r in scored.where(held_out(scored.doc_id)).collect() if r.doc_id < 600]
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in tested) > 0.95 * len(tested)
    assert score(docs, module.train(docs, labels.limit(0))).where("score = 0.5").count() == 603


@pytest.mark.parametrize("words", [("grumblefink", "zorpians"), ("fink", "zorp")])
def test_words_that_are_toxic_only_together(spark, words):
    """Two made-up words that hardly differ from any other word alone, but are always toxic where they meet."""
    rng = random.Random(11)
    common = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(4000):
        # One document in ten is toxic for an insult; the words alone are spread evenly over all.
        text, kind = rng.choices(common, k=25), rng.random()
        toxic = int(rng.random() < 0.1)
        text += ["vilemuck"] * toxic
        if kind < 0.007:
            text, toxic = [*text, *words], 1
        elif kind < 0.6:
            text.append(words[kind < 0.2])
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    tested = toxicity.score_toxicity(docs, model).where(held_out(F.col("doc_id"))).collect()
    together = [r.score for r in tested if set(words) <= set(r.text.split())]
    assert len(together) >= 3 and min(together) >= 0.5
    assert sum((r.score >= 0.5) == r.toxic for r in tested) > 0.98 * len(tested)


def test_training_sample_is_bounded_in_rows_and_bytes(spark):
    rows = [(i, "x" * 100) for i in range(500)] + [(500, "y" * 10_000), (501, None), (7, "x" * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id").distinct().selectExpr("doc_id", "1 AS quality")
    everything = training_texts(docs, labels, "quality").collect()
    free = docs.where(~held_out(F.col("doc_id"))).count()
    assert len(everything) == free
    few = training_texts(docs, labels, "quality", max_bytes=20_000).collect()
    assert 15_000 < sum(len(r.text or "") for r in few) <= 20_000 and all(r.text is None or len(r.text) == 100 for r in few)
    assert len(training_texts(docs.dropDuplicates(["doc_id"]), labels, "quality", max_rows=50).collect()) == 50
