"""Language scores on made-up documents that were held out of training."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from faretrail.llm import language

# Made-up syllables; the last two languages share half of theirs.
SYLLABLES = {"aa": "ka ro mi tu", "bb": "sch ein ber ung", "cc": "été ou ai mi", "dd": "été ou lo ze"}


def test_held_out_languages(spark):
    rng = random.Random(2)
    rows = []
    for i in range(800):
        lang = rng.choice(["aa", "aa", "aa", "bb", "cc", "dd"])
        word = lambda: "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        rows.append((i, " ".join(word() for _ in range(rng.randint(3, 60))).upper() + " 123!", lang if i % 50 else None, "x"))
    rows += [(i + 800, text, "aa", "x") for i, text in enumerate([None, "", "12 34 !?", "ka" * 100_000, "ka", "ka"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = {r.doc_id: r for r in language.identify_language(docs, language.train(docs)).withColumn("held_out", language.held_out(F.col("doc_id"))).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    tested = [r for r in found.values() if r.held_out and r.lang and r.doc_id < 800]
    assert sum(r.lang_pred == r.lang for r in tested) > 0.97 * len(tested) > 100
    accepted = [r for r in tested if r.accepted]
    assert sum(r.lang_pred == r.lang for r in accepted) >= 0.98 * len(accepted) > 0.8 * len(tested)
    assert [(found[i].lang_pred, found[i].score, found[i].accepted) for i in (800, 801, 802)] == [("und", 0.0, False)] * 3
    assert found[803].lang_pred == "aa" and found[804].score == found[805].score


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka", None)], "doc_id long, text string, lang string")
    row = language.identify_language(docs, language.train(docs)).first()
    assert (row.lang_pred, row.score, row.accepted) == ("und", 0.0, False)
    assert language.identify_language(docs.limit(0), language.train(docs.limit(0))).count() == 0
