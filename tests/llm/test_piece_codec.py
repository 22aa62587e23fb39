"""Ids equal those of the vocabulary's own library, and every text comes back."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from faretrail.llm.piece_codec import decode_ids, encode_texts, read_model


def test_ids_and_round_trip(spark):
    model = read_model()
    library = SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    texts = ["", None, "Hello  world", " lead", "trail ", "a\n\tb", "▁mark", "漢字🙂é", "x" * 3000, "\0", "don't stop 12345 !!"]
    texts += ["".join(rng.choices("theandio rs.,\nüé1", k=rng.randint(1, 300))) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = decode_ids(encode_texts(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.decoded == text
        if "▁" not in text and "\0" not in text:
            assert list(row.token_ids) == library.encode(text), text[:50]
    assert encode_texts(docs.limit(0), model).count() == 0
