"""Events fold into final messages, and rendered conversations read back exactly.  The turns are made up."""

from __future__ import annotations

import hashlib

from faretrail.llm.chat_log import conversation_digests, final_messages, render

EVENTS = "conv_id long, turn long, message long, seq long, kind string, role string, text string"
ROWS = "conv_id long, turn long, message long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_events_fold_in_order(spark):
    log = [
        (1, 1, 0, 5, "delta", None, "world"),
        (1, 1, 0, 1, "start", "assistant", "Hi "),
        (1, 1, 0, 2, "delta", None, "there"),
        (1, 1, 0, 3, "regenerate", None, "ignored"),
        (1, 1, 0, 4, "delta", None, "Hello "),
        (1, 0, 0, 0, "start", "user", None),
        (1, 0, 0, 2, "edit", None, "new"),
        (1, 0, 0, 1, "delta", None, "old"),
        (1, 0, 0, 3, None, None, "nothing"),
        (None, None, None, None, "start", None, "lost"),
    ]
    got = final_messages(spark.createDataFrame(log, EVENTS)).collect()
    assert {tuple(r) for r in got} == {(1, 1, 0, "assistant", "Hello world"), (1, 0, 0, "user", "new"), (None, None, None, "", "lost")}
    assert final_messages(spark.createDataFrame([], EVENTS)).count() == 0


def test_rendered_conversations_read_back(spark):
    texts = ["<|assistant|>x<|end|>", "\\", "<\\|", "\\<|\\", "", None, "line\r\nend\\n", "ü漢" * 5000, "### Assistant: </turn> ok", "|>"]
    rows = [(c, i, 0, ("user", "assistant", "a|>\\b<|")[(i + c) % 3], t) for c in (1, 2) for i, t in enumerate(texts)]
    rendered = render(spark.createDataFrame(rows, ROWS))
    for row in rendered.collect():
        assert row.rendered.count("<|end|>") == 1 and row.rendered.endswith("<|end|>")
    for row in conversation_digests(rendered).collect():
        own = [r for r in rows if r[0] == row.conv_id]
        loss = "".join(t or "" for *_, role, t in own if role == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(loss), digest(loss))
        assert row.turns_sha256 == digest("".join(f"{role}\n{t or ''}\n" for *_, role, t in own))
    assert conversation_digests(rendered.limit(0)).count() == 0
