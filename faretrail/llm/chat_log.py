"""Chat transcripts rebuilt from an event log and rendered for training.

A log has one row per event: ``conv_id``, ``turn`` (the place in the conversation),
``message`` (tells messages of one turn apart), ``seq`` (the order of events), ``kind``,
``role`` and ``text``.  The kinds are

- ``start``: the message begins, with a role and maybe some text;
- ``delta``: streamed text that continues the message;
- ``edit``: the text so far is replaced;
- ``regenerate``: the text so far is dropped, and new deltas follow.

The events of each message are brought together, sorted and folded into its final text
in one pass that holds one message at a time, however long the conversation.

A message is rendered as ``<|role|>text<|end|>``.  Inside roles and texts every ``\\`` is
doubled and every ``<|`` becomes ``<\\|``, so that no text can pose as a marker and the
original can be read back.  Loss is taken on the texts of the assistant.

NULL roles and texts are empty, events of an unknown kind or without one change nothing,
and equal events all count.  An empty log gives no rows.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGES = "conv_id long, turn long, message long, role string, text string"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
END = "<|end|>"
#: Final messages handed on at once.
BATCH_CHARS = 1 << 20

_RENDERED = re.compile(r"<\|(.*?)\|>(.*)<\|end\|>", re.DOTALL)


def _fold(batches):
    """Final messages from events sorted by conversation, turn, message and sequence."""
    names = ["conv_id", "turn", "message", "role", "text"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    done, size, now, role, parts = [], 0, None, "", []

    def given_out():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "message", "kind", "role", "text")]
        for *key, kind, new_role, text in zip(*columns):
            if key != now:
                if now is not None:
                    done.append((*now, role, "".join(parts)))
                    size += len(done[-1][-1])
                    if size > BATCH_CHARS:
                        yield given_out()
                        done, size = [], 0
                now, role, parts = key, "", []
            if kind in ("start", "edit", "regenerate"):
                parts = []
            if kind == "start":
                role = new_role or ""
            if kind in ("start", "edit", "delta"):
                parts.append(text or "")
    if now is not None:
        done.append((*now, role, "".join(parts)))
        yield given_out()


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message with its role and final text."""
    message = ["conv_id", "turn", "message"]
    columns = [F.col(c).cast("long") for c in (*message, "seq")] + [F.col(c).cast("string") for c in ("kind", "role", "text")]
    # By message, so that a conversation with a large share of all events is folded by many tasks.
    return events.select(*columns).repartition(*message).sortWithinPartitions(*message, "seq").mapInArrow(_fold, MESSAGES)


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(messages: DataFrame) -> DataFrame:
    """``messages`` with ``rendered``, and the range of it under the loss (``loss_start``, ``loss_end``; NULL: none).

    The rendered conversation is the messages' strings in order of turn and message.
    """
    head = F.concat(F.lit("<|"), F.replace(escaped(F.col("role")), F.lit("|>"), F.lit("|\\>")), F.lit("|>"))
    learned = F.col("role") == "assistant"
    rendered = messages.withColumn("rendered", F.concat(head, escaped(F.col("text")), F.lit(END)))
    return rendered.withColumns(
        {
            "loss_start": F.when(learned, F.char_length(head)),
            "loss_end": F.when(learned, F.char_length("rendered") - len(END)),
        }
    )


def _read_back(batches):
    conv, started = None, False
    turns = chars = loss_chars = 0
    whole, loss = hashlib.sha256(), hashlib.sha256()

    def row():
        values = [[conv], [turns], [whole.hexdigest()], [loss_chars], [loss.hexdigest()], [chars]]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = [field.split()[0] for field in DIGESTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], names=names)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "rendered", "loss_start", "loss_end")]
        for now, rendered, start, end in zip(*columns):
            if not started or now != conv:
                if started:
                    yield row()
                conv, started, turns, chars, loss_chars = now, True, 0, 0, 0
                whole, loss = hashlib.sha256(), hashlib.sha256()
            role, text = map(unescaped, _RENDERED.fullmatch(rendered).groups())
            whole.update(f"{role}\n{text}\n".encode())
            turns, chars = turns + 1, chars + len(rendered)
            if start is not None:
                learned = unescaped(rendered[start:end])
                loss.update(learned.encode())
                loss_chars += len(learned)
    if started:
        yield row()


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Per conversation: turns, characters, and digests of roles, texts and loss read back from the rendered messages.

    A digest depends on all that precedes, so a conversation is read by one task, message by message.
    """
    narrow = rendered.select("conv_id", "turn", "message", "rendered", "loss_start", "loss_end")
    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message").mapInArrow(_read_back, DIGESTS)
