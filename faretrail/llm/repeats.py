"""Removal of long byte strings that a corpus repeats, wherever they occur.

A byte is removed if it lies in a string of 200 bytes that also starts anywhere else, in
the same text or another.  Strings are judged on the texts as they come.

Every such string holds an anchor: of all its runs of 32 bytes, the one with the least
hash, and the first of equal ones.  Equal strings have equal anchors, so texts are cut into stretches, each with all
strings of one anchor, and only stretches with the same anchor are compared.  They are brought
together, one of each kind and two where there are copies, and an enhanced suffix array finds the
maximal repeats among them.  What it finds holds for every copy of a stretch.

Where an anchor has too many different stretches for one task, their strings are digested and
counted one by one.  So no task holds more than a bounded number of stretches, however often
a text is copied.  NULL and empty texts have no bytes.  Repeated
rows repeat each other's strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.staging import staged
from faretrail.llm.suffix_array import maximal_repeats
from faretrail.llm.words import slices, span_hashes, text_buffer

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
#: Different stretches of one anchor that are compared in one suffix array.
MOST_STRETCHES = 4_000
#: Bytes sorted in one suffix array; an anchor's stretches stay together.
BLOCK_BYTES = 1 << 20
HALF = np.uint64(32)

STRETCHES = "row long, start int, end int, anchor long, digest long"
PIECES = "anchor long, digest long, copied boolean, piece binary"
#: Repeated parts of a kind of stretch, counted from its start.
PARTS = "anchor long, digest long, first int, last int"


def _least_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    blocks = np.concatenate([values, np.full(-len(values) % size, np.iinfo(np.uint64).max)]).reshape(-1, size)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - size + 1
    return np.minimum(to_end[:count], from_start[size - 1 : size - 1 + count])


def _stretches(batches):
    """The stretches of every text, with the hash of the anchor and of the whole stretch."""
    for part in slices(batches, "text"):
        buffer, offsets = text_buffer(part.column("text"))
        count = len(buffer) - REPEAT_BYTES + 1
        if count < 1:
            continue
        runs = np.arange(len(buffer) - ANCHOR_BYTES + 1)
        hashed = span_hashes(buffer, runs, runs + ANCHOR_BYTES)
        # The place in the low half lets the first of equal runs win.
        least = _least_in_window(hashed >> HALF << HALF | runs.astype(np.uint64), REPEAT_BYTES - ANCHOR_BYTES + 1)
        anchors = (least << HALF >> HALF).astype(np.int64)
        within = np.zeros(len(buffer) + 1, np.int32)
        stops = np.maximum(offsets[1:] - REPEAT_BYTES + 1, offsets[:-1])
        np.add.at(within, offsets[:-1], 1)
        np.add.at(within, stops, -1)
        within = np.cumsum(within)[:count] > 0
        change = anchors[1:] != anchors[:-1]
        starts = np.flatnonzero(within & np.concatenate([[True], change | ~within[:-1]]))
        ends = np.flatnonzero(within & np.concatenate([change | ~within[1:], [True]])) + REPEAT_BYTES
        text = np.searchsorted(offsets, starts, "right") - 1
        columns = [
            part.column("row").take(pa.array(text)),
            pa.array((starts - offsets[text]).astype(np.int32)),
            pa.array((ends - offsets[text]).astype(np.int32)),
            pa.array(hashed[anchors[starts]].view(np.int64)),
            pa.array(span_hashes(buffer, starts, ends).view(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "start", "end", "anchor", "digest"])


def _cut(batches):
    """The bytes of the stretches asked for."""
    for part in slices(batches, "text"):
        rows = []
        for text, wanted in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("wanted").to_pylist()):
            rows += [(w["anchor"], w["digest"], w["copied"], text[w["start"] : w["end"]]) for w in wanted]
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["anchor", "digest", "copied", "piece"])


def _compared(batches):
    """The repeated parts of stretches sorted by anchor, block by block."""
    held, size, last = [], 0, None
    for batch in batches:
        for part in slices([batch], "piece", BLOCK_BYTES):
            anchors = part.column("anchor").to_numpy()
            changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if held and anchors[0] != last:
                changes = np.append(0, changes)
            last = anchors[-1]
            # A block ends where an anchor does.
            if size + part.nbytes > BLOCK_BYTES and len(changes):
                cut = int(changes[-1])
                yield from _block([*held, part.slice(0, cut)])
                held, size = [part.slice(cut)], part.slice(cut).nbytes
            else:
                held.append(part)
                size += part.nbytes
    yield from _block(held)


def _block(parts):
    parts = [p for p in parts if p.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    pieces = table.column("piece").to_pylist()
    # A stretch with copies goes in twice, so that it meets itself.
    kind = np.repeat(np.arange(len(pieces)), 1 + table.column("copied").to_numpy())
    ends = np.cumsum([len(pieces[k]) for k in kind])
    begins = np.append(0, ends[:-1])
    text = np.frombuffer(b"".join([pieces[k] for k in kind]), np.uint8)
    reach = np.zeros(len(text), np.int64)
    for places, length in maximal_repeats(text, ends, REPEAT_BYTES):
        reach[places] = np.maximum(reach[places], length)
    found = np.flatnonzero(reach)
    piece = np.searchsorted(ends, found, "right")
    once = np.append(True, kind[1:] != kind[:-1])[piece]
    found, piece = found[once], piece[once]
    if not len(found):
        return
    # Repeats of one stretch that overlap are one part.
    end = np.maximum.accumulate(found + reach[found])
    first = np.flatnonzero(np.append(True, (found[1:] > end[:-1]) | (piece[1:] != piece[:-1])))
    last = np.append(first[1:], len(found)) - 1
    piece = piece[first]
    rows = table.select(["anchor", "digest"]).take(pa.array(kind[piece]))
    spans = [pa.array((places - begins[piece]).astype(np.int32)) for places in (found[first], end[last])]
    for name, span in zip(("first", "last"), spans):
        rows = rows.append_column(name, span)
    yield from rows.combine_chunks().to_batches()


def _strings(batches):
    """The digest of every string of the repeat length, and its place in the stretch."""
    for part in slices(batches, "piece"):
        for anchor, digest, copied, piece in zip(*[c.to_pylist() for c in part.columns]):
            at = np.arange(len(piece) - REPEAT_BYTES + 1)
            strings = span_hashes(np.frombuffer(piece, np.uint8), at, at + REPEAT_BYTES).view(np.int64)
            columns = [strings, np.full(len(at), anchor), np.full(len(at), digest), at.astype(np.int32), np.full(len(at), copied)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["string", "anchor", "digest", "first", "copied"])


def repeated_spans(texts: DataFrame, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """``row``, ``start`` and ``end`` of repeated spans, in bytes; they may overlap.

    ``texts`` has ``row`` (a number; equal only for equal rows) and ``text``.
    """
    stretches = staged(texts.mapInArrow(_stretches, STRETCHES), "stretches")
    # Written first, so that Spark can split the stretches of a frequent anchor in the join.
    again = staged(stretches.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    shared = staged(stretches.join(again, "anchor"), "shared")
    kinds = shared.groupBy("anchor", "digest").agg((F.count("*") > 1).alias("copied"), F.min(F.struct("row", "start", "end")).alias("place"))
    kinds = staged(kinds.select("anchor", "digest", "copied", "place.*"), "kinds")
    by_text = kinds.groupBy("row").agg(F.collect_list(F.struct("anchor", "digest", "copied", "start", "end")).alias("wanted"))
    pieces = staged(texts.dropDuplicates(["row"]).join(by_text, "row").select("text", "wanted").mapInArrow(_cut, PIECES), "pieces")

    crowded = staged(kinds.groupBy("anchor").count().where(F.col("count") > most_stretches).select("anchor"), "crowded")
    few = pieces.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    compared = few.mapInArrow(_compared, PARTS)
    many = pieces.join(crowded, "anchor", "left_semi")
    strings = many.mapInArrow(_strings, "string long, anchor long, digest long, first int, copied boolean")
    counted = strings.groupBy("string").count().where("count > 1").select("string")
    one_by_one = strings.where("NOT copied").join(counted, "string").select("anchor", "digest", "first", (F.col("first") + REPEAT_BYTES).alias("last"))
    whole = many.where("copied").select("anchor", "digest", F.lit(0).alias("first"), F.length("piece").alias("last"))
    parts = staged(compared.unionByName(one_by_one).unionByName(whole), "parts")
    return shared.join(parts, ["anchor", "digest"]).select("row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last")).alias("end"))


def _kept(batches):
    """What is left of every text, and how much was removed."""
    for part in slices(batches, "text"):
        rows = []
        for text, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans").to_pylist()):
            text, kept, end, count, removed = text or b"", [], 0, 0, 0
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if span[0] > end or not count:
                    kept.append(text[end : span[0]])
                    count, end = count + 1, span[0]
                removed += max(0, span[1] - end)
                end = max(end, span[1])
            kept.append(text[end:])
            rows.append((len(text), removed, count, b"".join(kept)))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        added = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        names = [n for n in part.schema.names if n not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], *added], names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) for every row.

    A cut can fall inside a character, so what remains is bytes, not text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    spans = repeated_spans(rows.select("row", "text")).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = rows.join(spans, "row", "left").select("id", "text", "spans")
    return joined.mapInArrow(_kept, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
