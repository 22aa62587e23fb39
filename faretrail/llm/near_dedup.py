"""Near-duplicate documents by DartMinHash sketches and a banded join.

A document is the set of its runs of five consecutive words, A-Z lower-cased; a shorter
text is one run.  Documents are linked when they have at least 0.8 of all their distinct
runs in common, and linked documents form a class.

Texts with equal runs are taken as one.  The others meet in buckets of equal sketch
bands.  First every text is compared with one text of another class in its bucket, and
this is repeated with the classes found until no link is new: so large groups of copies
become one class with few comparisons.  What then still shares a bucket but no class is
joined on rare runs: two texts of enough similarity must share one of the rarest runs of both,
so only pairs that do are compared, and no link within a bucket is lost.  What many texts have in
common makes no pairs by itself.  Every comparison is exact.

Texts without words are in no class but their own, and so are texts whose rows all lack
an id, unless their runs are equal to others'.  Repeated rows are judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.dart_minhash import band_keys, sketches
from faretrail.llm.staging import staged
from faretrail.llm.words import hashed_words, mixed, slices
from faretrail.operators.components import components

RUN_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Two texts at the least similarity share no band with a chance of 1 in 1,600, at 0.85 of 1 in 200,000.
BANDS = 40
BAND_SIZE = 8
#: A run that more texts than this have among their rarest is joined in blocks of about so many.
BLOCK_TEXTS = 1000
#: Texts with a run are counted in this many groups of runs (as bits); the counts only set the order of runs.
COUNTED_BITS = 18
RUN_BITS = 54
#: Pairs of texts that a task holds at once, and the setting that says so.
PAIRS_AT_ONCE = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts hashed at once, and the bits that number them.
SLICE_ROWS = 500
TEXT_BITS = np.uint64(10)


def word_runs(texts: pa.Array, size: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of at most 1,024 texts as sorted 54-bit hashes, and the number of the text each is of."""
    words, first = hashed_words(texts)
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(owner)) + np.repeat(first[:-1] - (np.cumsum(runs) - runs), runs)
    end = first[owner + 1]
    hashed = np.zeros(len(owner), np.uint64)
    for i in range(size):
        inside = start + i < end
        hashed[inside] = mixed(hashed[inside] ^ words[start[inside] + i])
    # The text's number leads, so that one sort finds the distinct runs of all texts.
    found = np.unique(owner.astype(np.uint64) << (np.uint64(64) - TEXT_BITS) | hashed >> TEXT_BITS)
    return found << TEXT_BITS >> TEXT_BITS, (found >> (np.uint64(64) - TEXT_BITS)).astype(np.int64)


def _parts(batches, column: str):
    for part in slices(batches, column):
        for at in range(0, part.num_rows, SLICE_ROWS):
            yield part.slice(at, SLICE_ROWS)


def _contents(runs: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """One number for each set of runs; NULL for texts without words."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(runs))])
    ends = np.searchsorted(owner, np.arange(texts + 1))
    return pa.array(mixed(np.diff(sums[ends]) ^ np.diff(ends).astype(np.uint64)).view(np.int64), mask=np.diff(ends) == 0)


def _sketched(batches):
    for part in _parts(batches, "text"):
        n = part.num_rows
        runs, owner = word_runs(part.column("text"))
        contents = _contents(runs, owner, n)
        keys = band_keys(sketches(runs, np.ones(len(runs)), owner, n, BANDS * BAND_SIZE), BANDS).view(np.int64)
        listed = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), contents, listed], names=["id", "row", "content", "bands"])


def _with_runs(batches):
    """The runs of texts whose content is the one asked for."""
    for part in _parts(batches, "text"):
        runs, owner = word_runs(part.column("text"))
        found = _contents(runs, owner, part.num_rows)
        ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
        packed = pa.array([runs[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
        made = pa.RecordBatch.from_arrays([found, packed], names=["content", "runs"])
        yield made.filter(pc.equal(found, part.column("content")))


def _similar(least: float):
    def compare(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left_runs"), batch.column("right_runs")):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                if min(len(a), len(b)) < least * max(len(a), len(b)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([a, b]))
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(common >= least * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("left"), batch.column("right"), pa.array(keep, pa.bool_())], names=["left", "right", "similar"])

    return compare


def _with_ends(labelled: DataFrame) -> DataFrame:
    """Every text with one of another class in its bucket: of the first class the first text, of the last one the last."""
    text = F.struct("label", "content")
    ends = labelled.groupBy("band").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low.label <> high.label")
    other = F.when(F.col("label") == F.col("low.label"), F.col("high.content")).otherwise(F.col("low.content"))
    return labelled.join(ends, "band").select(F.least("content", other).alias("left"), F.greatest("content", other).alias("right")).distinct()


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of a batch and how many each text has."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64), pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 8


def _group_of(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(RUN_BITS - COUNTED_BITS)).astype(np.int64)


def _counted(batches):
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    for part in slices(batches, "runs"):
        counts += np.bincount(_group_of(_unpacked(part.column("runs"))[0]), minlength=len(counts))
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["place", "texts"])


def _rarest(counts, least: float):
    """The runs that a text must share with any similar text that is not longer: its rarest, as many as it can lack and one more."""

    def pick(batches):
        for part in slices(batches, "runs"):
            runs, sizes = _unpacked(part.column("runs"))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((runs, counts.value[_group_of(runs)], owner))
            place = np.arange(len(runs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = place <= sizes[owner] - np.ceil(least * sizes[owner] - 1e-9)
            text = pa.array(owner[kept])
            columns = [part.column("content").take(text), part.column("label").take(text), sizes[owner][kept], place[kept], runs[order][kept].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["content", "label", "size", "place", "run"])

    return pick


def _between_classes(labelled: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """Pairs of texts of different classes that can be similar, among all texts that share a bucket with another class.

    Runs are put in one order for all texts, the rarest first.  If two texts share their first common run at places
    i and j, at most that run and those after it can be common, which rules out most pairs that share one.
    """
    shared = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("band")
    texts = staged(labelled.join(shared, "band").select("content", "label").distinct().join(runs, "content").select("content", "label", "runs"), "between")
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    # One number for each group of runs, whatever the number of texts.
    found = texts.mapInArrow(_counted, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
    counts[found.column("place").to_numpy()] = found.column("texts").to_numpy()
    ordered = texts.sparkSession.sparkContext.broadcast(counts)
    rare = staged(texts.mapInArrow(_rarest(ordered, least), "content long, label long, size long, place long, run long"), "rare")
    common = rare.groupBy("run").agg(F.count("*").alias("texts"), F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    common = staged(common.select("run", F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int").alias("blocks")), "common")
    rare = rare.join(common, "run").withColumn("own", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    row, column = {"row": F.col("own"), "column": every}, {"row": every, "column": F.col("own")}
    sides = [
        rare.select("run", *[c.alias(n) for n, c in blocks.items()], *[F.col(c).alias(f"{side}_{c}") for c in ("content", "label", "size", "place")])
        for side, blocks in (("longer", row), ("other", column))
    ]
    needed = F.ceil(least / (1 + least) * (F.col("longer_size") + F.col("other_size")) - 1e-9)
    left_over = F.least(F.col("longer_size") - F.col("longer_place"), F.col("other_size") - F.col("other_place"))
    one_way = F.struct("longer_size", "longer_content") > F.struct(F.col("other_size").alias("longer_size"), F.col("other_content").alias("longer_content"))
    pairs = sides[0].join(sides[1], ["run", "row", "column"]).where((F.col("longer_label") != F.col("other_label")) & one_way & (left_over >= needed))
    contents = ("longer_content", "other_content")
    return pairs.select(F.least(*contents).alias("left"), F.greatest(*contents).alias("right")).distinct()


def _in_small_batches(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` while Python gets few rows at once: a pair of long texts carries all runs of both."""
    conf = df.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, PAIRS_AT_ONCE)
    try:
        return staged(df, name)
    finally:
        conf.set(BATCH_ROWS, before)


def _linked(crowded: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """``key`` and ``label`` of all contents with a link, from ``crowded`` (``content``, ``band``)."""
    left = runs.select(F.col("content").alias("left"), F.col("runs").alias("left_runs"))
    right = runs.select(F.col("content").alias("right"), F.col("runs").alias("right_runs"))
    tested = None

    def compared(pairs: DataFrame) -> DataFrame:
        if tested is not None:
            pairs = pairs.join(tested, ["left", "right"], "left_anti")
        both = pairs.join(left, "left").join(right, "right").select("left", "right", "left_runs", "right_runs")
        return _in_small_batches(both.mapInArrow(_similar(least), "left long, right long, similar boolean"), "compared")

    labelled = crowded.withColumn("label", F.col("content"))
    while True:
        new = compared(_with_ends(labelled))
        tested = new if tested is None else tested.unionByName(new)
        if new.where("similar").isEmpty():
            break
        labels = components(tested.where("similar"))
        labelled = staged(
            crowded.join(labels, crowded["content"] == labels["key"], "left").select("content", "band", F.coalesce("label", "content").alias("label")),
            "labelled",
        )
    return components(tested.unionByName(compared(_between_classes(labelled, runs, least))).where("similar"))


def _members(docs: DataFrame, id_col: str, text_col: str, least: float, row: Column) -> DataFrame:
    """``id``, ``row``, ``content`` and the ``label`` of the class for every row; texts without words have neither of the last two."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), row.cast("long").alias("row"), F.col(text_col).alias("text"))
    sketched = staged(texts.mapInArrow(_sketched, "id long, row long, content long, bands array<long>"), "sketches")
    banded = (
        sketched.where("content IS NOT NULL").groupBy("content").agg(F.max("id").alias("id"), F.any_value("bands").alias("bands")).where("id IS NOT NULL")
    )
    banded = staged(banded.select("content", "id", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").count().where("count > 1").select("band")
    crowded = staged(banded.join(shared, "band"), "crowded")
    wanted = crowded.select("id", "content").distinct()
    runs = staged(texts.join(wanted, "id").mapInArrow(_with_runs, "content long, runs binary"), "runs").dropDuplicates(["content"])
    labels = _linked(crowded.select("content", "band"), runs, least)
    members = sketched.select("id", "row", "content").join(labels, sketched["content"] == labels["key"], "left")
    return members.select("id", "row", "content", F.coalesce("label", "content").alias("label"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST_SIMILARITY) -> DataFrame:
    """``id``, ``content`` (equal for texts with equal runs) and ``class_id``, the least id of the class, for every row.

    A text without words has no content and is its own class.
    """
    members = _members(docs, id_col, text_col, least, F.lit(0))
    named = members.where("label IS NOT NULL").groupBy("label").agg(F.min("id").alias("class_id"))
    return members.join(named, "label", "left").select("id", "content", F.coalesce("class_id", "id").alias("class_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class: one with the least id.  Rows without an id or without words stay.

    Rows are told apart by a number of their own, since different documents can share an id.
    """
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    members = staged(_members(rows, id_col, text_col, LEAST_SIMILARITY, F.col("__row")).where("id IS NOT NULL AND label IS NOT NULL"), "members")
    first = members.groupBy("label").agg(F.min(F.struct("id", "row")).alias("first"))
    dropped = members.join(first, "label").where("row <> first.row").select(F.col("row").alias("__row"))
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its class of near copies and whether it stands for the class."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = near_duplicate_classes(docs)
    return found.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))
