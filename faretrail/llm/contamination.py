"""Benchmark decontamination: which passages of a corpus repeat test items.

Texts are compared by their words, with A-Z lower-cased: longest runs of digits,
letters and characters beyond ASCII.  A phrase is ten consecutive words of an item; an
item of fewer words is one phrase.  Every slice of the corpus gets an FM-index, all
phrases are searched in it backwards at once, and the passages they cover are merged.

Words that no item uses can be in no phrase, so they only break the indexed text, and
stretches between breaks that are shorter than the shortest phrase are left out of it.
This changes no result.

The phrases travel to the tasks in blocks of bounded size, one pass for each block, and a pass is written before the next.
NULL and empty texts have no words and match nothing; an item without an id counts
under the empty id.  Repeated documents and items are judged alike.  Columns named like
the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.llm.fm_index import FMIndex
from faretrail.llm.staging import staged
from faretrail.llm.words import hashed_words, slices

PHRASE_WORDS = 10
BLOCK_BYTES = 4 << 20

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("passages", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class Phrases:
    """The distinct phrases of some items, as rows of word numbers (1 and up) filled up with -1 on the left."""

    def __init__(self, ids: list[str], texts: list[str | None], length: int):
        words, first = hashed_words(pa.array(texts, pa.string()))
        self.words, numbers = np.unique(words, return_inverse=True)
        rows, owners = [], []
        for i, (start, end) in enumerate(zip(first[:-1], first[1:])):
            size = min(length, end - start)
            if size:
                windows = np.lib.stride_tricks.sliding_window_view(numbers[start:end] + 1, size)
                rows.append(np.pad(windows, ((0, 0), (length - size, 0)), constant_values=-1))
                owners.append(np.full(len(windows), i))
        rows = np.concatenate(rows) if rows else np.empty((0, length), np.int64)
        self.rows, phrase = np.unique(rows, axis=0, return_inverse=True)
        self.sizes = (self.rows >= 0).sum(axis=1)
        # The items of phrase p: owners[item_starts[p] : item_starts[p + 1]].
        order = np.argsort(phrase.ravel(), kind="stable")
        self.owners = np.concatenate(owners)[order] if owners else np.empty(0, np.int64)
        self.item_starts = np.searchsorted(phrase.ravel()[order], np.arange(len(self.rows) + 1))
        self.ids = np.array(ids, object)

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place (index into ``words``) where a phrase occurs within one text, and the phrase."""
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.rows) or not len(words):
            return nothing
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        number = np.where(self.words[place] == words, place + 1, 0)
        # Stretches of known words within one text.
        known = number > 0
        new_text = np.zeros(len(words) + 1, bool)
        new_text[first] = True
        starts = np.flatnonzero(known & (new_text[:-1] | ~np.concatenate([[False], known[:-1]])))
        ends = np.flatnonzero(known & (new_text[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long_enough = ends - starts >= self.sizes.min()
        starts, sizes = starts[long_enough], (ends - starts)[long_enough]
        if not len(starts):
            return nothing
        # The indexed text: the stretches one after another, a break behind each.
        at = np.cumsum(sizes + 1) - sizes - 1
        origin = np.arange(sizes.sum() + len(sizes)) + np.repeat(starts - at, sizes + 1)
        text = number[np.minimum(origin, len(words) - 1)]
        text[at + sizes] = 0
        index = FMIndex(text, len(self.words) + 1)
        low, high = index.search(self.rows)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return origin[index.locate(rows)], phrase


def phrase_blocks(benchmark: DataFrame, id_col: str, text_col: str, length: int, block_bytes: int) -> Iterator[Phrases]:
    """The phrases of all items, in blocks of about ``block_bytes`` of text."""
    ids, texts, size, started = [], [], 0, False
    for item, text in benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= block_bytes:
            yield Phrases(ids, texts, length)
            ids, texts, size = [], [], 0
            started = True
    if ids or not started:
        yield Phrases(ids, texts, length)


def _merged(passages: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(passages):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _scan(texts: pa.Array, phrases: Phrases) -> list[dict]:
    words, first = hashed_words(texts)
    places, phrase = phrases.occurrences(words, first)
    found = [{"n_words": n, "passages": [], "items": []} for n in np.diff(first).tolist()]
    order = np.argsort(places, kind="stable")
    places, phrase = places[order], phrase[order]
    owner = np.searchsorted(first, places, "right") - 1
    for text in np.unique(owner):
        start, end = np.searchsorted(owner, [text, text + 1])
        at, hits = places[start:end] - first[text], phrase[start:end]
        stops = np.maximum.accumulate(at + phrases.sizes[hits])
        new = np.flatnonzero(np.concatenate([[True], at[1:] > stops[:-1]]))
        last = np.concatenate([new[1:], [len(at)]]) - 1
        found[text]["passages"] = [{"start": int(s), "end": int(e)} for s, e in zip(at[new], stops[last])]
        items = [phrases.owners[phrases.item_starts[p] : phrases.item_starts[p + 1]] for p in np.unique(hits)]
        found[text]["items"] = sorted(set(phrases.ids[np.unique(np.concatenate(items))]))
    return found


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    phrase_words: int = PHRASE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``passages`` and ``items``.

    ``passages`` are the merged ranges of word positions (end exclusive) that repeat a
    phrase, ``items`` the ids of the items whose phrases occur.
    """
    spark = docs.sparkSession
    docs = docs.drop(*FOUND.names)
    own = docs.columns
    schema = T.StructType([*docs.schema.fields, *FOUND.fields])
    arrow = pa.struct(
        [("n_words", pa.int64()), ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]
    )

    def scan(frame: DataFrame, phrases: Phrases) -> DataFrame:
        shared = spark.sparkContext.broadcast(phrases)
        later = "items" in frame.columns

        def search(batches):
            for part in slices(batches, text_col):
                found = _scan(part.column(text_col), shared.value)
                if later:
                    for now, was, items in zip(found, part.column("passages").to_pylist(), part.column("items").to_pylist()):
                        now["passages"] = _merged([(p["start"], p["end"]) for p in now["passages"] + was])
                        now["items"] = sorted({*now["items"], *items})
                    part = part.select(own)
                added = pa.array(found, arrow).flatten()
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=schema.names)

        return frame.mapInArrow(search, schema)

    found = None
    for phrases in phrase_blocks(benchmark, item_id_col, item_text_col, phrase_words, block_bytes):
        # Written before the next block, so that no task holds the phrases of two.
        found = scan(docs if found is None else staged(found, "contamination"), phrases)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no phrase of ``benchmark``, with their own columns."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.lit(0).alias("__row"))
    clean = find_contamination(docs.select("text", rest.alias("__row")), benchmark).where(F.size("items") == 0)
    return clean.select(*[F.col("text") if c == "text" else F.col(f"__row.`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its words, those that repeat a benchmark item, and the items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
