"""Stretches of words that repeat with a fixed period, and texts without those repeats.

A run is a longest stretch of consecutive words in which words ``period`` apart are equal,
``period`` being the least such distance.  It counts if it has at least three periods and
24 words.  So the words of a run and the same run one period on overlap in at least 16
words, and in at least two periods.  That gives the seeds: for periods under 16, runs of
16 words (grams) that occur again; for longer periods, grams of 32, 64 and so on words, each
for the periods from half its length up to its length.

The grams of one text are indexed, and every occurrence is paired with the next one of the
same gram.  This is enough: within a run, the next occurrence of a gram longer than the
period is always exactly one period away.  Each pair lies on a diagonal, its distance, and
is extended both ways along it.  A table holds how far each diagonal is covered, so no
stretch is extended twice.  The work therefore grows with the text's length times the number
of gram lengths, also where one word fills the whole text.

NULL, empty and blank texts have no words and no runs.  Words are separated by ASCII white
space and compared as they are.  Repeated rows give equal results, an empty table an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.llm.words import mixed, slices, span_hashes, text_buffer, word_spans

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The shortest overlap that a run and itself one period on can have.
SEED_WORDS = 16

RUNS = T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType())])
)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space as a space and every other byte as a letter, so that words are what stands between white space.
_AS_LETTERS = np.where(_SPACE, ord(" "), ord("a")).astype(np.uint8)


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading entries of two arrays are equal, compared in pieces of growing length."""
    n, done, piece = min(len(left), len(right)), 0, 64
    while done < n:
        differ = left[done : min(n, done + piece)] != right[done : min(n, done + piece)]
        if differ.any():
            return done + int(differ.argmax())
        done, piece = done + piece, 2 * piece
    return n


def _seeds(grams: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a gram's next occurrence in the same text lies under ``size`` words on, and how far on."""
    fits = np.flatnonzero(np.arange(len(grams)) + size <= ends)
    order = fits[np.argsort(grams[fits], kind="stable")]
    lag = np.diff(order)
    again = (grams[order[1:]] == grams[order[:-1]]) & (lag < size) & (ends[order[1:]] == ends[order[:-1]])
    at, lag = order[:-1][again], lag[again]
    first = np.argsort(at)
    return at[first], lag[first]


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start and then period; starts count from the first word of all.

    ``words`` are the hashed words of several texts end to end; text ``i`` has those from ``first[i]`` to ``first[i + 1]``.
    """
    sizes = np.diff(first)
    begins, ends = np.repeat(first[:-1], sizes), np.repeat(first[1:], sizes)
    found = []
    here, grams, length = np.arange(len(words)), words, 1
    size = SEED_WORDS
    while True:
        # Only texts that can hold three of this level's shortest periods go on.
        long_enough = (ends - begins)[here] >= max(LEAST_WORDS, LEAST_PERIODS * size // 2)
        here, grams = here[long_enough], grams[long_enough]
        if not len(here):
            break
        while length < size:
            with np.errstate(over="ignore"):
                grams = mixed(grams * np.uint64(3) + np.roll(grams, -length))
            length *= 2
        shift = here - np.arange(len(here))
        at, lags = _seeds(grams, ends[here] - shift, size)
        wanted = lags >= (size // 2 if size > SEED_WORDS else 1)
        at, lags = here[at[wanted]], lags[wanted]
        # A seed right after another one on its diagonal belongs to the same stretch.
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(at) != 1) | (np.diff(lags) != 0)
        covered: dict[int, int] = {}
        for i, lag in zip(at[fresh].tolist(), lags[fresh].tolist()):
            if i < covered.get(lag, 0):
                continue
            begin, end = int(begins[i]), int(ends[i])
            after = _agreeing(words[i : end - lag], words[i + lag : end])
            before = _agreeing(words[begin:i][::-1], words[begin + lag : i + lag][::-1])
            covered[lag] = i + after
            run = after + before + lag
            if run >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found.append((i - before, run, lag))
        size *= 2
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _collapsed(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts' words outside the repeats of a run, each text joined by single spaces."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])
    starts, ends, first = starts[kept], ends[kept], kept_before[first]
    # Every word but the first of its text takes the byte before it, which is white space.
    joined = np.ones(len(starts), bool)
    joined[first[:-1][first[:-1] < first[1:]]] = False
    buffer = buffer.copy()
    buffer[starts[joined] - 1] = ord(" ")
    bounds = np.zeros(len(buffer) + 1, np.int8)
    bounds[starts - joined] += 1
    bounds[ends] -= 1
    lengths = np.concatenate([[0], np.cumsum(ends - starts + joined)])
    data = buffer[np.cumsum(bounds[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(lengths[first]), pa.py_buffer(data)).cast(pa.string())


def find_periodic_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of every whole text and the text without their repeats.

    A run has the number of its first word, its length and its period, in words.  The collapsed
    text keeps the first period of each run.  Existing columns of the two names are replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c not in (runs_col, collapsed_col)])
    schema = T.StructType([*docs.schema.fields, T.StructField(runs_col, RUNS), T.StructField(collapsed_col, T.StringType())])

    def search(batches):
        for part in slices(batches, text_col):
            buffer, offsets = text_buffer(part.column(text_col))
            starts, ends, owner = word_spans(_AS_LETTERS[buffer], offsets)
            first = np.searchsorted(owner, np.arange(part.num_rows + 1))
            runs = find_runs(span_hashes(buffer, starts, ends), first)
            text_of = owner[runs[:, 0]]
            columns = [runs[:, 0] - first[text_of], runs[:, 1], runs[:, 2]]
            each = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["start", "length", "period"])
            listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(part.num_rows + 1)).astype(np.int32)), each)
            collapsed = _collapsed(buffer, starts, ends, first, runs)
            yield pa.RecordBatch.from_arrays([*part.columns, listed, collapsed], names=[*part.schema.names, runs_col, collapsed_col])

    return docs.mapInArrow(search, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) the number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one counts.  Without a run its four columns are NULL.
    """
    found = find_periodic_runs(docs.select("doc_id", "text"))
    more_periods = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", F.lit(None).cast(RUNS.elementType), lambda best, run: F.when(more_periods(best, run), run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
