"""The language of documents from averaged subword embeddings, with calibrated confidence.

A text is lower-cased and read as words of letters.  Every word, and every run of three
bytes including the gaps around words, is hashed to a learned vector.  A document is the
average of its vectors, and a linear softmax layer tells the languages apart.  Vectors and
layer are trained together by stochastic gradient descent on a bounded sample of documents
whose language is known.

A fifth of that sample is not trained on.  It sets the softmax temperature, so that
scores are on average as high as the share of right answers, and the least score at which predictions
are accepted.

The average and the layer are linear up to the softmax, so the trained model is folded
into one number per hash bucket and language, and scoring a document adds up these numbers
over its whole text.  Texts that are NULL or have no letter are ``und`` (undetermined) with score 0,
and so is everything if no language could be learned.  Repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.llm.words import mixed, slices, span_hashes, text_buffer, word_spans

#: At most this many documents of a language, languages, and bytes of text are learned from.
MAX_ROWS_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 200
MAX_TRAINING_BYTES = 24_000_000
BUCKET_BITS = 16
GRAM_BYTES = 3
UNDETERMINED = "und"
#: Predictions are accepted from the least score at which so many of them are right.
ACCEPTED_ACCURACY = 0.99

#: Letters and all characters beyond ASCII as they are, everything else as a space.
_LETTERS = np.full(256, ord(" "), np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def subwords(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of all words and of all byte runs, each with the first feature of every text."""
    # Every text gets a space at its end, so that the gaps around its words never show a neighbour's letters.
    end, gap = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.large_string())), end, gap, null_handling="replace")
    buffer, offsets = text_buffer(spaced)
    buffer = _LETTERS[buffer]
    starts, ends, owner = word_spans(buffer, offsets)
    shift = np.uint64(64 - BUCKET_BITS)
    words = (span_hashes(buffer, starts, ends) >> shift).astype(np.int32)
    # A byte run starts at the gap before a word or inside one, and never reaches beyond the gap after it.
    around = np.concatenate([[ord(" ")], buffer, np.full(GRAM_BYTES, ord(" "), np.uint8)]).astype(np.uint64)
    lengths = ends - starts
    runs = np.maximum(lengths + 3 - GRAM_BYTES, 1)
    at = np.arange(runs.sum()) + np.repeat(starts - (np.cumsum(runs) - runs), runs)
    code = np.full(len(at), GRAM_BYTES, np.uint64)
    for i in range(GRAM_BYTES):
        code = code << np.uint64(8) | around[at + i]
    grams = (mixed(code) >> shift).astype(np.int32)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [(words, first), (grams, np.concatenate([[0], np.cumsum(runs)])[first])]


def _bags(batches):
    """Every text's distinct features with their shares of all its features."""
    for part in slices(batches, "text"):
        groups = subwords(part.column("text"))
        ids, shares = [], []
        for i in range(part.num_rows):
            found, counts = np.unique(np.concatenate([f[first[i] : first[i + 1]] for f, first in groups]), return_counts=True)
            ids.append(found)
            shares.append((counts / max(1, counts.sum())).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [part.column("lang"), pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["lang", "ids", "shares"]
        )


@dataclass
class LanguageModel:
    """One number per language and hash bucket, a bias per language, and the calibrated temperature and least accepted score."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0

    def odds(self, texts: pa.Array) -> np.ndarray:
        """The softmax layer's input for every whole text and language."""
        groups = subwords(texts)
        count = np.maximum(sum(np.diff(first) for _, first in groups), 1)
        out = np.empty((len(texts), len(self.languages)))
        for i, weights in enumerate(self.weights):
            total = np.zeros(len(texts))
            for features, first in groups:
                total += np.diff(np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])[first])
            out[:, i] = self.bias[i] + total / count
        return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def training_sample(docs: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of the documents to learn from: those with the lowest id hashes of every language."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    sized = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("place"), F.octet_length("text").alias("bytes"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id", "bytes"))
    chosen = sized.withColumn("nth", nth).where(F.col("nth") <= MAX_ROWS_PER_LANGUAGE).orderBy("nth", "lang").limit(MAX_LANGUAGES * MAX_ROWS_PER_LANGUAGE)
    # At most MAX_LANGUAGES * MAX_ROWS_PER_LANGUAGE short rows are added up in order.
    so_far = F.sum("bytes").over(Window.orderBy("nth", "lang"))
    chosen = chosen.withColumn("so_far", so_far).where(F.col("so_far") <= MAX_TRAINING_BYTES).select("doc_id", "lang").distinct()
    return docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")


def train(docs: DataFrame, dims: int = 16, steps: int = 12_000, rate: float = 1.0, seed: int = 1) -> LanguageModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``) that are not held out, one document a step."""
    bags = training_sample(docs).mapInArrow(_bags, "lang string, ids array<int>, shares array<float>").toArrow()
    languages = sorted(set(bags.column("lang").to_pylist()))
    label = np.array([languages.index(x) for x in bags.column("lang").to_pylist()], np.int64)
    ids, shares = bags.column("ids").combine_chunks(), bags.column("shares").combine_chunks()
    ids_at, ids, shares = ids.offsets.to_numpy(), ids.values.to_numpy(), shares.values.to_numpy()
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << BUCKET_BITS, dims)).astype(np.float32)
    layer, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = rng.permutation(len(label))
    tested, learned = order[: len(order) // 5], order[len(order) // 5 :]

    def hidden(i: int) -> np.ndarray:
        here = slice(ids_at[i], ids_at[i + 1])
        return shares[here] @ vectors[ids[here]]

    done = 0
    while done < steps and len(learned):
        for i in rng.permutation(learned)[: steps - done]:
            pace = np.float32(rate * (1 - done / steps))
            here = slice(ids_at[i], ids_at[i + 1])
            mean = hidden(i)
            miss = _softmax(mean @ layer + bias)
            miss[label[i]] -= 1
            vectors[ids[here]] -= pace * np.outer(shares[here], layer @ miss)
            layer -= pace * np.outer(mean, miss)
            bias -= pace * miss
            done += 1
    model = LanguageModel(languages, np.ascontiguousarray((vectors @ layer).T), bias)
    if len(tested):
        _calibrate(model, np.array([hidden(i) @ layer + bias for i in tested], np.float64), label[tested])
    return model


def _calibrate(model: LanguageModel, odds: np.ndarray, label: np.ndarray) -> None:
    """Set the temperature at which scores are right as often as they say, and the least score to accept.

    One more right and one more wrong answer are counted, so a faultless sample does not make every score 1.
    """
    right = odds.argmax(axis=1) == label
    accuracy = (right.sum() + 1) / (len(right) + 2)
    model.temperature = float(min(np.geomspace(0.01, 100, 400), key=lambda t: abs(_softmax(odds / t).max(axis=1).mean() - accuracy)))
    score = _softmax(odds / model.temperature).max(axis=1)
    order = np.argsort(-score)
    enough = np.flatnonzero(np.cumsum(right[order]) >= ACCEPTED_ACCURACY * np.arange(1, len(order) + 1))
    if not len(enough):
        model.accept_from = 1.0
    elif enough[-1] < len(order) - 1:
        model.accept_from = float(score[order[enough[-1]]])


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` and whether the score is high enough to be ``accepted``.

    Existing columns of these names are replaced.
    """
    made = ["lang_pred", "score", "accepted"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(*[c for c in docs.columns if c not in made])
    schema = T.StructType([*docs.schema.fields, *map(T.StructField, made, [T.StringType(), T.DoubleType(), T.BooleanType()])])

    def predict(batches):
        model = shared.value
        names = pa.array(model.languages or [UNDETERMINED], pa.string())
        for part in slices(batches, text_col):
            chances = _softmax(model.odds(part.column(text_col)) / model.temperature) if model.languages else np.zeros((part.num_rows, 1))
            score = chances.max(axis=1)
            found = [names.take(pa.array(chances.argmax(axis=1))), pa.array(score), pa.array(score >= model.accept_from)]
            yield pa.RecordBatch.from_arrays([*part.columns, *found], names=[*part.schema.names, *made])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    return docs.mapInArrow(predict, schema).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
            "accepted": F.col("accepted") & has_letter,
        }
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.select("doc_id", "text", "lang"))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
