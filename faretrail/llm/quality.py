"""Document quality from learned subword embeddings.

Every word and every run of four bytes is hashed to a learned vector, and so is every
word that only repeats the one before it, under a vector that all repeats share.  A
document is the average of its vectors, and a softmax layer turns that into the chance
of good quality.  Vectors and layer are trained together by stochastic gradient descent
on a bounded sample of labelled documents.

The average and the layer are linear up to the softmax, so the trained model is folded
into one number per hash bucket, and scoring a document adds up these numbers over its
whole text.  Language, source and id play no part.  NULL and empty texts get the score
of a document without features.  Repeated rows get equal scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.llm.labelled import held_out, training_texts
from faretrail.llm.words import mixed, slices, span_hashes, text_buffer, word_spans

BUCKET_BITS = 17
GRAM_BYTES = 4
REPEAT_BUCKET = 0
#: Documents of at least this score are kept.
KEEP_FROM = 0.3


def subwords(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of all words, repeats and byte runs, each with the first feature of every text."""
    buffer, offsets = text_buffer(texts)
    starts, ends, owner = word_spans(buffer, offsets)
    shift = np.uint64(64 - BUCKET_BITS)
    words = (span_hashes(buffer, starts, ends) >> shift).astype(np.int32)
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    texts_from = np.arange(len(texts) + 1)
    padded = np.concatenate([buffer, np.zeros(GRAM_BYTES, np.uint8)])
    code = np.zeros(len(buffer), np.uint64)
    for i in range(GRAM_BYTES):
        code |= padded[i : i + len(buffer)].astype(np.uint64) << np.uint64(8 * i)
    whole = np.ones(len(buffer), bool)
    for i in range(1, GRAM_BYTES):
        # Runs that would reach into the next text.
        whole[np.clip(offsets[1:] - i, offsets[:-1], None)[offsets[1:] > offsets[:-1]]] = False
    grams = (mixed(code[whole]) >> shift).astype(np.int32)
    gram_first = np.concatenate([[0], np.cumsum(whole)])[offsets]
    repeats = np.full(len(again), REPEAT_BUCKET, np.int32)
    return [
        (words, np.searchsorted(owner, texts_from)),
        (repeats, np.searchsorted(owner[again], texts_from)),
        (grams, gram_first),
    ]


def _bags(batches):
    """Every text's distinct features with their shares of all its features."""
    for part in slices(batches, "text"):
        groups = subwords(part.column("text"))
        ids, shares = [], []
        for i in range(part.num_rows):
            features = np.concatenate([f[first[i] : first[i + 1]] for f, first in groups])
            found, counts = np.unique(features, return_counts=True)
            ids.append(found)
            shares.append((counts / max(1, counts.sum())).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["label", "ids", "shares"]
        )


class QualityModel:
    """One number per hash bucket, and the score of a text without features."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of good quality of every whole text."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for features, first in subwords(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
            total += np.diff(sums[first])
            count += np.diff(first)
        return 1 / (1 + np.exp(-(self.bias + total / np.maximum(count, 1))))


def train(docs: DataFrame, labels: DataFrame, dims: int = 8, steps: int = 24_000, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Learn from the labelled documents that are not held out, one a step, in as many rounds as that takes.

    Without labelled documents every score is one half.
    """
    bags = training_texts(docs, labels, "quality").mapInArrow(_bags, "label int, ids array<int>, shares array<float>").toArrow()
    label = bags.column("label").to_numpy()
    ids, shares = bags.column("ids").combine_chunks(), bags.column("shares").combine_chunks()
    del bags  # its chunks have been copied
    ids_at, ids, shares = ids.offsets.to_numpy(), ids.values.to_numpy(), shares.values.to_numpy()
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << BUCKET_BITS, dims)).astype(np.float32)
    layer, bias = np.zeros((dims, 2), np.float32), np.zeros(2, np.float32)
    done = 0
    while done < steps and len(label):
        for i in rng.permutation(len(label))[: steps - done]:
            pace = np.float32(rate * (1 - done / steps))
            here = slice(ids_at[i], ids_at[i + 1])
            share = shares[here, None]
            rows = vectors[ids[here]]
            hidden = (rows * share).sum(axis=0)
            odds = np.exp((z := hidden @ layer + bias) - z.max())
            miss = odds / odds.sum()
            miss[label[i]] -= 1
            vectors[ids[here]] = rows - pace * share * (layer @ miss)
            layer -= pace * np.outer(hidden, miss)
            bias -= pace * miss
            done += 1
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the chance of good quality in ``score_col`` (an existing column of that name is replaced)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])

    def score(batches):
        for part in slices(batches, text_col):
            scores = pa.array(shared.value.scores(part.column(text_col)), pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns, scores], names=[*part.schema.names, score_col])

    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, and whether it was held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
