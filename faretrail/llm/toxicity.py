"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its lower-cased words and of the openings of its longer words,
hashed to buckets.  The model adds a weight for every term and, for every pair of terms,
the product of their learned vectors: an insult next to a group's name can count for
more than both alone.

A bounded training sample tells which terms count, so a long harmless text cannot add up
to a high score.  Terms that say something about toxicity alone get a weight and a vector.
Terms that do so only next to another one get just a vector: for these, all pairs of terms
are counted, and compared with what the weights alone predict.  Weights and vectors are
trained by stochastic gradient descent.  Every whole text is scored; language, source and
id play no part.

NULL and empty texts get the score of a document without known terms.  Repeated rows get
equal scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.llm.labelled import held_out, training_texts
from faretrail.llm.words import LOWER, slices, span_hashes, text_buffer, word_spans

BUCKET_BITS = 24
#: Lengths in bytes of the openings that count as terms beside the whole word.
OPENINGS = (4, 5, 6)
#: Documents of at least this score are toxic.
TOXIC_FROM = 0.5
#: Toxic documents (found or expected) that a pair of terms must share to stand out from hundreds of millions of pairs.
LEAST_TOGETHER = 10
#: Terms whose pairs are counted at once.
TILE_TERMS = 1024


def term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every term and the index of the text it is in; a term may repeat."""
    buffer, offsets = text_buffer(texts)
    buffer = LOWER[buffer]
    starts, ends, owner = word_spans(buffer, offsets)
    spans, owners = [ends], [np.arange(len(starts))]
    for size in OPENINGS:
        longer = np.flatnonzero(ends - starts > size)
        spans.append(starts[longer] + size)
        owners.append(longer)
    word = np.concatenate(owners)
    hashed = span_hashes(buffer, starts[word], np.concatenate(spans))
    return (hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), owner[word]


def _term_sets(batches):
    for part in slices(batches, "text"):
        terms, owner = term_buckets(part.column("text"))
        pairs = np.unique(owner.astype(np.int64) << BUCKET_BITS | terms)
        ends = np.searchsorted(pairs, np.arange(part.num_rows + 1, dtype=np.int64) << BUCKET_BITS)
        found = pa.array((pairs & ((1 << BUCKET_BITS) - 1)).astype(np.int32))
        sets = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found)
        yield pa.RecordBatch.from_arrays([part.column("label"), sets], names=["label", "terms"])


class FactorizationMachine:
    """Weights and vectors of the terms that matter, numbered in the order of their buckets.

    Only terms that are ``telling`` alone have a weight other than 0.
    """

    def __init__(self, terms: np.ndarray, telling: np.ndarray, dims: int, bias: float, seed: int):
        self.terms, self.telling, self.bias = terms, telling, bias
        self.weights = np.zeros(len(terms))
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (len(terms), dims))

    def lean(self, pairs: np.ndarray, effects: np.ndarray, seed: int) -> None:
        """Start the vectors of known pairs where they make up for their effects on the log-odds: a rare pair has few steps to learn in."""
        drawn = np.random.default_rng(seed).normal(size=(len(pairs), self.vectors.shape[1]))
        first, second = np.searchsorted(self.terms, pairs).T
        sums, most = np.zeros_like(self.vectors), np.zeros(len(self.terms))
        np.add.at(sums, first, drawn)
        np.add.at(sums, second, drawn * np.sign(effects)[:, None])
        both = np.concatenate([first, second])
        np.maximum.at(most, both, np.tile(np.abs(effects), 2))
        moved = np.unique(both)
        self.vectors[moved] = sums[moved] * (np.sqrt(most[moved]) / np.linalg.norm(sums[moved], axis=1))[:, None]

    def margin(self, known: np.ndarray) -> float:
        """The log-odds of a document with these terms: bias, weights and all pairs of vectors."""
        vectors = self.vectors[known]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return self.bias + self.weights[known].sum() + pairs

    def step(self, known: np.ndarray, label: int, rate: float, decay: float) -> None:
        """Move towards the label of one document.

        The step is shortened where it would move the log-odds by more than the miss: with many terms it would overshoot.
        """
        miss = 1 / (1 + np.exp(-np.clip(self.margin(known), -30, 30))) - label
        vectors, telling = self.vectors[known], self.telling[known]
        others = vectors.sum(axis=0) - vectors
        rate /= max(1.0, rate * (1 + np.count_nonzero(telling) + (others**2).sum()))
        self.bias -= rate * miss
        self.weights[known] -= rate * telling * (miss + decay * self.weights[known])
        self.vectors[known] -= rate * (miss * others + decay * vectors)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of toxicity of every whole text."""
        margins = np.full(len(texts), self.bias)
        if len(self.terms):
            terms, owner = term_buckets(texts)
            place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[place] == terms
            pairs = np.unique(owner[known] * len(self.terms) + place[known])
            owner, known = np.divmod(pairs, len(self.terms))
            for text in np.unique(owner):
                margins[text] = self.margin(known[slice(*np.searchsorted(owner, [text, text + 1]))])
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def telling_terms(terms: np.ndarray, labels: np.ndarray, least_documents: int = 4, least_z: float = 3.5) -> np.ndarray:
    """The terms whose share of toxic documents differs clearly from that of all documents.

    ``terms`` and ``labels`` have one entry for each term of each document.
    """
    found, number = np.unique(terms, return_inverse=True)
    documents = np.bincount(number)
    toxic = np.bincount(number, weights=labels)
    share = labels.mean() if len(labels) else 0.0
    spread = np.sqrt(np.maximum(documents * share * (1 - share), 1e-9))
    return found[(documents >= least_documents) & (np.abs(toxic - documents * share) >= least_z * spread)]


def _surprise(together: np.ndarray, toxic: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How unlikely so many or so few toxic documents are by chance: the Chernoff bound, as a negative logarithm."""
    harmless, others = together - toxic, together - expected
    return toxic * np.log(np.maximum(toxic, 1e-9) / np.maximum(expected, 1e-9)) + harmless * np.log(np.maximum(harmless, 1e-9) / np.maximum(others, 1e-9))


def telling_pairs(terms: np.ndarray, document: np.ndarray, labels: np.ndarray, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of terms whose common documents are toxic clearly more or less often than ``margins`` say, and by how much in log-odds.

    ``terms`` and ``document`` have one entry for each term of each document, ``labels`` and ``margins``
    (log-odds without pairs) one for each document.
    """
    # Documents with about the same log-odds are expected to be toxic as often as they are on average.
    level = np.clip(np.rint(margins), -4, 4).astype(np.int64) + 4
    share = np.bincount(level, labels, minlength=9) / np.maximum(np.bincount(level, minlength=9), 1)
    found, number = np.unique(terms, return_inverse=True)
    most = np.maximum(np.bincount(number, labels[document]), np.bincount(number, share[level[document]]))
    found, number = found[most >= LEAST_TOGETHER], np.where(most >= LEAST_TOGETHER, np.cumsum(most >= LEAST_TOGETHER) - 1, -1)[number]
    by_term = np.argsort(number, kind="stable")[np.count_nonzero(number < 0) :]
    # Documents of one level and label lie side by side.
    kind = level * 2 + labels
    place = np.empty(len(labels), np.int64)
    place[np.argsort(kind, kind="stable")] = np.arange(len(labels))
    number, place = number[by_term], place[document[by_term]]
    ends = np.cumsum(np.bincount(kind, minlength=18))
    least = np.log(max(1, len(found) ** 2 / 2) / 0.05)

    def tile(start: int) -> np.ndarray:
        inside = slice(*np.searchsorted(number, [start, start + TILE_TERMS]))
        out = np.zeros((min(TILE_TERMS, len(found) - start), len(labels)), np.float32)
        out[number[inside] - start, place[inside]] = 1
        return out

    pairs, effects = [np.empty((0, 2), np.int64)], [np.empty(0)]
    for i in range(0, len(found), TILE_TERMS):
        left = tile(i)
        for j in range(i, len(found), TILE_TERMS):
            right = left if i == j else tile(j)
            together, toxic, expected = np.zeros((3, len(left), len(right)), np.float32)
            for k in np.flatnonzero(np.diff(ends, prepend=0)):
                part = slice(ends[k - 1] if k else 0, ends[k])
                common = left[:, part] @ right[:, part].T
                together += common
                expected += np.float32(share[k // 2]) * common
                if k % 2:
                    toxic += common
            a, b = np.nonzero(np.maximum(toxic, expected) >= LEAST_TOGETHER)
            once = i + a < j + b
            a, b = a[once], b[once]
            counts = np.stack([together[a, b], toxic[a, b], expected[a, b]]).astype(np.float64)
            clear = _surprise(*counts) >= least
            n, hit, guess = counts[:, clear]
            pairs.append(np.column_stack([i + a[clear], j + b[clear]]))
            effects.append(np.log((hit + 0.5) / (n - hit + 0.5)) - np.log((guess + 0.5) / (n - guess + 0.5)))
    return found[np.concatenate(pairs)], np.concatenate(effects)


def _fitted(
    terms: np.ndarray, document: np.ndarray, label: np.ndarray, telling: np.ndarray, paired: tuple[np.ndarray, np.ndarray] | None,
    dims: int, steps: int, rate: float, decay: float, seed: int,
) -> tuple[FactorizationMachine, np.ndarray]:
    """A model of the ``telling`` terms and the ``paired`` ones, and the log-odds it gives the training documents."""
    share = (label.sum() + 1) / (len(label) + 2)
    chosen = np.union1d(telling, paired[0]) if paired else telling
    model = FactorizationMachine(chosen, np.isin(chosen, telling), dims, float(np.log(share / (1 - share))), seed)
    if paired:
        model.lean(*paired, seed)
    inside = np.isin(terms, chosen)
    known = np.searchsorted(chosen, terms[inside])
    ends = np.searchsorted(document[inside], np.arange(len(label) + 1))
    rng, done = np.random.default_rng(seed), 0
    while done < steps and len(label):
        for i in rng.permutation(len(label))[: steps - done]:
            model.step(known[ends[i] : ends[i + 1]], label[i], rate * (1 - done / steps), decay)
            done += 1
    return model, np.array([model.margin(known[a:b]) for a, b in zip(ends[:-1], ends[1:])])


def train(
    docs: DataFrame, labels: DataFrame, dims: int = 4, steps: int = 60_000, rate: float = 0.05, decay: float = 1e-3, seed: int = 1
) -> FactorizationMachine:
    """Learn from the labelled documents that are not held out, one a step, in as many rounds as that takes.

    Without labelled documents every score is one half.
    """
    sets = training_texts(docs, labels, "toxic").mapInArrow(_term_sets, "label int, terms array<int>").toArrow()
    label = sets.column("label").to_numpy()
    terms = sets.column("terms").combine_chunks()
    ends, terms = terms.offsets.to_numpy(), terms.values.to_numpy()
    return learned(terms, np.repeat(np.arange(len(label)), np.diff(ends)), label, dims, steps, rate, decay, seed)


def learned(
    terms: np.ndarray, document: np.ndarray, label: np.ndarray, dims: int, steps: int, rate: float, decay: float, seed: int
) -> FactorizationMachine:
    """First the weights alone, then, with the pairs these leave unexplained, weights and vectors together."""
    telling = telling_terms(terms, label[document].astype(np.float64))
    _, margins = _fitted(terms, document, label, telling, None, 0, steps, rate, decay, seed)
    paired = telling_pairs(terms, document, label, margins)
    return _fitted(terms, document, label, telling, paired, dims, steps, rate, decay, seed)[0]


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the chance of toxicity in ``score_col`` (an existing column of that name is replaced)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])

    def score(batches):
        for part in slices(batches, text_col):
            scores = pa.array(shared.value.scores(part.column(text_col)), pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns, scores], names=[*part.schema.names, score_col])

    return docs.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it was held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
