"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

Covariances come from variances alone: the variance of a sum of two dimensions exceeds the
sum of their variances by twice their covariance.  So the vectors are read once for the
squares of every dimension and of every sum of two, each centred before it is squared.

Entries are first put on a grid of whole numbers, which makes all these sums exact: they do
not depend on the order of rows or on how Spark deals them out, and a large common offset
costs no precision.  Centring is exact too.  Each dimension is centred at the whole number
below its mean, and what remains of the mean, less than one step of the grid, is taken off
the exact sums.  The matrix is then as small as its dimensions squared, and its unit
eigenvectors are found on the driver.

Vectors that are NULL, or hold NULL, NaN or infinite entries, take no part and get no result.  Neither do
vectors of another length than the most frequent one (of equally frequent lengths, the greatest).
Repeated rows all count and all get a result.  Dimensions that do not vary, or only repeat others,
give fewer components.  An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.llm.staging import staged

GRID_STEPS = 64
#: The grid is counted from far below any entry, so that its numbers are positive.
GRID_ORIGIN = 1_000_000
COMPONENTS = 32
#: Sums are passed on in two parts, since they can be longer than a decimal number.
_LOW_BITS = 60
#: Eigenvalues below this share of the greatest one are rounding errors.
_LEAST_SHARE = 1e-12


def on_grid(vector: Column) -> Column:
    """The entries as whole numbers of 1/64, counted from a fixed origin; NULL unless all entries are finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID_STEPS) + GRID_ORIGIN))


def _centred(column: pa.Array, floors: np.ndarray) -> np.ndarray:
    """The batch's vectors less ``floors``, as 64-bit numbers if the squares of sums of two fit, else as Python's."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(floors))
    near = x.size == 0 or max(abs(int(x.max())), abs(int(x.min())), *(abs(int(f)) for f in floors)) < 1 << 61
    if near:
        z = x - floors.astype(np.int64)
        if not z.size or max(abs(int(z.max())), abs(int(z.min()))) < 1 << 22:
            return z
    return x.astype(object) - floors


def pair_squares(z: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of ``(z_i + z_j)²`` for i < j, and of ``z_i²`` on the diagonal."""
    dims = z.shape[1]
    out = np.zeros((dims, dims), object)
    for i in range(dims):
        both = z[:, i:] + z[:, i : i + 1]
        both[:, 0] = z[:, i]
        out[i, i:] = (both * both).sum(axis=0)
    return out


def _square_sums(floors: np.ndarray):
    dims = len(floors)

    def add_up(batches):
        total = np.zeros((dims, dims), object)
        for batch in batches:
            total = total + pair_squares(_centred(batch.column("x"), floors))
        i, j = np.triu_indices(dims)
        sums = total[i, j].tolist()
        parts = [pa.array([s >> _LOW_BITS for s in sums], pa.decimal128(38, 0)), pa.array([s & ((1 << _LOW_BITS) - 1) for s in sums], pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), *parts], names=["i", "j", "high", "low"])

    return add_up


@dataclass
class Whitening:
    """What turns centred vectors into components: ``n`` vectors, their sums, unit eigenvectors in columns and eigenvalues."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance


def covariance(n: int, sums: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from exact sums of squares about the whole number below each mean."""
    rest = [s % n for s in sums]
    # n² times the variance of a dimension, and of a sum of two: whole numbers.
    own = [n * squares[i, i] - rest[i] ** 2 for i in range(len(sums))]
    out = np.zeros((len(sums), len(sums)))
    for (i, j), total in squares.items():
        twice = own[i] * 2 if i == j else n * total - (rest[i] + rest[j]) ** 2 - own[i] - own[j]
        out[i, j] = out[j, i] = float(Fraction(twice, 2 * n * n))
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all ``x`` (whole-number vectors, or NULL) of ``vectors``; None if nothing varies or there is none."""
    lengths = vectors.where("size(x) > 0").groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return None
    n, same = lengths["count"], vectors.where(F.size("x") == lengths["dims"]).select("x")
    summed = same.select(F.posexplode("x").alias("i", "entry")).groupBy("i").agg(F.sum(F.col("entry").cast("decimal(20,0)")).alias("total"))
    sums = [int(r.total) for r in summed.orderBy("i").collect()]
    floors = np.array([s // n for s in sums], object)
    parts = same.mapInArrow(_square_sums(floors), "i int, j int, high decimal(38,0), low decimal(38,0)")
    # One row for each two dimensions, whatever the number of vectors.
    totals = parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    matrix = covariance(n, sums, {(r.i, r.j): (int(r.high) << _LOW_BITS) + int(r.low) for r in totals})
    variances, directions = np.linalg.eigh(matrix)
    variances, directions = variances[::-1], directions[:, ::-1]
    used = min(components, int((variances > _LEAST_SHARE * max(variances[0], 0)).sum()))
    return Whitening(n, sums, directions[:, :used], variances[:used], float(np.trace(matrix))) if used else None


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """The rows of ``vectors`` whose ``x`` fits the model, with their components in ``whitened``.

    ``deviation`` is the squared distance from the mean times n², exact up to 38 digits and NULL beyond.
    """
    dims, made = len(model.sums), ["whitened", "deviation"]
    kept = vectors.where(F.size("x") == dims).select(*[c for c in vectors.columns if c not in made])
    schema = T.StructType([*kept.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))])
    floors, rest = np.array([s // model.n for s in model.sums], object), np.array([s % model.n for s in model.sums], object)
    scaled = model.directions / np.sqrt(model.variances)

    def project(batches):
        for batch in batches:
            z = _centred(batch.column("x"), floors)
            whitened = (z.astype(float) - (rest / model.n).astype(float)) @ scaled
            far = z.size and max(abs(int(z.max())), abs(int(z.min()))) + 1
            exact = z if dims * (far * model.n) ** 2 < 1 << 63 else z.astype(object)
            distance = ((exact * model.n - (rest if exact.dtype == object else rest.astype(np.int64))) ** 2).sum(axis=1)
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(z) + 1, dtype=np.int32) * scaled.shape[1]), pa.array(whitened.ravel()))
            deviation = pa.array([d if d < 10**38 else None for d in distance.tolist()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, listed, deviation], names=[*batch.schema.names, *made])

    return kept.mapInArrow(project, schema)


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance matrix of ``whitened`` is from the identity at most, in any entry."""

    def add_up(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                w = batch.column("whitened").flatten().to_numpy().reshape(batch.num_rows, -1)
                w = np.hstack([np.ones((len(w), 1)), w])
                total = w.T @ w if total is None else total + w.T @ w
        if total is not None:
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "total"])

    parts = whitened.select("whitened").mapInArrow(add_up, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros((max(r.i for r in parts) + 1,) * 2)
    for r in parts:
        sums[r.i, r.j] = r.total
    # The components are centred already; their means are rounding errors.
    means = sums[0, 1:] / sums[0, 0]
    return float(np.abs(sums[1:, 1:] / sums[0, 0] - np.outer(means, means) - np.eye(len(means))).max())


def component_rows(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector (``vec_id``, ``embedding``) and component, with how well the components explain and fit."""
    grid = vectors.select("vec_id", on_grid(F.col("embedding")).alias("x"))
    model = fit(grid, components)
    if model is None:
        none = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], none)
    done = staged(whiten(grid, model).select("vec_id", "whitened", F.col("deviation").try_cast("long").alias("deviation")), "whitened")
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"),
        F.lit(identity_error(done)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The components of every usable vector of the embeddings table."""
    return component_rows(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
