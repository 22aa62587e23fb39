"""Whitened components against numpy and exact whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from faretrail.llm.whitening import component_rows, covariance, pair_squares

ODD = [None, [], [1.0, None, 2.0, 0.0, 0.0], [math.nan] * 5, [1.0, math.inf, 0.0, 0.0, 0.0], [1.0, 2.0]]


def rows_of(spark, vectors, components=32):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(3)
    return component_rows(table, components).collect()


@pytest.mark.parametrize("offset, scale", [(0.0, 1.0), (-30_000.0, 1.0), (0.0, 1e13)])
def test_components_equal_numpy(spark, offset, scale):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * scale + offset).astype(np.float32)
    made[:40] = made[40]
    found = rows_of(spark, [*ODD, *made.tolist()], 4)
    x = [[math.floor(64 * float(c)) + 1_000_000 for c in row] for row in made]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    y = [[n * c - s for c, s in zip(row, sums)] for row in x]
    exact = np.array([[sum(r[i] * r[j] for r in y) / n**3 for i in range(5)] for j in range(5)])
    variances, directions = np.linalg.eigh(exact)
    assert len(found) == 4 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    for r in found:
        row = y[r.vec_id - len(ODD)]
        exact_deviation = sum(c * c for c in row)
        assert r.deviation == (exact_deviation if exact_deviation < 2**63 else None)
        want = np.array(row, float) / n @ directions[:, -r.component] / math.sqrt(variances[-r.component])
        assert abs(abs(r.whitened) - abs(want)) < 1e-7
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum(), rel=1e-9)
    for k in range(1, 5):
        signs = {np.sign(r.whitened * (np.array(y[r.vec_id - len(ODD)], float) @ directions[:, -k])) for r in found if r.component == k}
        assert len(signs - {0.0}) == 1


def test_covariance_from_squares_is_exact():
    z = np.random.default_rng(1).integers(-9, 90, (50, 3))
    squares = pair_squares(z - z.sum(0) // 50)
    got = covariance(50, z.sum(0).tolist(), {(i, j): int(squares[i, j]) for i in range(3) for j in range(i, 3)})
    assert np.allclose(got, np.cov(z.T, bias=True), rtol=1e-13)


def test_tables_without_variance(spark):
    assert rows_of(spark, ODD[:5]) == [] and rows_of(spark, []) == []
    assert rows_of(spark, [[1.0, 2.0]] * 4) == []
    # Two equal dimensions and one that never changes leave one component.
    assert {r.component for r in rows_of(spark, [[float(i), float(i), 7.0] for i in range(9)])} == {1}
