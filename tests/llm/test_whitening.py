"""Whitened vectors against covariances computed with fractions, and odd vectors."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from fundflow.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame([(n, row, "b") for n, row in enumerate(rows)], "vec_id long, embedding array<float>, component string")


def plain(rows):
    """Whole-number vectors, their exact deviations, and the covariance matrix in fractions."""
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in row] for row in rows]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = [[Fraction(n * v - s, n) for v, s in zip(row, sums)] for row in x]
    covariance = [[float(sum(r[i] * r[j] for r in centred) / n) for j in range(len(sums))] for i in range(len(sums))]
    return [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x], centred, np.array(covariance)


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_components_equal_those_of_exact_covariances(spark, scale):
    rng = random.Random(5)
    rows = []
    for _ in range(200):
        common = rng.gauss(0, 1)
        rows.append([scale * (common * i + rng.gauss(3, 1)) for i in range(6)])
    deviation, centred, covariance = plain(rows)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:4], axes[:, ::-1][:, :4]
    found = whitening.whiten(vectors(spark, rows).repartition(3), most=4).collect()
    assert len(found) == 200 * 4
    white = np.zeros((200, 4))
    for row in found:
        white[row.vec_id, row.component - 1] = row.whitened
        assert row.n == 200
        assert row.deviation == (deviation[row.vec_id] if deviation[row.vec_id] < 1 << 63 else None)
        assert row.explained == pytest.approx(variances[row.component - 1] / np.trace(covariance), rel=1e-9)
        assert row.identity_error < 1e-9
    wanted = np.array([[float(v) for v in row] for row in centred]) @ axes / np.sqrt(variances)
    signs = np.sign((white * wanted).sum(axis=0))
    assert np.allclose(white, wanted * signs, atol=1e-8)


def test_incomplete_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [2.0, 1.0], [0.5, 7.0], [3e38, 1.0]]
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 2.0, 3.0]]
    found = whitening.whiten(vectors(spark, good + odd)).collect()
    assert sorted((row.vec_id, row.component) for row in found) == [(n, c) for n in range(5) for c in (1, 2)]


def test_vectors_without_variance_and_without_rows(spark):
    for rows in ([[1.0, 2.0]], [[1.0, 2.0]] * 3):
        found = whitening.whiten(vectors(spark, rows)).collect()
        assert len(found) == 2 * len(rows)
        assert {(row.whitened, row.explained, row.deviation, row.identity_error) for row in found} == {(0.0, 0.0, 0, 0.0)}
    assert whitening.whiten(vectors(spark, [[1.0]]).limit(0)).count() == 0
    assert whitening.whiten(vectors(spark, [None])).count() == 0
