"""Whitening against numpy's own eigenvectors, and the contour solver on hard matrices."""

from __future__ import annotations

import numpy as np
import pytest

from mercato.llm.contour_eigen import eigenvalues_above, largest_eigenpairs
from mercato.llm.whitening import whiten


def _turned(values):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [
    [5.0], [3, 2, 1, 0.5, 0.1], [1e6, 1, 1e-3, 1e-4, 1e-5], [5, 5 - 1e-9, 3, 2, 2 - 1e-7] + [1] * 20, [4] * 6 + [1] * 10,
])
def test_largest_eigenpairs(values):
    matrix = _turned(values)
    found, vectors = largest_eigenpairs(matrix, 4)
    expected = np.sort(values)[::-1][:4]
    assert np.allclose(found, expected, rtol=1e-8, atol=1e-12 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * max(values))
    middle = (min(values) + max(values)) / 2
    assert eigenvalues_above(matrix, middle) == sum(v > middle for v in values)


def test_matrices_of_low_rank():
    assert [len(x) for x in largest_eigenpairs(np.zeros((3, 3)), 4)] == [0, 0]
    assert len(largest_eigenpairs(np.ones((6, 6)), 4)[0]) == 1


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 1]).astype(np.float32).tolist()
    rows = [(i, v, "made up", "made up") for i, v in enumerate(vectors + vectors[:100] + vectors[:1] * 200)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5, [1.0], [1e30] * 6]
    rows += [(-1, v, None, None) for v in odd]
    df = spark.createDataFrame(rows, "id long, embedding array<float>, n string, given string").repartition(4)
    found = whiten(df).toPandas().sort_values(["id", "component"])
    assert len(found) == 4 * 600 and found["id"].min() == 0 and set(found["given"]) == {"made up"}

    steps = np.floor(256 * np.array([v for _, v, *_ in rows[:600]], float)).astype(int)
    distinct = np.array(sorted(set(map(tuple, steps.tolist()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    assert set(found["n"]) == {n}
    assert [int(d) for d in found["deviation"][::4]] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    covariance = np.cov(distinct.T, bias=True)
    values, turned = np.linalg.eigh(covariance)
    expected = (steps - sums / n) @ turned[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    assert found["identity_error"].max() < 1e-10


def test_tables_without_variance(spark):
    schema = "id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).collect() == []
    assert {r.component for r in whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], schema)).collect()} == {1}
