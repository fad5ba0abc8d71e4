"""Whitening against NumPy's own decomposition of the covariance."""

import numpy as np
import pytest

from pantry.llm.whitening import fit_whitening, spectral_split, whiten

RNG = np.random.RandomState(5)
TURN = np.linalg.qr(RNG.randn(12, 12))[0]


@pytest.mark.parametrize("values", [
    [5.0], [3, 3, 3, 1, 1, 0], [1] * 5, [0] * 4, [0.0, 0, 0, 7], list(range(1, 13)), [10.0 ** -i for i in range(12)], [-3, -1, 0, 2]])
def test_split_rebuilds_the_matrix(values):
    """Single, repeated, zero, negative and very unlike eigenvalues."""
    basis = np.linalg.qr(TURN[:len(values), :len(values)])[0]
    a = basis @ np.diag(np.array(values, float)) @ basis.T
    a = (a + a.T) / 2
    found, vectors = spectral_split(a)
    assert np.allclose(np.sort(found), np.sort(values), atol=1e-14 * max(1, np.abs(values).max()))
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-14)
    assert np.allclose(vectors * found @ vectors.T, a, atol=1e-13 * max(1, np.abs(values).max()))


@pytest.mark.parametrize("kind", ["long", "double"])
def test_whitened_vectors(spark, kind):
    x = np.rint(RNG.randn(400, 6) @ np.diag([9, 7, 5, 4, 3, 2]) * 10 + 1_000_000)
    number = int if kind == "long" else float
    rows = [(i, [number(c) for c in v], "own") for i, v in enumerate(x)]
    odd = [(1000, None, "own"), (1001, [], "own"), (1002, [None] * 6, "own")]
    odd += [] if kind == "long" else [(1003, [float("nan")] * 6, "own"), (1004, [float("inf")] * 6, "own")]
    table = spark.createDataFrame(rows + odd, f"vec_id long, embedding array<{kind}>, whitened string").repartition(7)
    model = fit_whitening(table, components=4)
    got = {r["vec_id"]: r["whitened"] for r in whiten(table, model).collect()}
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted(got) == list(range(400)) and model.n == 400
    assert np.allclose(np.abs([got[i] for i in range(400)]), np.abs(expected), atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum()) and model.identity_error < 1e-10


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[1, 2], [1, 2]]])
def test_nothing_varies(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<long>")
    model = fit_whitening(table)
    assert model.n == len(vectors) and [r["whitened"] for r in whiten(table, model).collect()] == [[]] * len(vectors)


def test_a_repeated_row_counts_each_time(spark):
    table = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (1, [0, 0]), (2, [4, 0])], "vec_id long, embedding array<long>")
    model = fit_whitening(table)
    assert model.sums.tolist() == [4, 0] and np.allclose(model.variances, [3.0]) and whiten(table, model).count() == 4
