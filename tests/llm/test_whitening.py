"""Whitened embeddings against numpy's own eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest

from landline.llm.whitening import count_above, slice_eigenpairs, spectrum_slices, tridiagonal, whiten
from landline.tables import read_table


def symmetric(values, seed=1):
    axes, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (axes * values) @ axes.T


@pytest.mark.parametrize("values", [
    np.arange(1, 41.0), np.repeat([5.0, 3.0, 1e-3], 13), np.geomspace(1e-9, 1e6, 30), np.array([7.0]), np.array([4.0, 0.0, 0.0]),
    np.concatenate([3 + 1e-7 * np.arange(20), np.zeros(5)]),
], ids=["even", "repeated", "steep", "single", "singular", "clustered"])
def test_slices_hold_every_component(values):
    matrix = symmetric(np.asarray(values, float))
    diagonal, beside = tridiagonal(matrix)
    for shift in (0.5, 2.9, 4.5):
        assert count_above(diagonal, beside, shift) == (values > shift).sum()
    slices = spectrum_slices(matrix, 12)
    found = np.concatenate([slice_eigenpairs(matrix, *s)[0] for s in slices])
    best = np.sort(values[values > 1e-12 * values.max()])[::-1][:12]
    assert np.allclose(np.sort(found)[::-1][: len(best)], best, rtol=1e-9, atol=1e-12 * values.max())
    for low, high, count in slices:
        inside, vectors = slice_eigenpairs(matrix, low, high, count)
        assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * inside, atol=1e-11 * values.max())


def expected(vectors):
    x = np.floor(64 * np.asarray(vectors, float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    z = (n * x - sums) / n
    values, axes = np.linalg.eigh(z.T @ z / n)
    return x, n, sums, z, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whitening_matches_dense_eigenvectors(spark, data_root, scale):
    table = read_table(spark, f"{data_root}/{scale}", "embeddings")
    kept = {r.vec_id: r.embedding for r in table.collect() if r.embedding is not None and np.isfinite(np.array(r.embedding, float)).all()}
    x, n, sums, z, values, axes = expected(list(kept.values()))
    place = {i: k for k, i in enumerate(kept)}
    rows = whiten(table).collect()
    assert len(rows) == 32 * len(kept)
    white = np.empty((len(kept), 32))
    for r in rows:
        white[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and 0 <= r.identity_error < 1e-9
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[place[r.vec_id]], sums)) or r.component > 1
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
    other = z @ axes[:, :32] / np.sqrt(values[:32])
    assert np.allclose(white * np.sign((white * other).sum(axis=0)), other, atol=1e-6)


def test_unusable_and_equal_vectors(spark):
    def table(rows):
        return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id int, embedding array<float>, n int")

    odd = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, []), (6, [1.0, 2.0, 3.0])]
    rows = whiten(table([*odd, (7, [0.0, 1.0]), (8, [2.0, 1.0]), (None, [1.0, 1.0]), (8, [2.0, 1.0])])).collect()
    assert sorted((r.vec_id or 0, r.component) for r in rows) == [(0, 1), (7, 1), (8, 1), (8, 1)]
    assert whiten(table(odd[:5])).collect() == [] and whiten(table([])).collect() == []
    assert whiten(table([(1, [3.0, 4.0]), (2, [3.0, 4.0])])).collect() == []
