"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from gaugeqc.llm.whitening import fit_whitening, leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("size,count,seed", [(300, 5, 1), (300, 16, 2), (40, 16, 3), (3, 16, 4), (1, 1, 5)])
def test_eigenvectors_of_matrices_known_by_products_alone(size, count, seed):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(2 * size, size)) * np.geomspace(1, 0.05, size) @ np.linalg.qr(rng.normal(size=(size, size)))[0]
    matrix = rows.T @ rows
    values, vectors = leading_eigenvectors(lambda columns: matrix @ columns, size, count)
    expected, exact = np.linalg.eigh(matrix)
    count = min(count, size)
    assert np.allclose(values, expected[::-1][:count], rtol=1e-12)
    assert np.abs(np.abs((vectors * exact[:, ::-1][:, :count]).sum(axis=0)) - 1).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]


def test_equal_and_zero_eigenvalues():
    matrix = np.diag([3.0, 3, 3, 1, 0, 0, 0, 0, 0, 0])
    values, vectors = leading_eigenvectors(lambda columns: matrix @ columns, 10, 6)
    assert np.allclose(values, [3, 3, 3, 1, 0, 0], atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-13)
    assert leading_eigenvectors(lambda columns: 0 * columns, 10, 6)[0].tolist() == [0] * 6


def test_whitened_values(spark, folder):
    rng = np.random.default_rng(1)
    rows = np.vstack([rng.normal(size=(500, 20)) * np.linspace(2, 0.2, 20) + 3] * 2)
    odd = [(5000, None), (5001, [None] * 20), (5002, [float("nan")] * 20), (5003, [float("inf")] * 20), (5004, []), (5005, [1.0]), (5006, [1e300] * 20)]
    table = spark.createDataFrame([(i % 900, row.tolist()) for i, row in enumerate(rows)] + odd, SCHEMA).repartition(4)
    got = whiten(table, fit_whitening(table, folder, 6)).toPandas()
    assert len(got) == 6 * len(rows) and got.vec_id.max() == 899
    x = np.floor(rows[:500] * 64).astype(np.int64)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert (got.n == 500).all() and (got.identity_error < 1e-12).all()
    one = got[got.vec_id == 500 - 100].sort_values("component")  # stands once
    assert np.allclose(np.abs(one.whitened), np.abs((x[400] - x.mean(axis=0)) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])), atol=1e-10)
    assert np.allclose(one.explained, values[::-1][:6] / np.trace(covariance))
    assert set(one.deviation) == {int(((500 * x[400] - x.sum(axis=0)) ** 2).sum())}


def test_tables_without_variance(spark, folder, tmp_path):
    empty = spark.createDataFrame([(1, None)], SCHEMA)
    assert whiten(empty, fit_whitening(empty, folder)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)
    assert whiten(same, fit_whitening(same, str(tmp_path / "same"))).count() == 0
