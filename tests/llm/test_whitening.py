from __future__ import annotations

import numpy as np
import pytest

from chargeflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def _expected(vectors: np.ndarray, fit: np.ndarray, k: int):
    grid, every = np.floor(256.0 * fit.astype(float)), np.floor(256.0 * vectors.astype(float))
    grid = np.unique(grid, axis=0)
    values, columns = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, columns = values[::-1][:k], columns[:, ::-1][:, :k]
    return (every - grid.mean(0)) @ columns / np.sqrt(values), values, len(grid)


def test_equals_a_dense_eigensolver(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, [3, 2, 1.5, 1, 0.7, 0.1], (60, 6)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(None, vectors[0].tolist(), None), (1, vectors[1].tolist(), "again")]
    odd = [(90, None, ""), (91, [1.0, None] * 3, ""), (92, [float("nan")] * 6, ""), (93, [float("inf")] * 6, ""), (94, [1.0], ""), (95, [], "")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    assert len(found) == 4 * len(rows) and set(found.n) == {60}
    wanted, values, _ = _expected(vectors, vectors, 4)
    for k in range(4):
        own = found[(found.component == k + 1) & found.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        sign = np.sign(own.whitened.iloc[0] * wanted[0, k])
        assert np.allclose(own.whitened * sign, wanted[:, k], atol=1e-9)
    assert found.identity_error.max() < 1e-12
    grid = np.floor(256 * vectors).astype(int)
    away = ((60 * grid - grid.sum(0)) ** 2).sum(1)
    assert [int(d) for d in found[found.vec_id == 5].deviation] == [away[5]] * 4


def test_equal_eigenvalues_and_missing_variance(spark):
    corners = [(i, [float(s) if j == i // 2 else 0.0 for j in range(5)], "") for i, s in enumerate([1, -1] * 3)]
    found = whitening.whiten(spark.createDataFrame(corners, SCHEMA)).toPandas()
    assert sorted(set(found.component)) == [1, 2, 3]  # two of five dimensions never vary
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(white.T @ white / 6, np.identity(3), atol=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_without_variance_there_are_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_sums_of_large_entries_do_not_round():
    x = np.array([[2**40 + 1, 3], [-(2**41), 2**33 + 7]])
    wide = x.astype(object)
    assert (whitening.exact_products(x) == wide.T @ wide).all()


def test_polynomial_and_roots(spark):
    matrix = np.diag([7, 7, 3, 0]).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -17, 91, -147, 0]
    assert whitening.largest_roots(polynomial, 4, 18) == [7, 7, 3, 0]
    assert [whitening.roots_above(polynomial, k) for k in (-1, 0, 3, 6, 7)] == [4, 3, 2, 2, 0]
