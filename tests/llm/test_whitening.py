"""Whitening against numpy's eigenvectors, on made-up vectors."""

import math

import numpy as np
import pytest

from cartwheel.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 7) for i, v in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(300, 12)), np.random.default_rng(2).normal(size=(300, 12)) * 10.0 ** -np.arange(12),
    np.random.default_rng(3).normal(size=(300, 4)) @ np.random.default_rng(4).normal(size=(4, 12)), np.eye(12), np.zeros((12, 12)),
    np.ones((12, 12)), np.diag([3.0] * 6 + [1.0] * 6)], ids=["plain", "graded", "low rank", "ties", "zero", "ones", "two values"])
def test_singular_values_and_directions(matrix):
    values, directions = whitening.principal_directions(np.linalg.qr(matrix, mode="r"), 12)
    top = max(1e-300, np.linalg.norm(matrix, 2) ** 2)
    assert np.allclose(values / top, np.linalg.svd(matrix, compute_uv=False) ** 2 / top, atol=1e-13)
    assert np.allclose(matrix.T @ matrix @ directions / top, directions * values / top, atol=1e-11)
    assert np.allclose(directions.T @ directions, np.eye(12), atol=1e-9)


def test_whitened_vectors_equal_their_projection_on_eigenvectors(spark):
    vectors = np.random.default_rng(5).normal(size=(200, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500 + i, vectors[0].tolist()) for i in range(90)]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [math.nan] + [0.0] * 5), (904, [math.inf] + [0.0] * 5),
           (905, [1.0, 2.0]), (0, vectors[0].tolist())]
    found = whitening.whiten(_table(spark, rows + odd), components=4).toPandas()
    assert len(found) == 4 * (len(rows) + 1)
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - sums / n) @ directions / np.sqrt(values)
    for row in found[found.vec_id < 200].itertuples():
        assert math.isclose(abs(row.whitened), abs(expected[row.vec_id, row.component - 1]), abs_tol=1e-9)
        assert int(row.deviation) == ((n * x[row.vec_id] - sums) ** 2).sum()
        assert math.isclose(row.explained, values[row.component - 1] / values.sum(), rel_tol=1e-9)
    signs = found[found.vec_id < 200].pivot_table(index="vec_id", columns="component", values="whitened").to_numpy() * expected[:, :4]
    assert (np.sign(signs) == np.sign(signs[0])).all()
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9


def test_deviations_beyond_64_bits_are_exact():
    x, n = np.array([[5, 2**39], [7, -3]]), 3_000_000
    sums = np.array([4 * n + 1, 6 * n + 2])
    assert whitening._deviations(x, n, sums) == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]


def test_vectors_without_variance(spark):
    assert whitening.whiten(_table(spark, [])).collect() == []
    for row in whitening.whiten(_table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect():
        assert (row["n"], row["deviation"], row["whitened"], row["explained"], row["identity_error"]) == (1, 0, None, 0, 0)
    flat = whitening.whiten(_table(spark, [(1, [1.0, 2.0]), (2, [2.0, 2.0])])).collect()
    assert sorted((r["component"], r["whitened"] is None) for r in flat) == [(1, False)] * 2 + [(2, True)] * 2
