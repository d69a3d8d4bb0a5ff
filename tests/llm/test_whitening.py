"""Leading components against a full eigendecomposition, with copies, ties and odd rows."""

import numpy as np
import pytest

from cardlake.llm.spectrum import count_above, leading_eigenpairs
from cardlake.llm.whitening import whiten


def symmetric(values, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    a = q @ np.diag(values) @ q.T
    return (a + a.T) / 2


def test_counts_equal_the_eigenvalues_above_a_shift():
    values = [9.0, 4.0, 4.0, 1.0, 0.0, 0.0, -3.0]
    for shift in (-5, -2, 0.5, 2, 4.5, 10):
        assert count_above(symmetric(values), shift) == sum(v > shift for v in values)
    # Without room for a single pivot on the diagonal.
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [[5.0, 3.0, 2.0, 1.0, 0.5], [7.0, 7.0, 7.0, 1.0, 0.0], [2.0, 2.0 - 1e-12, 1.0, 1.0], [1e9, 1e-3, 0.0], [4.0]])
def test_pairs_solve_the_matrix(values):
    a = symmetric(values)
    found, vectors = leading_eigenpairs(a, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], rtol=0, atol=1e-13 * max(values))
    assert np.abs(a @ vectors.T - vectors.T * found).max() < 1e-13 * max(values)
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-12


def test_whitened_rows_equal_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 6)) * [1, 0.8, 0.6, 0.4, 0.2, 0.1]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[7], "x") for i in range(200)] + [(7, vectors[7], "x"), (None, vectors[8], "x")]
    unusable = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0] * 5]
    table = spark.createDataFrame(rows + [(2000 + i, v, "x") for i, v in enumerate(unusable)], "vec_id long, embedding array<double>, x string")
    out = whiten(table.repartition(5)).collect()

    grid = {i: np.floor(np.array(v) * 256).astype(int) for i, v, _ in rows}
    distinct = np.array(sorted({tuple(x) for x in grid.values()}))
    n, sums = len(distinct), distinct.sum(axis=0)
    spread = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(spread)
    assert len(out) == 4 * len(rows)
    signs = {}
    for r in out:
        x, k = grid[r["vec_id"]], r["component"]
        expected = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        assert abs(abs(r["whitened"]) - abs(expected)) < 1e-9
        if abs(expected) > 1e-6:
            assert signs.setdefault(k, np.sign(r["whitened"] * expected)) == np.sign(r["whitened"] * expected)
        assert r["n"] == n and r["deviation"] == int(((n * x - sums) ** 2).sum())
        assert abs(r["explained"] - values[-k] / np.trace(spread)) < 1e-12 and r["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], schema)).collect()
    assert [(r["vec_id"], r["component"], abs(r["whitened"]), r["explained"]) for r in line] == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
