import numpy as np
import pytest

from quayside.llm.whitening import deviations, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def whitened_by_numpy(vectors: np.ndarray, count: int):
    x = np.floor(1024 * vectors.astype(float)) + 100_000
    centred = x - x.mean(0)
    covariance = centred.T @ centred / len(x)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return centred @ axes / np.sqrt(values), values / np.trace(covariance)


@pytest.mark.parametrize("size", [5, 48])
def test_whitened_vectors_against_a_full_decomposition(spark, size):
    random = np.random.default_rng(size)
    vectors = (random.standard_normal((400, size)) * np.linspace(1, 0.5, size)).astype("float32")
    # Odd rows: missing, empty, of another length, and with entries that are no numbers.
    odd = [None, [], [1.0], [None] * size, [float("nan")] * size, [1.0] * (size - 1) + [float("-inf")], [3e38] * size]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)] + [(1000 + n, v, "x") for n, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()
    count = min(size, 8)
    assert len(got) == 400 * count and set(got.n) == {400} and got.identity_error.max() < 1e-12
    expected, explained = whitened_by_numpy(vectors, count)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * expected).sum(0))
    assert np.abs(table * signs - expected).max() < 1e-9
    assert np.allclose(got[got.vec_id == 7].explained, explained, rtol=1e-12)
    x = [[int(v) + 100_000 for v in np.floor(1024 * row.astype(float))] for row in vectors]
    sums = [sum(column) for column in zip(*x)]
    exact = {n: sum((400 * v - s) ** 2 for v, s in zip(row, sums)) for n, row in enumerate(x)}
    assert all(exact[i] == d for i, d in zip(got.vec_id, got.deviation))


def test_tables_without_variance_or_rows(spark):
    same = [(n, [0.5, 1.0, 2.0], "x") for n in range(6)]
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    line = [(n % 3, [float(n), 1.0, 2.0 * n], "x") for n in range(6)]
    assert [r.component for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()] == [1] * 6


def test_equal_eigenvalues_end_the_iteration():
    matrix = np.diag([3.0, 2.0, 2.0] + [1.0] * 37)
    values, axes = leading_eigenpairs(lambda basis: matrix @ basis, 40, 4)
    assert np.allclose(values, [3, 2, 2, 1]) and np.allclose(axes.T @ axes, np.eye(4))


def test_deviations_beyond_64_bits():
    y, rest, n = np.array([[2**40, -5]]), np.array([3, 4]), 10**9
    assert deviations(y, rest, n) == [str((n * 2**40 - 3) ** 2 + (n * -5 - 4) ** 2)]
