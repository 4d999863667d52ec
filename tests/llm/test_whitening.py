"""Whitened embeddings against a solver of numpy, and their covariance against the identity."""

import numpy as np
import pytest

from jobtrail.llm.whitening import identity_error, leading_components, learn_whitening, whiten


def symmetric(kind):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((40, 40))
    if kind == "full":
        return base @ base.T
    turn, _ = np.linalg.qr(base)
    values = {"equal": [5.0] * 6 + [1.0] * 34, "close": [5 + k * 1e-9 for k in range(6)] + [1.0] * 34, "thin": [3.0, 2.0] + [0.0] * 38}[kind]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("kind", ["full", "equal", "close", "thin"])
def test_components_solve_the_eigenproblem(kind):
    matrix = symmetric(kind)
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_components(matrix, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-12 * np.trace(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * np.trace(matrix))


@pytest.mark.parametrize("matrix", [np.eye(1) * 4, np.eye(2), np.diag([1.0, 3.0, 2.0]), np.zeros((3, 3))])
def test_small_matrices(matrix):
    values, vectors = leading_components(matrix, len(matrix))
    assert np.allclose(values, np.sort(np.diag(matrix))[::-1])
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)))


SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    data = (draw.standard_normal((500, 12)) * np.arange(1, 13) / 40).astype(np.float32)
    data[100:300] = data[100]
    rows = [(n, v.tolist(), "clash") for n, v in enumerate(data)]
    odd = [(-1, None, ""), (-2, [None] * 12, ""), (-3, [float("nan")] * 12, ""), (-4, [float("inf")] + [0.0] * 11, ""), (-5, [], ""), (-6, [0.5], "")]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    model = learn_whitening(vectors)
    got = {r["vec_id"]: r for r in whiten(vectors, model).collect()}
    assert set(got) == set(range(500))
    x = np.floor(1024 * data.astype(float)).astype(int) + 100_000
    assert [got[n]["deviation"] for n in range(500)] == [sum(int(e) ** 2 for e in row) for row in 500 * x - x.sum(axis=0)]
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ components[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.array([got[n]["whitened"] for n in range(500)])
    assert np.allclose(np.abs(found), np.abs(white), atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:8] / values.sum())
    assert identity_error(vectors, model) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_nothing_to_learn(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert learn_whitening(vectors) is None
    assert whiten(vectors, None).count() == 0


def test_fewer_directions_than_components(spark):
    vectors = spark.createDataFrame([(n, [n / 7, n / 7, 1.0], "") for n in range(9)], SCHEMA)
    model = learn_whitening(vectors)
    assert len(model.explained) == 1 and model.explained[0] == pytest.approx(1)
