"""Whitening against plain linear algebra, and exact parts against exact sums."""

import numpy as np
import pytest

from tollwatch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def made_up_vectors(count, spread):
    """Normal vectors with the given standard deviation per entry."""
    return np.random.default_rng(3).normal(size=(count, len(spread))) * spread


def table(spark, vectors, odd=()):
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(-1, v, "x") for v in odd], SCHEMA)


def test_equals_linear_algebra(spark):
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    data = table(spark, made_up_vectors(300, [5, 3, 2, 1, 0.5, 0.1]), odd)
    got = whitening.whiten(data).toPandas()
    x = np.floor(1024 * np.stack(data.where("vec_id >= 0").toPandas()["embedding"]).astype(float)).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 300 * 6 and set(got["n"]) == {300}
    assert got["identity_error"].max() < 1e-9
    for component, rows in got.sort_values("vec_id").groupby("component"):
        assert rows["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert np.allclose(abs(rows["whitened"]), abs(white[:, component - 1]), atol=1e-7)
        assert np.allclose(rows["explained"], values[-component] / values.sum(), rtol=1e-9)


def test_equal_variances_still_give_whitened_components(spark):
    """Vectors on the axes: all components have the same variance."""
    axes = np.vstack([np.eye(5), -np.eye(5)])
    got = whitening.whiten(table(spark, axes)).toPandas()
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-12)


def test_huge_entries_stay_exact(spark):
    got = whitening.whiten(table(spark, [[1e12, 0.0], [-1e12, 1.0], [0.0, 2.0]])).toPandas()
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(white.T, bias=True), np.eye(2), atol=1e-9) and got["deviation"].isna().any()


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_nothing_varies(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).count() == 0


def test_polynomial_and_roots():
    matrix = np.diag([7, 7, 2, 0]).astype(object)
    p = 2147483647
    polynomial = [int(c) if c < p // 2 else int(c) - p for c in whitening.polynomial_modulo(matrix, p)]
    assert polynomial == [0, -98, 77, -16, 1]
    assert [whitening.roots_above(polynomial, b) for b in (0, 2, 6, 7)] == [3, 2, 2, 0]
    assert whitening.largest_roots(polynomial, 8, 16) == [(7, 2), (2, 1)]
