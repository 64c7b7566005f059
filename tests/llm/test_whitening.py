"""Whitened vectors against an eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from sitecost.llm.whitening import OFFSET, whiten

SCHEMA = "vec_id bigint, embedding array<double>, label int, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in vectors], SCHEMA)


def result(spark, vectors, components=8):
    return whiten(table(spark, vectors), components).toPandas()


def compare(got, x):
    """``got`` for complete vectors with grid steps ``x`` and ids 0, 1, ..."""
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(values)[::-1][: got.component.nunique()]
    expected = centred @ directions[:, order] / np.sqrt(values[order])
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected *= np.sign((expected * found).sum(0))
    assert np.abs(expected - found).max() < 1e-7
    assert np.allclose(got.groupby("component").explained.first(), values[order] / values.sum(), rtol=1e-8)
    assert got.identity_error.max() < 1e-8
    sums = [int(s) for s in x.sum(0)]
    deviation = {i: sum((len(x) * int(v) - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(x)}
    assert {i: int(d) for i, d in zip(got.vec_id, got.deviation)} == deviation


def steps(vectors):
    return np.floor(np.array(vectors) * 1024) + OFFSET


def test_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.geomspace(1, 0.02, 12) @ rng.normal(size=(12, 12))).tolist()
    compare(result(spark, enumerate(vectors)), steps(vectors))


def test_nearly_dependent_columns(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2000, 2000, size=(400, 3))
    x = np.hstack([base * 1000, base * 1000 + rng.integers(0, 2, size=(400, 3))])
    vectors = (x / 1024).tolist()
    compare(result(spark, enumerate(vectors), 3), steps(vectors))
    assert result(spark, enumerate(vectors)).identity_error.max() < 1e-4


def test_directions_without_variance_are_no_components(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-500, 500, size=(60, 2))
    vectors = (np.hstack([x, x.sum(1, keepdims=True), np.full((60, 1), 7)]) / 1024).tolist()
    got = result(spark, enumerate(vectors))
    assert set(got.component) == {1, 2}
    compare(got, steps(vectors))
    assert result(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])]).empty


def test_incomplete_vectors_are_dropped_and_repeated_rows_count(spark):
    rows = [(1, [0.1, 0.2]), (1, [0.1, 0.2]), (None, [0.3, -0.2]), (4, None), (5, []), (6, [0.1, None]), (7, [float("nan"), 1.0]), (8, [float("-inf"), 1.0])]
    got = result(spark, rows)
    assert len(got) == 3 and set(got.n) == {3}
    assert result(spark, []).empty
    with pytest.raises(Exception, match="different lengths"):
        result(spark, [(1, [0.1, 0.2]), (2, [0.1])])
