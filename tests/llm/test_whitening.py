"""Whitening against NumPy's own eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rastergrid.llm.whitening import fit_whitening, whitened


def vectors(spark, rows, kind="double"):
    return spark.createDataFrame([(i, None if r is None else [x if x is None else (int(x) if kind == "long" else float(x)) for x in r])
                                  for i, r in enumerate(rows)], f"vec_id long, embedding array<{kind}>")


def expected(rows, k):
    once = np.unique(np.array(rows, float), axis=0)
    centred = once - once.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(once))
    return once.mean(0), values[::-1][:k], axes[:, ::-1][:, :k], values.sum()


@pytest.mark.parametrize("kind, shift", [("double", 0), ("long", 10_000_000)])
def test_components_are_the_covariance_s_eigenvectors(spark, kind, shift):
    rng = np.random.default_rng(4)
    rows = np.round(rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12)) * 50) + shift
    rows = np.concatenate((rows, np.repeat(rows[:1], 350, 0)))  # copies of one vector count once
    table = vectors(spark, [*rows, None, [1.0] * 5, [None] + [1.0] * 11], kind)
    model = fit_whitening(table, components=5)
    mean, values, axes, whole = expected(rows, 5)
    assert model.n == 700 and model.identity_error < 1e-9
    np.testing.assert_allclose(model.variances, values, rtol=1e-10)
    np.testing.assert_allclose(model.explained, values / whole, rtol=1e-10)
    np.testing.assert_allclose(np.abs((model.axes * axes).sum(0)), 1, rtol=1e-10)
    got = table.select(whitened(spark, F.col("embedding"), model).alias("w")).collect()
    want = (rows - mean) @ model.axes / np.sqrt(values)
    np.testing.assert_allclose([r.w for r in got[:len(rows)]], want, atol=1e-7)
    assert [r.w for r in got[len(rows):]] == [None] * 3


def test_many_dimensions_need_fewer_steps(spark):
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((500, 300)) * 0.5 ** np.minimum(np.arange(300), 12)
    model = fit_whitening(vectors(spark, rows), components=4)
    np.testing.assert_allclose(model.variances, expected(rows, 4)[1], rtol=1e-9)


def test_equal_and_missing_variances(spark):
    # Equal variances in three directions, none in the fourth.
    rows = [s * 3 * np.eye(4)[i] for i in range(3) for s in (1, -1)]
    model = fit_whitening(vectors(spark, rows), components=16)
    np.testing.assert_allclose(model.variances, [3, 3, 3])
    np.testing.assert_allclose(np.abs(model.axes[3]), 0, atol=1e-12)
    assert model.identity_error < 1e-12
    assert fit_whitening(vectors(spark, [[1.0, 2.0]] * 3)).variances.size == 0
    assert fit_whitening(vectors(spark, [None, [float("nan")]])) is None
    assert fit_whitening(vectors(spark, [])) is None
