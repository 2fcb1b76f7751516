import numpy as np
import pytest

from cartlens.llm.whitening import whiten

SCHEMA = "id long, x array<double>, place string, `row` string, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "p", "r", "w") for i, v in enumerate(vectors)], SCHEMA)


def test_same_as_local_whitening(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 5)) @ random.normal(size=(5, 5)) + 1e5
    fit = whiten(table(spark, vectors.tolist()), "x", components=3)
    got = {r.id: r.whitened for r in fit.rows.collect()}
    centred = vectors - vectors.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(vectors))
    expected = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :3]
    found = np.array([got[i] for i in range(len(vectors))])
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found * signs, expected, atol=1e-6)
    assert np.allclose(fit.variances, variances[::-1][:3]) and fit.total_variance == pytest.approx(variances.sum())
    assert fit.n == 3000 and fit.identity_error < 1e-6
    assert fit.rows.columns == ["id", "x", "place", "row", "whitened"]


def test_unusable_and_short_vectors(spark):
    rows = [[1.0, 2.0], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [3.0], [1.0, 2.0], [0.0, 7.0]]
    fit = whiten(table(spark, rows), "x")
    found = {r.id: r.whitened for r in fit.rows.collect()}
    assert set(found) == {0, 5, 6, 7} and found[0] == found[6]
    assert fit.sums == [5.0, 11.0]
    values = np.array([*found.values()])
    assert np.allclose(values.T @ values / 4, np.eye(2))


@pytest.mark.parametrize("rows", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_varies(spark, rows):
    fit = whiten(table(spark, rows), "x")
    assert [r.whitened for r in fit.rows.collect()] == [[] for r in rows if r is not None]
    assert fit.n == len([r for r in rows if r is not None]) and len(fit.variances) == 0


def test_fewer_directions_than_entries(spark):
    fit = whiten(table(spark, [[float(i), 2.0 * i, 5.0] for i in range(10)]), "x", components=3)
    assert all(len(r.whitened) == 1 for r in fit.rows.collect())
