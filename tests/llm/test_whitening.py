"""Whitening against a plain eigendecomposition and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetlens.llm.whitening import whiten


def expected(rows):
    """Whole steps of the vectors that count, and the mean, covariance and size of the distinct ones."""
    steps = {}
    for place, (_, vector) in enumerate(rows):
        if vector and all(c is not None and math.isfinite(c) and abs(c) < 1e6 for c in vector):
            steps[place] = [math.floor(256 * c) for c in vector]
    fit = sorted({tuple(x) for x in steps.values()})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array(fit, float) - np.array(sums) / n
    return steps, n, sums, centred.T @ centred / n


@pytest.mark.parametrize("scale", [1.0, 900.0])
@pytest.mark.parametrize("dependent", [False, True])
def test_components_equal_an_eigendecomposition(spark, scale, dependent):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0.1] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] * scale
    if dependent:  # whole numbers, so that the columns stay dependent in whole steps
        vectors = np.rint(vectors)
        vectors[:, 4] = vectors[:, 0] + vectors[:, 1]
        vectors[:, 5] = 7
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(1, rows[1][1]), (None, rows[2][1]), (900, None), (901, []), (902, [None] * 6), (903, [math.nan] * 6),
             (904, [math.inf, *[0.0] * 5]), (905, [1.0, None, *[0.0] * 4]), (906, [1e300] * 6)]
    # The further columns clash with names of the result.
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, n string, component int").repartition(5)
    found = whiten(docs).toPandas()
    steps, n, sums, covariance = expected(rows)
    assert len(found) == 4 * len(steps) and set(found.n) == {n}
    values, turned = np.linalg.eigh(covariance)
    for k in range(1, 5):
        mine = found[found.component == k].dropna().drop_duplicates("vec_id").set_index("vec_id")
        e, direction = values[-k], turned[:, -k]
        plain = np.array([(np.array(steps[i]) - np.array(sums) / n) @ direction / math.sqrt(e) for i in mine.index.astype(int)])
        assert min(np.abs(plain - mine.whitened).max(), np.abs(plain + mine.whitened).max()) < 1e-8
        assert np.allclose(mine.explained, e / np.trace(covariance), rtol=1e-9)
        assert [int(d) for d in mine.deviation] == [sum((n * x - s) ** 2 for x, s in zip(steps[i], sums)) for i in mine.index.astype(int)]
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_tables_without_spread_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, []), (2, [])], [(1, [0.5, 0.5])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    two = whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.0, 0.5]), (3, [1.0])], schema)).collect()
    assert [(r.vec_id, r.component, r.n, int(r.deviation), round(abs(r.whitened), 9)) for r in two] == [(1, 1, 2, 16384, 1.0), (2, 1, 2, 16384, 1.0)]


def test_large_tables_keep_exact_deviations():
    from fleetlens.llm.whitening import Whitening

    model = Whitening(3_000_000_000, np.array([5, -10 ** 12]), np.eye(2), np.ones(2), 2.0)
    assert [int(d.as_py()) for d in model.deviations(np.array([[200, -300]]))] == [(600_000_000_000 - 5) ** 2 + (-900_000_000_000 + 10 ** 12) ** 2]
