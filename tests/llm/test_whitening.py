"""Whitening against a singular value decomposition of all centred rows at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.whitening import principal_axes, whiten, whole_steps

SCHEMA = "vec_id long, v array<double>, x int"                    # x clashes with the operator's own name


def whitened(spark, vectors: list, components: int = 16) -> list:
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], SCHEMA)
    return whiten(df, whole_steps("v"), components).collect()


def test_against_svd(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0] + [0, 7, 0, 0, 0, 2]             # the last entry never varies
    v[:, 4] = v[:, 0]
    v[100:] = v[rng.integers(0, 100, 200)]                                               # copies
    given = [*v.tolist(), None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = whitened(spark, given)
    x = np.floor(64 * v).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    _, singular, axes = np.linalg.svd((n * fit - total) / n, full_matrices=False)
    assert len(rows) == 300 * 4                                                          # four directions vary
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    got = {(r.row.vec_id, r.component): r for r in rows}
    for k in range(4):
        mine = np.array([got[i, k + 1].whitened for i in range(300)])
        want = ((n * x - total) / n) @ axes[k] / (singular[k] / np.sqrt(n))
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-9
        assert got[0, k + 1].explained == pytest.approx(singular[k] ** 2 / (singular**2).sum(), rel=1e-9)
    for i in range(300):
        assert got[i, 1].deviation == sum(int(d) ** 2 for d in n * x[i] - total)


def test_small_components_survive():
    """Variances that differ by 20 orders of magnitude, which a covariance matrix can't hold."""
    rng = np.random.default_rng(2)
    a = np.linalg.qr(rng.normal(size=(500, 5)))[0] * [1, 1e-2, 1e-5, 1e-8, 1e-10]

    def gram_of(factors):
        q = a
        for factor in factors:
            q = np.linalg.solve(factor.T, q.T).T
        return q.T @ q

    singular, axes = principal_axes(gram_of)
    assert np.allclose(singular, [1, 1e-2, 1e-5, 1e-8, 1e-10], rtol=1e-4, atol=0)
    assert np.allclose(np.abs(np.diag(axes)), 1)


def test_nothing_to_whiten(spark):
    assert whitened(spark, []) == [] and whitened(spark, [[1.0, 2.0]] * 3) == [] and whitened(spark, [None, []]) == []
    with pytest.raises(ValueError):
        whitened(spark, [[1.0], [1.0, 2.0]])
    df = spark.createDataFrame([(0, [3e9, 1.0]), (1, [-3e9, 2.0])], "vec_id long, v array<double>")
    assert whiten(df, F.col("v").cast("array<long>")).first().deviation == 3 * 10**9 * 3 * 10**9 * 4 + 1     # beyond 64 bits
