"""Screening signals and linear models against SQL statements or NumPy brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import linear as L
from panelcast.plans import models as M
from panelcast.plans.common import clean


def _train_pdf(spark, path):
    return clean(spark, path).filter(F.col("wait_time_in_2h").isNotNull()).toPandas()


def test_vif_prune_collinear_example():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=200), rng.normal(size=200)
    x = np.column_stack([a, b, a + b])
    cov = np.cov(x.T, bias=True)
    m = L.Moments(["a", "b", "c"], 200, x.mean(axis=0), cov)
    initial, final, order = L.vif_prune(m)
    assert all(math.isinf(v) for v in initial)
    assert order[0] == 1 and final[0] is None
    assert final[1] is not None and final[1] < 10


def test_linear_and_ridge_brute_force(spark, sf01):
    pdf = clean(spark, sf01).toPandas()
    cols = M.BASE_INPUTS
    train = pdf.dropna(subset=cols + ["wait_time_in_2h"])
    x = train[cols].to_numpy(dtype=float)
    y = train["wait_time_in_2h"].to_numpy(dtype=float)
    a = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    got = M.linear_regression(spark, sf01).toPandas().set_index("reading_id")["y_pred"]
    scored = pdf.dropna(subset=cols).set_index("reading_id")
    want = coef[0] + scored[cols].to_numpy(dtype=float) @ coef[1:]
    assert len(got) == len(scored)
    assert np.allclose(got.loc[scored.index].to_numpy(), want, rtol=1e-7, atol=1e-6)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(3), xc.T @ yc)
    b0 = y.mean() - x.mean(axis=0) @ w
    got_r = M.ridge_regression(spark, sf01).toPandas().set_index("reading_id")["y_pred"]
    assert np.allclose(got_r.loc[scored.index].to_numpy(), b0 + scored[cols].to_numpy(dtype=float) @ w,
                       rtol=1e-7, atol=1e-6)


def test_per_ride_linear_brute_force(spark, sf01):
    pdf = clean(spark, sf01).toPandas()
    cols = M.BASE_INPUTS
    got = M.per_ride_linear(spark, sf01).toPandas().set_index("reading_id")
    expected = {}
    for ride, g in pdf.groupby("ride"):
        t = g.dropna(subset=cols + ["wait_time_in_2h"])
        if len(t) < 20:
            continue
        a = np.column_stack([np.ones(len(t)), t[cols].to_numpy(dtype=float)])
        coef = np.linalg.pinv(a) @ t["wait_time_in_2h"].to_numpy(dtype=float)
        s = g.dropna(subset=cols)
        for rid, row in zip(s["reading_id"], s[cols].to_numpy(dtype=float)):
            expected[rid] = coef[0] + row @ coef[1:]
    assert set(got.index) == set(expected)
    diffs = [abs(got.loc[k, "y_pred"] - v) / max(1.0, abs(v)) for k, v in expected.items()]
    assert max(diffs) < 1e-6
