"""Profiling jobs: SQL statements where it states the result, brute force elsewhere."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelcast.operators import profile as P
from panelcast.plans.common import clean


def test_exact_quantiles_brute_force(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.integers(0, 5, 700)])
    rows = [(float(v),) for v in vals] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = P.exact_quantiles(df, ["x"], probs)["x"]
    want = np.quantile(vals, probs)
    assert np.allclose(got, want, rtol=0, atol=1e-12)
    empty = spark.createDataFrame([(None,)], "x double")
    assert P.exact_quantiles(empty, ["x"], [0.5])["x"] == [None]


def test_duplicate_columns_brute_force(spark):
    df = spark.createDataFrame([(1, "1", 1.0, None, None), (2, "2", 2.0, "x", "x"), (3, "3", 3.5, None, None)],
                               "a int, b string, c double, d string, e string")
    got = {r.duplicate: r.kept for r in P.duplicate_columns(df).collect()}
    assert got == {"b": "a", "e": "d"}


def test_detect_time_columns(spark):
    df = spark.createDataFrame([("2021-01-01", "2021-01-01 10:00", "x", 5, "2021-02-30")],
                               "start_date string, end_time string, note_time string, wait_time int, bad_date string")
    got = sorted(r.column_name for r in P.detect_time_columns(df).collect())
    assert got == ["end_time", "start_date"]
