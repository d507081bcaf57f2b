"""Saved-run jobs against SQL statements, plus brute-force checks of the Q-Q table."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.operators.ensemble import align_runs, inverse_square_weights
from panelcast.plans import runs as R
from tests.oracle import assert_matches

SQL_JOBS = ["align_runs", "blend_saved_runs", "blend_mean", "prediction_export", "prediction_summary",
            "compare_runs", "run_metrics", "best_run_per_ride", "blend_inverse_error", "residual_bins"]


@pytest.mark.parametrize("name", ["align_runs", "run_metrics", "blend_inverse_error"])
def test_run_jobs_odd(spark, odd, name):
    assert_matches(getattr(R, name)(spark, odd), name, odd, rel=1e-6, abs_tol=1e-6)


def test_weights_examples():
    w = inverse_square_weights({"a": 9.0, "b": 10.0}, 8.0)
    assert math.isclose(w["a"], 0.8) and math.isclose(w["b"], 0.2)
    with pytest.raises(ValueError):
        inverse_square_weights({"a": 8.0}, 8.0)


def test_conflicting_predictions_fail(spark):
    t = dt.datetime(2022, 1, 1, 10)
    rows = [("a", t, "x", "Final", 1.0), ("a", t, "x", "Final", 2.0), ("b", t, "x", "Final", 3.0)]
    df = spark.createDataFrame(rows, "run_name string, observed_at timestamp_ntz, attraction string, "
                                     "split_key string, y_pred double")
    with pytest.raises(Exception, match="two different predictions"):
        align_runs(df, ["a", "b"]).collect()
    ok = align_runs(df.filter(F.col("y_pred") != 2.0).union(df.limit(1)), ["a", "b"]).collect()
    assert len(ok) == 1 and ok[0].pred_a == 1.0 and ok[0].pred_b == 3.0


def test_qq_table_brute_force(spark, sf01):
    got = R.qq_table(spark, sf01).orderBy("i").toPandas()
    res = R._residuals(spark, sf01, "boost_fast").toPandas()["residual"].to_numpy()
    r = np.sort(res)
    n = len(r)
    assert list(got["i"]) == list(range(1, n + 1))
    assert np.allclose(got["residual"].to_numpy(), r)
    m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    theo = np.array([statistics.NormalDist().inv_cdf(x) for x in m])
    assert np.allclose(got["theoretical"].to_numpy(), theo, atol=1e-12)
    slope, intercept = np.polyfit(theo, r, 1)
    assert math.isclose(got["slope"][0], slope, rel_tol=1e-9)
    assert math.isclose(got["intercept"][0], intercept, rel_tol=1e-6, abs_tol=1e-9)


def test_a_conflict_in_the_other_split_fails_a_blend(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/forecast_runs.parquet")
    scores = spark.read.parquet(f"{sf001}/run_scores.parquet")
    for split, blend in (("Final", R.blend_saved_runs), ("Validation", R.blend_inverse_error)):
        one = rows.filter(F.col("split_key") == split).limit(1)
        folder = f"{tmp_path}/{split}"
        rows.union(one.withColumn("y_pred", F.col("y_pred") + 1)).write.parquet(f"{folder}/forecast_runs.parquet")
        scores.write.parquet(f"{folder}/run_scores.parquet")
        spark.read.parquet(f"{sf001}/wait_readings.parquet").write.parquet(f"{folder}/wait_readings.parquet")
        with pytest.raises(ValueError, match="two different predictions"):
            blend(spark, folder)
