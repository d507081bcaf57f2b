"""Fitted cleaning and encoding jobs: SQL statements, laws and tolerances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import transforms as T
from panelcast.plans import encoding as E
from panelcast.plans.common import clean
from tests.oracle import assert_matches

SQL_JOBS = ["impute_median_mode", "impute_mean_weather", "replace_outliers_iqr", "group_rare_labels",
            "label_encode", "standard_scale", "robust_scale"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_encoding_sql(spark, sf01, name):
    assert_matches(getattr(E, name)(spark, sf01), name, sf01, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("name", ["impute_median_mode", "label_encode", "replace_outliers_iqr"])
def test_encoding_sql_odd(spark, odd, name):
    assert_matches(getattr(E, name)(spark, odd), name, odd, rel=1e-9, abs_tol=1e-9)


def test_outliers_examples(spark):
    df = spark.createDataFrame([(float(v), float(w)) for v, w in zip([1, 2, 3, 4, 100], [0, 0, 0, 0, 2])],
                               "a double, b double")
    out = T.replace_outliers(df, T.fit_iqr_fences(df, ["a", "b"])).collect()
    assert [r.a for r in out] == [1, 2, 3, 4, 3]
    assert [r.b for r in out] == [0, 0, 0, 0, 0]


def test_scale_examples(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    s = [r.x for r in T.standard_scale(df, T.fit_moments(df, ["x"], True)).collect()]
    p = [r.x for r in T.standard_scale(df, T.fit_moments(df, ["x"], False)).collect()]
    assert np.allclose(sorted(s), [-math.sqrt(0.5), math.sqrt(0.5)])
    assert np.allclose(sorted(p), [-1, 1])


def test_gaussian_fill_tolerances(spark, sf01):
    a = E.impute_gaussian(spark, sf01, seed=3)
    b = E.impute_gaussian(spark, sf01, seed=3).repartition(5)
    assert a.join(b, "reading_id").filter(
        ~a["time_to_parade_1"].eqNullSafe(b["time_to_parade_1"])).count() == 0
    c = clean(spark, sf01)
    for col in ["time_to_parade_1", "time_to_parade_2", "time_to_night_show"]:
        m, s = c.agg(F.avg(col), F.stddev_samp(col)).first()
        filled = a.join(c.filter(F.col(col).isNull()).select("reading_id"), "reading_id").select(a[col].alias("v"))
        fm, fs, n = filled.agg(F.avg("v"), F.stddev_samp("v"), F.count("v")).first()
        assert n >= 100
        assert abs(fm - m) <= 4 * s / math.sqrt(n)
        assert abs(fs - s) <= 0.1 * s
        assert a.filter(F.col(col).isNull()).count() == 0


def test_weather_pca_laws(spark, sf01):
    pc = E.weather_pca(spark, sf01).toPandas()[["pc1", "pc2", "pc3"]].to_numpy()
    assert np.allclose(pc.mean(axis=0), 0, atol=1e-6)
    cov = np.cov(pc.T)
    assert abs(cov[0, 1]) < 1e-6 * cov[0, 0] and abs(cov[0, 2]) < 1e-6 * cov[0, 0]
    assert cov[0, 0] >= cov[1, 1] >= cov[2, 2]


def test_one_hot_kind_follows_training_vocabulary(spark, sf01):
    from panelcast.plans.common import with_ride_attributes
    got = E.one_hot_kind(spark, sf01)
    df = with_ride_attributes(clean(spark, sf01), spark, sf01, ("ride_kind",))
    train_kinds = sorted(r[0] for r in df.filter(F.col("wait_time_in_2h").isNotNull())
                         .select("ride_kind").dropna().distinct().collect())
    assert got.columns == ["reading_id"] + [f"kind_{k}" for k in train_kinds]
    j = got.join(df.select("reading_id", "ride_kind"), "reading_id")
    for k in train_kinds:
        assert j.filter((F.col(f"kind_{k}") == 1) != F.coalesce(F.col("ride_kind") == k, F.lit(False))).count() == 0
    row_sums = j.select(sum(F.col(f"kind_{k}") for k in train_kinds).alias("s")).distinct().collect()
    assert {r.s for r in row_sums} <= {0, 1}


def test_preprocessor_fits_on_training_rows_only(spark):
    train = spark.createDataFrame([(1, 1.0, "a", 10.0), (2, None, "a", 11.0), (3, 3.0, "b", 12.0), (4, 5.0, None, 13.0)],
                                  "id long, x double, kind string, y double")
    state = T.fit_preprocessor(train, "y", keys=["id"], rare_min_freq=0.3)
    assert state.numeric == ["x"] and state.categorical == ["kind"]
    assert state.medians["x"] == 3.0 and state.modes["kind"] == "a"
    score = spark.createDataFrame([(9, None, "zzz", None)], "id long, x double, kind string, y double")
    row = T.apply_preprocessor(score, state, keep=["id"]).first().asDict()
    assert row["x"] == 0.0  # median fill, then centred on the median
    assert row["kind__RARE"] == 1 and row["kind__a"] == 0
    again = T.fit_preprocessor(train.union(score.withColumn("x", F.lit(100.0))).filter("y is not null"), "y",
                               keys=["id"], rare_min_freq=0.3)
    assert again.medians == state.medians
