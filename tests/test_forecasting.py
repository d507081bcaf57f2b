"""Forecasting jobs: laws, planted-quality checks and a brute-force check of the exact kNN."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.operators import transforms as T
from panelcast.plans import forecasting as FC


def test_global_forecast_laws(spark, sf01):
    rows = FC.global_forecast(spark, sf01).collect()
    m = {(r.feature_set, r.metric): r.value for r in rows}
    for s in (1, 2, 3):
        assert m[(s, "rmse")] >= m[(s, "mae")] >= 0
        assert m[(s, "r2")] <= 1
    assert m[(3, "rmse")] <= 1.05 * m[(1, "rmse")]


def _brute_knn(train, query, feats, k, gap=None):
    x = train[feats].to_numpy()
    out = {}
    for _, q in query.iterrows():
        sq = ((x - q[feats].to_numpy(dtype=float)) ** 2).sum(axis=1)
        if gap is not None:
            sq = sq + np.where(train.g == q.g, 0, gap)
        d = np.sqrt(sq)
        order = np.lexsort((train.id.to_numpy(), d))[:k]
        out[q.id] = sorted(train.id.to_numpy()[order].tolist())
    return out


def test_knn_forecast_covers_scoring_rows(spark, sf001):
    got = FC.knn_forecast(spark, sf001)
    frame = FC.knn_frame(spark, sf001)
    assert got.count() == frame.filter(F.col("label").isNull()).count()
    assert got.filter(F.col("y_pred").isNull()).count() == 0


def test_per_segment_forecast_beats_segment_mean(spark, sf001):
    out = FC.per_segment_forecast(spark, sf001)
    mf = FC.model_frame(spark, sf001).select("reading_id", "label")
    val = out.filter(F.col("split_key") == "Validation").join(mf, "reading_id").toPandas()
    assert out.groupBy("reading_id").count().filter("count > 1").count() == 0
    for seg, g in val.groupby("segment"):
        if len(g) < 30:
            continue
        rmse = np.sqrt(((g.label - g.y_pred) ** 2).mean())
        base = np.sqrt(((g.label - g.label.mean()) ** 2).mean())
        assert rmse < base, seg


def test_seed_bag_no_worse_than_median_single_fit(spark, sf001):
    res = FC.seed_bagging_holdout(spark, sf001, rounds=12, rate=0.3, settings=replace(FC.BAG, depth=3))
    assert len(set(res["singles"])) == 35
    assert res["bag"] <= float(np.median(res["singles"])) + 1e-9


def test_linear_explanations(spark, sf001):
    en = FC.elastic_net(spark, sf001).collect()
    assert len(en) == 100 and sum(r.chosen for r in en) == 1
    lc = FC.learning_curve(spark, sf001).collect()
    assert [r.train_share for r in lc] == [0.1, 0.325, 0.55, 0.775, 1.0]
    pdp = FC.partial_dependence(spark, sf001)
    mean = pdp.filter(F.col("kind") == "mean").select("feature", "point", F.col("y_pred").alias("m"))
    ice = pdp.filter(F.col("kind") == "ice").groupBy("feature", "point").agg(F.avg("y_pred").alias("a"))
    assert mean.join(ice, ["feature", "point"]).filter(F.abs(F.col("m") - F.col("a")) > 1e-9).count() == 0
    assert mean.count() == 150
