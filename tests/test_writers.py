"""The jobs' write steps, read back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelcast.plans import covariates, lookup, readings, runs


def test_write_steps(spark, sf001, tmp_path):
    out = str(tmp_path)
    readings.write_clean_readings(spark, sf001, f"{out}/clean")
    assert spark.read.parquet(f"{out}/clean").count() == readings.clean_readings(spark, sf001).count()
    readings.write_null_pattern_segments(spark, sf001, f"{out}/segments")
    segs = {d for d in os.listdir(f"{out}/segments") if d.startswith("segment=")}
    assert segs and segs <= {f"segment={s}" for s in ("ALL_EVENTS", "P1_NIGHT", "NO_EVENTS", "OTHER")}
    wrote = lookup.write_horizon_outputs(spark, sf001, f"{out}/horizon")
    for part, did in wrote.items():
        assert did == os.path.exists(f"{out}/horizon/{part}")
    train, score = covariates.write_feature_table(spark, sf001, f"{out}/features")
    assert spark.read.parquet(train).filter(F.col("label").isNull()).count() == 0
    assert spark.read.parquet(score).filter(F.col("label").isNotNull()).count() == 0
    runs.write_blend(spark, sf001, f"{out}/blend")
    blend = spark.read.option("header", True).csv(f"{out}/blend")
    assert set(blend.columns) == {"observed_at", "attraction", "split_key", "y_pred", "KEY"}
    runs.write_prediction_export(spark, sf001, f"{out}/export")
    exp = spark.read.option("header", True).csv(f"{out}/export")
    assert exp.columns == ["observed_at", "attraction", "y_pred", "KEY"]
    assert exp.select("KEY").distinct().collect()[0].KEY == "Final"
