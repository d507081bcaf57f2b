"""Duration texts, untidy table headers and conflicting saved predictions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelcast.functions.duration import duration_minutes
from panelcast.operators.ensemble import align_runs
from panelcast.plans import readings
from panelcast.sources.tables import read_table

MINUTES = {"1:30": 90, "1h 30m": 90, "PT1H30M": 90, "90 mins": 90, "90 minutes": 90, "5400s": 90, "1.5h": 90,
           "00:45:30": 45.5, "2 hours": 120, "2d": 2880, "-5": -5, " 15m ": 15, "30 secs": None, "2 days": None,
           "nan": None, "none": None, "": None, "pt": None, None: None, "1:3": None, "closed": None}


def test_duration_texts(spark):
    df = spark.createDataFrame([(t,) for t in MINUTES], "t string")
    got = {r.t: r.m for r in df.select("t", duration_minutes(F.col("t")).alias("m")).collect()}
    assert got == {k: None if v is None else pytest.approx(v) for k, v in MINUTES.items()}


def test_untidy_headers_are_read_and_colliding_ones_fail(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "wait_readings.parquet"))
    raw.withColumnRenamed("adjust_capacity", " Adjust Capacity").write.parquet(str(tmp_path / "a/wait_readings.parquet"))
    assert read_table(spark, str(tmp_path / "a"), "wait_readings").filter("adjust_capacity is null").count() == 0
    raw.withColumn("downtime_", F.lit(1)).write.parquet(str(tmp_path / "b/wait_readings.parquet"))
    with pytest.raises(ValueError, match="both normalise"):
        readings.clean_readings(spark, str(tmp_path / "b"))
    raw.drop("downtime").write.parquet(str(tmp_path / "c/wait_readings.parquet"))
    with pytest.raises(ValueError, match="lacks the columns"):
        readings.clean_readings(spark, str(tmp_path / "c"))


def test_conflict_at_a_key_that_another_run_lacks(spark):
    rows = [("a", 1, 5.0), ("a", 1, 6.0), ("a", 2, 1.0), ("b", 2, 2.0)]
    runs = spark.createDataFrame(rows, "run_name string, k int, y_pred double")
    with pytest.raises(Exception, match="two different predictions"):
        align_runs(runs, ["a", "b"], ["k"]).collect()
    assert align_runs(runs.filter("k = 2"), ["a", "b"], ["k"]).count() == 1
