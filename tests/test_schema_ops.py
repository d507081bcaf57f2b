"""Column and row shaping operators on small frames made in the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from panelcast.sources.sinks import load_dataset, multi_file_scan, write_csv, write_partitioned


def test_csv_round_trip_and_partitioned_sink(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 1.5), (2, "b", None)], "id int, seg string, v double")
    path = write_csv(df, str(tmp_path / "out.csv"))
    back = load_dataset(spark, path, schema="id int, seg string, v double")
    assert sorted(back.collect()) == sorted(df.collect())
    write_partitioned(df, str(tmp_path / "parts"), "seg")
    seg_a = spark.read.parquet(str(tmp_path / "parts")).filter(F.col("seg") == "a")
    assert seg_a.count() == 1
    both = multi_file_scan(spark, {"first": path, "second": path}, schema="id int, seg string, v double")
    assert both.groupBy("source").count().count() == 2
