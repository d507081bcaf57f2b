"""Shared inputs of the jobs: the clean readings and their joins to ride attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.cleaning import clean_readings_frame
from panelcast.sources.tables import read_attractions, read_table

NUMERIC_READING_COLUMNS = ["adjust_capacity", "downtime", "current_wait_time",
                           "time_to_parade_1", "time_to_parade_2", "time_to_night_show"]


def clean(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean readings of ``table_dir/wait_readings``, as a lazy plan (no validation pass)."""
    return clean_readings_frame(read_table(spark, table_dir, "wait_readings"))


def with_ride_attributes(readings: DataFrame, spark: SparkSession, table_dir: str,
                         columns: tuple[str, ...] = ("ride_kind", "is_water_ride")) -> DataFrame:
    """Left-join ride attributes on the canonical ride key.

    The attributes table has one row per ride, so the join never multiplies readings; its side
    is small and adaptive execution broadcasts it once measured.
    """
    attrs = read_attractions(spark, table_dir).select(F.col("ride").alias("_ride"), *columns)
    attrs = attrs.dropDuplicates(["_ride"])
    return readings.join(attrs, readings["ride"] == attrs["_ride"], "left").drop("_ride")
