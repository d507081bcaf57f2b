"""Declared schemas and readers for the panel tables.

Readers take the folder that holds the tables (one Parquet dataset per table) and return the declared
columns and types, whatever the spelling of the file's headers.
Column pruning and filter pushdown reach the Parquet scan because every reader is a plain
``spark.read`` followed by lazy projections.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.names import normalize_columns

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("attraction", T.StringType()),
    T.StructField("adjust_capacity", T.DoubleType()),
    T.StructField("downtime", T.IntegerType()),
    T.StructField("current_wait_time", T.IntegerType()),
    T.StructField("posted_wait", T.StringType()),
    T.StructField("time_to_parade_1", T.DoubleType()),
    T.StructField("time_to_parade_2", T.DoubleType()),
    T.StructField("time_to_night_show", T.DoubleType()),
    T.StructField("status_note", T.StringType()),
    T.StructField("wait_time_in_2h", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

ATTRACTIONS_SCHEMA = T.StructType([
    T.StructField("attraction", T.StringType()),
    T.StructField("park_code", T.StringType()),
    T.StructField("ride_kind", T.StringType()),
    T.StructField("is_water_ride", T.BooleanType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("design_capacity", T.IntegerType()),
])

WEATHER_MEASURES = ["temp", "dew_point", "feels_like", "pressure", "humidity", "wind_speed",
                    "rain_1h", "snow_1h", "clouds_all"]

WEATHER_SCHEMA = T.StructType(
    [T.StructField("observed_at", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES])

HOLIDAY_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("calendar", T.StringType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

FORECAST_RUNS_SCHEMA = T.StructType([
    T.StructField("run_name", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("attraction", T.StringType()),
    T.StructField("split_key", T.StringType()),
    T.StructField("y_pred", T.DoubleType()),
])

RUN_SCORES_SCHEMA = T.StructType([
    T.StructField("run_name", T.StringType()),
    T.StructField("reported_rmse", T.DoubleType()),
    T.StructField("submitted_on", T.DateType()),
    T.StructField("comment", T.StringType()),
])

SCHEMAS = {
    "wait_readings": READINGS_SCHEMA,
    "attractions": ATTRACTIONS_SCHEMA,
    "weather_hourly": WEATHER_SCHEMA,
    "holiday_calendar": HOLIDAY_SCHEMA,
    "forecast_runs": FORECAST_RUNS_SCHEMA,
    "run_scores": RUN_SCORES_SCHEMA,
}


def table_path(table_dir: str, name: str) -> str:
    """Path of one table's Parquet dataset inside ``table_dir``."""
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one of the panel tables as its declared schema.

    The file's own column names are normalised first. Two columns with one name, or a declared column
    that is missing, is an error; further columns are left out.
    """
    found = normalize_columns(spark.read.parquet(table_path(table_dir, name)))
    missing = [f.name for f in SCHEMAS[name] if f.name not in found.columns]
    if missing:
        raise ValueError(f"table {name} lacks the columns {missing}")
    return found.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])


def nan_to_null(c: Column) -> Column:
    """NaN is the missing marker of the files; in the tables it is SQL NULL."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    return df.select([
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in df.schema.fields])


def read_weather(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly weather with NaN measures turned into NULL."""
    return nans_to_nulls(read_table(spark, table_dir, "weather_hourly"))


def ride_key(c: Column) -> Column:
    """Canonical ride key: outer white space trimmed and lower-cased; inner text kept as is."""
    return F.lower(F.btrim(c, F.lit(" \t\n\x0b\f\r")))


def read_attractions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ride attributes keyed by the canonical ride key ``ride``."""
    return read_table(spark, table_dir, "attractions").withColumn("ride", ride_key(F.col("attraction")))


def read_forecast_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saved predictions of earlier model runs."""
    return nans_to_nulls(read_table(spark, table_dir, "forecast_runs"))
