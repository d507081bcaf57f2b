"""Jobs over the clean reading table: the cleaner itself, slices, counts and per-row encodings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.functions.duration import duration_minutes
from panelcast.functions.events import (flag, load_ratio, nearest_event, null_pattern_segment,
                                        time_to_next_event, within)
from panelcast.operators.cleaning import COUNTDOWNS, LABEL, validate_label
from panelcast.plans.common import clean, with_ride_attributes
from panelcast.sources.sinks import multi_file_scan, write_parquet, write_partitioned
from panelcast.sources.tables import READINGS_SCHEMA, nans_to_nulls, ride_key


def clean_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean reading table: declared schema, normalised names, NaN as NULL, re-sends and
    superseded corrections dropped (latest ingestion per ride and time wins).

    Fails before returning anything when the label column is absent, all null or constant.
    """
    df = clean(spark, table_dir)
    validate_label(df, LABEL)
    return df


def write_clean_readings(spark: SparkSession, table_dir: str, out_path: str) -> str:
    """Validate, then write the clean table, replacing any earlier output."""
    return write_parquet(clean_readings(spark, table_dir), out_path)


def ride_value_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean readings per ride and their share of all clean readings.

    One partial aggregation per ride; the total is a window over the per-ride counts (one row
    per ride), not over the readings.
    """
    counts = clean(spark, table_dir).groupBy("ride").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("ride", "n", (F.col("n") / total).alias("share"))


def entities_with_enough_rows(spark: SparkSession, table_dir: str, min_rows: int = 20) -> DataFrame:
    """Rides with at least ``min_rows`` labelled clean readings."""
    df = clean(spark, table_dir).filter(F.col(LABEL).isNotNull())
    return df.groupBy("ride").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_rows)


def ride_day_slice(spark: SparkSession, table_dir: str, ride: str = "Thunder Lagoon Rapids",
                   day: str | dt.date = "2021-07-15") -> DataFrame:
    """Clean readings of one ride on one calendar date, in time order.

    The date becomes a half-open time range on ``observed_at``, which Parquet can push down.
    """
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    lo = dt.datetime.combine(d, dt.time())
    hi = lo + dt.timedelta(days=1)
    df = clean(spark, table_dir)
    df = df.filter((F.col("observed_at") >= F.lit(lo).cast("timestamp_ntz"))
                   & (F.col("observed_at") < F.lit(hi).cast("timestamp_ntz"))
                   & (F.col("ride") == ride_key(F.lit(ride))))
    return df.select("reading_id", "observed_at", "ride", "current_wait_time").orderBy("observed_at", "reading_id")


def first_readings(spark: SparkSession, table_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean readings by time, then ride, then id (a top-n, not a full sort)."""
    df = clean(spark, table_dir).select("reading_id", "observed_at", "ride")
    return df.orderBy(F.col("observed_at").asc_nulls_last(), F.col("ride").asc_nulls_last(),
                      F.col("reading_id").asc_nulls_last()).limit(n)


def complete_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Null count of every clean-reading column in one pass, and whether the column is kept."""
    df = clean(spark, table_dir)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    long = counts.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, nulls)")
    return long.withColumn("nulls", F.col("nulls").cast("bigint")).withColumn("kept", F.col("nulls") == 0)


def null_pattern_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Segment of each clean reading by which event countdowns are present."""
    df = clean(spark, table_dir)
    seg = null_pattern_segment(*[F.col(c) for c in COUNTDOWNS])
    return df.select("reading_id", "ride", "observed_at", seg.alias("segment"))


def write_null_pattern_segments(spark: SparkSession, table_dir: str, out_path: str) -> str:
    """One output folder per segment (``segment=...``)."""
    return write_partitioned(null_pattern_segments(spark, table_dir), out_path, "segment")


def posted_wait_minutes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The scraped posted-wait text of each clean reading, cleaned into minutes."""
    df = clean(spark, table_dir)
    return df.select("reading_id", "posted_wait", duration_minutes(F.col("posted_wait")).alias("minutes"))


def calendar_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calendar parts, cyclical encodings, season code and month flags of each reading's time."""
    df = clean(spark, table_dir)
    cols = calendar_columns(F.col("observed_at"))
    return df.select("reading_id", *[c.alias(name) for name, c in cols.items()])


def event_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Countdown summaries, proximity flags, downtime and water-ride flags and the load ratio."""
    df = with_ride_attributes(clean(spark, table_dir), spark, table_dir, ("is_water_ride",))
    cds = [F.col(c) for c in COUNTDOWNS]
    near = nearest_event(*cds)
    return df.select(
        "reading_id",
        time_to_next_event(*cds).alias("time_to_next_event"),
        near.alias("nearest_event"),
        within(near, 60).alias("within_60"),
        within(near, 120).alias("within_120"),
        flag(F.col("downtime") > 0).alias("has_downtime"),
        flag(F.col("is_water_ride")).alias("is_water"),
        load_ratio(F.col("current_wait_time"), F.col("adjust_capacity")).alias("load_ratio"))


def import_feed(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Readings from several files with untidy headers and differing columns, as one typed table.

    ``files`` maps a name for ``origin`` to each path, CSV or Parquet. Every row and text comes back
    unchanged, but empty text and NaN are null; so is the label where a file has none.
    """
    return nans_to_nulls(multi_file_scan(spark, files, "origin", READINGS_SCHEMA))
