"""Cleaning of the raw reading feed: de-duplication, corrections and label validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.names import normalize_columns
from panelcast.sources.tables import nans_to_nulls, ride_key

READING_COLUMNS = ["reading_id", "observed_at", "ride", "attraction", "adjust_capacity", "downtime",
                   "current_wait_time", "posted_wait", "time_to_parade_1", "time_to_parade_2",
                   "time_to_night_show", "status_note", "wait_time_in_2h", "ingested_at"]

LABEL = "wait_time_in_2h"
COUNTDOWNS = ["time_to_parade_1", "time_to_parade_2", "time_to_night_show"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, for each key, the row that is greatest by ``order`` (later columns break ties).

    One shuffle on the key and a sort within each partition; the key is fine-grained (entity and
    time), so a hot entity spreads over all tasks. The greatest row is the one that follows no other:
    a filter on its rank would make Spark sort whole input splits before the shuffle as well, which
    takes memory with the size of a split and drops next to nothing.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_later", F.lag(F.lit(True)).over(w)).filter(F.col("_later").isNull()).drop("_later")


def clean_readings_frame(raw: DataFrame, entity_col: str = "attraction", time_col: str = "observed_at",
                         ingest_col: str = "ingested_at", id_col: str = "reading_id") -> DataFrame:
    """Clean reading feed, lazily: normalised names, NaN as NULL, one row per (ride, time).

    For each (ride, time) the reading with the latest ingestion time wins; ties go to the larger
    reading id. Rows that repeat a reading id are copies of one reading, so they collapse too.
    """
    df = nans_to_nulls(normalize_columns(raw))
    df = df.withColumn("ride", ride_key(F.col(entity_col)))
    kept = latest_per_key(df, [time_col, "ride"], [ingest_col, id_col])     # times differ early, so they sort fast
    return kept.select(*[c for c in READING_COLUMNS if c in kept.columns],
                       *[c for c in kept.columns if c not in READING_COLUMNS])


def validate_label(df: DataFrame, label: str = LABEL) -> None:
    """Fail when the label column is absent, entirely NULL or constant.

    One aggregation pass; only three numbers reach the Spark driver.
    """
    if label not in df.columns:
        raise ValueError(f"label column {label!r} is absent")
    row = df.agg(F.count(label).alias("n"), F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    if row["n"] == 0:
        raise ValueError(f"label column {label!r} is entirely null")
    if row["lo"] == row["hi"]:
        raise ValueError(f"label column {label!r} is constant")


def training_rows(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose label is known."""
    return clean.filter(F.col(label).isNotNull())


def scoring_rows(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose label is unknown and must be predicted."""
    return clean.filter(F.col(label).isNull())
