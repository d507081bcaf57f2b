"""The two-hour horizon lookup: each reading's recorded future wait, its misses, coverage and the
lookup-else-model scoring of scoring rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.cleaning import LABEL
from panelcast.operators.joins import horizon_matches
from panelcast.plans.common import clean
from panelcast.sources.sinks import write_if_rows
from panelcast.sources.tables import read_forecast_runs, ride_key

HORIZON_MINUTES = 120
PROBE_OFFSETS = (0, -5, 5)


def _matches(spark: SparkSession, table_dir: str) -> DataFrame:
    readings = clean(spark, table_dir).select("reading_id", "ride", "observed_at", "current_wait_time", LABEL)
    return horizon_matches(readings, HORIZON_MINUTES, PROBE_OFFSETS)


def horizon_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings whose ride has a recorded wait at t + 2 h, else at t + 2 h - 5 min, else + 5 min.

    These values read the future: they are marked ``lookup = true`` and serve label building and
    leakage audits.
    """
    m = _matches(spark, table_dir).filter(F.col("y_lookup").isNotNull())
    return m.select("reading_id", "ride", "observed_at", "y_lookup", "source_time", "offset_minutes",
                    F.lit(True).alias("lookup"))


def horizon_misses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings with no recorded wait at any probe time, and the time sought (t + 2 h)."""
    m = _matches(spark, table_dir).filter(F.col("y_lookup").isNull())
    return m.select("reading_id", "ride", "observed_at",
                    (F.col("observed_at") + F.make_dt_interval(mins=F.lit(HORIZON_MINUTES))).alias("target_time"))


def write_horizon_outputs(spark: SparkSession, table_dir: str, out_dir: str) -> dict[str, bool]:
    """Write hits and misses as two outputs under ``out_dir``, skipping an empty one."""
    return {"hits": write_if_rows(horizon_lookup(spark, table_dir), f"{out_dir}/hits"),
            "misses": write_if_rows(horizon_misses(spark, table_dir), f"{out_dir}/misses")}


def lookup_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Totals, hits, misses, hit rate, exact and five-minute hits and their mean offset, per ride
    and overall (``ride`` null): one rollup over the match flags."""
    m = _matches(spark, table_dir)
    hit = F.col("y_lookup").isNotNull()
    approx = hit & (F.col("offset_minutes") > 0)
    g = m.rollup("ride").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(hit).alias("hits"),
        F.count_if(hit & (F.col("offset_minutes") == 0)).alias("exact_hits"),
        F.count_if(approx).alias("approx_hits"),
        F.avg(F.when(approx, F.col("offset_minutes").cast("double"))).alias("mean_approx_offset"))
    return g.select("ride", "total", "hits", (F.col("total") - F.col("hits")).alias("misses"),
                    (F.col("hits") / F.col("total")).alias("hit_rate"), "exact_hits", "approx_hits",
                    "mean_approx_offset")


def lookup_with_fallback(spark: SparkSession, table_dir: str, run: str = "knn_25") -> DataFrame:
    """Every scoring reading scored by its looked-up future wait, else by a saved run's 'Final'
    prediction for the same ride and time, else null, with the provenance of the value."""
    m = _matches(spark, table_dir).filter(F.col(LABEL).isNull())
    preds = (read_forecast_runs(spark, table_dir)
             .filter((F.col("run_name") == run) & (F.col("split_key") == "Final"))
             .select(ride_key(F.col("attraction")).alias("_ride"), F.col("observed_at").alias("_t"), "y_pred")
             .groupBy("_ride", "_t").agg(F.max("y_pred").alias("_model")))
    j = m.join(preds, (m["ride"] == preds["_ride"]) & (m["observed_at"] == preds["_t"]), "left")
    source = (F.when(F.col("y_lookup").isNotNull(), "lookup")
              .when(F.col("_model").isNotNull(), "model").otherwise("none"))
    return j.select("reading_id", "ride", "observed_at", F.coalesce("y_lookup", "_model").alias("y_pred"),
                    source.alias("source"))
