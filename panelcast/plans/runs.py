"""Jobs over saved forecast runs: alignment, blends, exports, summaries and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.stats import normal_quantile
from panelcast.operators.cleaning import LABEL
from panelcast.operators.ensemble import (RUN_KEYS, align_runs as align, inverse_error_weights,
                                          inverse_square_weights, pred_col, regression_metrics, weighted_blend)
from panelcast.operators.windows import ordinal
from panelcast.plans.common import clean
from panelcast.session import cut_lineage
from panelcast.sources.sinks import export_predictions, with_key, write_csv
from panelcast.sources.tables import read_forecast_runs, read_table, ride_key

ERROR_FLOOR = 8.0


def _runs(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_forecast_runs(spark, table_dir)


def run_names(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the runs present in the saved predictions, sorted (one small distinct query)."""
    return sorted(r[0] for r in _runs(spark, table_dir).select("run_name").distinct().collect())


def align_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per (time, ride, split key) with a ``pred_<run>`` column per run, in name order,
    keeping keys every run predicts."""
    return align(_runs(spark, table_dir), run_names(spark, table_dir))


def without_conflicts(runs: DataFrame) -> DataFrame:
    """The same runs, once no run is found to hold two different predictions for one key, of whichever split.

    Checked in a pass of its own: a later filter by split would otherwise hide conflicts in the rest.
    """
    first = runs.groupBy("run_name", *RUN_KEYS).agg(F.min("y_pred").alias("low"), F.max("y_pred").alias("high")).filter(
        "low <> high").first()
    if first is not None:
        raise ValueError(f"run {first.run_name} has two different predictions for {first.attraction} at {first.observed_at}")
    return runs


def blend_saved_runs(spark: SparkSession, table_dir: str, floor: float = ERROR_FLOOR) -> DataFrame:
    """Validation keys blended with global weights proportional to 1 / (reported RMSE - floor)^2.

    The weights come from the run score table (one row per run); the job fails if any reported
    error is not above the floor.
    """
    scores = {r.run_name: r.reported_rmse for r in
              read_table(spark, table_dir, "run_scores").select("run_name", "reported_rmse").collect()}
    weights = inverse_square_weights(scores, floor)
    runs = without_conflicts(_runs(spark, table_dir)).filter(F.col("split_key") == "Validation")
    aligned = align(runs, sorted(weights))
    return aligned.select(*RUN_KEYS, weighted_blend(aligned, weights))


def write_blend(spark: SparkSession, table_dir: str, out_path: str, key: str = "Validation") -> str:
    """Write the blend as headed CSV with a constant key column."""
    return write_csv(with_key(blend_saved_runs(spark, table_dir), key), out_path)


def blend_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Plain mean of every run's prediction per aligned key."""
    names = run_names(spark, table_dir)
    aligned = align(_runs(spark, table_dir), names)
    return aligned.select(*RUN_KEYS, weighted_blend(aligned, {r: 1.0 / len(names) for r in names}))


def prediction_export(spark: SparkSession, table_dir: str, run: str = "boost_fast", key: str = "Final") -> DataFrame:
    """One run's distinct predictions for one split key, with the key as a constant column."""
    rows = (_runs(spark, table_dir).filter((F.col("run_name") == run) & (F.col("split_key") == key))
            .select("observed_at", "attraction", "y_pred").distinct())
    return with_key(rows, key)


def write_prediction_export(spark: SparkSession, table_dir: str, out_path: str, run: str = "boost_fast",
                            key: str = "Final") -> str:
    """Write the export as headed CSV, replacing earlier output."""
    rows = prediction_export(spark, table_dir, run, key).drop("KEY")
    return export_predictions(rows, out_path, key)


def prediction_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sample std, min and max of each run's distinct predictions per ride."""
    d = _runs(spark, table_dir).distinct()
    return d.groupBy("run_name", "attraction").agg(
        F.count("y_pred").alias("n"), F.avg("y_pred").alias("mean"), F.stddev_samp("y_pred").alias("std"),
        F.min("y_pred").alias("min"), F.max("y_pred").alias("max"))


def compare_runs(spark: SparkSession, table_dir: str, run_a: str = "boost_fast", run_b: str = "boost_slow") -> DataFrame:
    """Count, mean and sample std of two runs' predictions, and their difference (b - a)."""
    d = _runs(spark, table_dir).filter(F.col("run_name").isin(run_a, run_b)).distinct()
    s = d.groupBy("run_name").agg(F.count("y_pred").cast("double").alias("n"), F.avg("y_pred").alias("mean"),
                                  F.stddev_samp("y_pred").alias("std"))
    wide = s.agg(*[F.max(F.when(F.col("run_name") == r, F.col(c))).alias(f"{c}_{i}")
                   for i, r in enumerate((run_a, run_b)) for c in ("n", "mean", "std")])
    return wide.selectExpr(
        f"stack(3, '{run_a}', n_0, mean_0, std_0, '{run_b}', n_1, mean_1, std_1, "
        "'difference', n_1 - n_0, mean_1 - mean_0, std_1 - std_0) AS (run, n, mean, std)")


def validation_rows(spark: SparkSession, table_dir: str, run: str | None = None) -> DataFrame:
    """Each run's distinct validation predictions joined to the recorded label of the clean reading
    at the same ride and time (label not null)."""
    runs = _runs(spark, table_dir).filter(F.col("split_key") == "Validation")
    if run is not None:
        runs = runs.filter(F.col("run_name") == run)
    runs = runs.distinct().withColumn("ride", ride_key(F.col("attraction")))
    labels = clean(spark, table_dir).filter(F.col(LABEL).isNotNull()).select(
        "ride", "observed_at", "reading_id", F.col(LABEL).alias("label"))
    return runs.join(labels, ["ride", "observed_at"])


def run_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """MAE, RMSE and R^2 of each run's validation predictions against the recorded labels."""
    rows = validation_rows(spark, table_dir)
    return rows.groupBy("run_name").agg(*regression_metrics(F.col("label"), F.col("y_pred")))


def run_ride_rmse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation RMSE of each (run, ride)."""
    rows = validation_rows(spark, table_dir)
    return rows.groupBy("run_name", "ride").agg(
        F.sqrt(F.avg((F.col("label") - F.col("y_pred")) ** 2)).alias("rmse"))


def blend_inverse_error(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final keys blended per ride with weights proportional to 1 / (validation RMSE + 0.1)."""
    names = run_names(spark, table_dir)
    weights = inverse_error_weights(run_ride_rmse(spark, table_dir), "ride", "run_name")
    per_ride = weights.groupBy("ride").agg(
        *[F.max(F.when(F.col("run_name") == r, F.col("weight"))).alias(f"_w_{r}") for r in names])
    final = align(without_conflicts(_runs(spark, table_dir)).filter(F.col("split_key") == "Final"), names)
    j = final.withColumn("ride", ride_key(F.col("attraction"))).join(per_ride, "ride")
    y = F.lit(0.0)
    for r in names:
        y = y + F.coalesce(F.col(f"_w_{r}"), F.lit(0.0)) * F.col(pred_col(r))
    return j.select("observed_at", "attraction", y.alias("y_pred"))


def best_run_per_ride(spark: SparkSession, table_dir: str) -> DataFrame:
    """The run with the lowest validation RMSE for each ride (ties to the first name)."""
    s = run_ride_rmse(spark, table_dir)
    best = s.groupBy("ride").agg(F.min(F.struct("rmse", "run_name")).alias("_b"))
    return best.select("ride", F.col("_b.run_name").alias("run_name"), F.col("_b.rmse").alias("rmse"))


def _residuals(spark: SparkSession, table_dir: str, run: str) -> DataFrame:
    rows = validation_rows(spark, table_dir, run)
    return rows.select("reading_id", "y_pred", (F.col("label") - F.col("y_pred")).alias("residual"))


def residual_bins(spark: SparkSession, table_dir: str, run: str = "boost_fast", bins: int = 20) -> DataFrame:
    """Residual summary per equal-width bin of the run's predictions (last bin closed)."""
    r = _residuals(spark, table_dir, run)
    lo, hi = r.agg(F.min("y_pred"), F.max("y_pred")).first()
    if lo is None:
        return r.select(F.lit(0).alias("bin"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean_pred"),
                        F.lit(0.0).alias("mean_residual"), F.lit(0.0).alias("std_residual")).limit(0)
    width = (hi - lo) / bins
    b = F.lit(0) if width == 0 else F.least(F.floor((F.col("y_pred") - lo) / width), F.lit(bins - 1))
    return r.withColumn("bin", b.cast("int")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y_pred").alias("mean_pred"), F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("std_residual"))


def qq_table(spark: SparkSession, table_dir: str, run: str = "boost_fast") -> DataFrame:
    """Sorted residuals against normal quantiles at Filliben's plotting positions, with the
    least-squares line of residual on theoretical quantile repeated on each row."""
    # Count, bucket edges, ranks and the line each read the residuals: materialise them once.
    r = cut_lineage(_residuals(spark, table_dir, run))
    n = r.count()
    if n == 0:
        return r.select(F.lit(0).cast("bigint").alias("i"), F.lit(0.0).alias("theoretical"),
                        F.col("residual"), F.lit(0.0).alias("slope"), F.lit(0.0).alias("intercept")).limit(0)
    edges = r.approxQuantile("residual", [k / 256 for k in range(1, 256)], 0.001)
    edges = sorted(set(edges))
    bucket = F.expr(f"size(filter(array({', '.join(repr(float(e)) for e in edges)}), e -> e < residual))") \
        if edges else F.lit(0)
    pos = ordinal(r, ["residual", "reading_id"], buckets=[bucket], out="_p")
    i = F.col("_p") + 1
    m_n = 0.5 ** (1.0 / n)
    m = (F.when(i == n, F.lit(m_n)).when(i == 1, F.lit(1.0 - m_n))
         .otherwise((i.cast("double") - 0.3175) / (n + 0.365)))
    q = pos.select(i.cast("bigint").alias("i"), normal_quantile(m).alias("theoretical"), "residual")
    fit = q.agg(F.regr_slope("residual", "theoretical").alias("slope"),
                F.regr_intercept("residual", "theoretical").alias("intercept")).first()
    return q.withColumn("slope", F.lit(fit["slope"]).cast("double")).withColumn(
        "intercept", F.lit(fit["intercept"]).cast("double"))
