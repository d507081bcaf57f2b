"""Saved prediction runs: alignment by key, weights and blends, scores against recorded labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_KEYS = ["observed_at", "attraction", "split_key"]


def pred_col(run: str) -> str:
    return f"pred_{run}"


def align_runs(runs_long: DataFrame, run_names: Sequence[str], keys: Sequence[str] = RUN_KEYS,
               run_col: str = "run_name", value: str = "y_pred") -> DataFrame:
    """One row per key with one prediction column per run, keeping keys every run predicts.

    A single hash aggregation by key (partially aggregated map-side) carries, for each run, the
    min and max of its predictions; exact duplicate rows collapse for free, and a run holding two
    different predictions for one key fails the job, whether or not the other runs predict that key.
    """
    aggs = []
    for r in run_names:
        v = F.when(F.col(run_col) == r, F.col(value))
        aggs += [F.min(v).alias(f"_lo_{r}"), F.max(v).alias(f"_hi_{r}")]
    g = runs_long.filter(F.col(run_col).isin(*run_names)).groupBy(*keys).agg(*aggs)
    wanted = F.lit(True)
    for r in run_names:
        wanted = wanted & F.col(f"_lo_{r}").isNotNull()
    for r in run_names:                                     # checked first, at incomplete keys too
        error = F.raise_error(F.lit(f"run {r} has two different predictions for one key")).cast("boolean")
        wanted = F.when(F.col(f"_lo_{r}") != F.col(f"_hi_{r}"), error).otherwise(wanted)
    return g.filter(wanted).select(*keys, *[F.col(f"_lo_{r}").alias(pred_col(r)) for r in run_names])


def inverse_square_weights(scores: dict[str, float], floor: float) -> dict[str, float]:
    """Weights proportional to 1 / (error - floor)^2, summing to 1; every error must exceed the floor."""
    bad = {r: s for r, s in scores.items() if s is None or s <= floor}
    if bad:
        raise ValueError(f"reported errors must exceed the floor {floor}: {bad}")
    raw = {r: 1.0 / (s - floor) ** 2 for r, s in scores.items()}
    total = sum(raw.values())
    return {r: w / total for r, w in raw.items()}


def weighted_blend(aligned: DataFrame, weights: dict[str, float], out: str = "y_pred") -> Column:
    """Sum of weight x prediction over the runs' columns."""
    expr = F.lit(0.0)
    for r, w in weights.items():
        expr = expr + F.lit(float(w)) * F.col(pred_col(r))
    return expr.alias(out)


def regression_metrics(y: Column, pred: Column) -> list[Column]:
    """n, MAE, RMSE and R^2 = 1 - SSE/SST (SST about the mean label; null when it is 0), as aggregates."""
    err = y - pred
    n = F.count(err)
    sse = F.sum(err * err)
    sst = F.var_pop(F.when(err.isNotNull(), y)) * n
    return [n.alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(sse / n).alias("rmse"),
            F.when(sst > 0, 1.0 - sse / sst).alias("r2")]


def inverse_error_weights(scores: DataFrame, group: str, run_col: str, rmse: str = "rmse",
                          offset: float = 0.1) -> DataFrame:
    """Per group, weights proportional to 1 / (rmse + offset), summing to 1 over the group's runs."""
    raw = scores.filter(F.col(rmse).isNotNull()).withColumn("_raw", 1.0 / (F.col(rmse) + offset))
    total = F.sum("_raw").over(Window.partitionBy(group))
    return raw.withColumn("weight", F.col("_raw") / total).drop("_raw")
