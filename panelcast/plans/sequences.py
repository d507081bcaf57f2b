"""Jobs that depend on each ride's reading order, and the train / test splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.cleaning import LABEL
from panelcast.operators.profile import exact_quantiles
from panelcast.operators.splits import (contiguous_fold, expanding_fold_rows, hash_rank_split,
                                        random_split as seeded_split, time_role)
from panelcast.operators.windows import ordinal, shifted_values, trailing_means
from panelcast.plans.common import clean

RIDE_ORDER = ["observed_at", "reading_id"]


def lag_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current wait 1, 2 and 3 readings earlier within each ride (by row, not elapsed time)."""
    df = clean(spark, table_dir).select("reading_id", "ride", "observed_at", "current_wait_time")
    out = shifted_values(df, "current_wait_time", {"wait_lag_1": 1, "wait_lag_2": 2, "wait_lag_3": 3},
                         ["ride"], RIDE_ORDER)
    return out.select("reading_id", "ride", "observed_at", "wait_lag_1", "wait_lag_2", "wait_lag_3")


def lead_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current wait 1 to 4 readings later within each ride; these read the future (labels only)."""
    df = clean(spark, table_dir).select("reading_id", "ride", "observed_at", "current_wait_time")
    out = shifted_values(df, "current_wait_time", {f"wait_lead_{k}": -k for k in range(1, 5)}, ["ride"], RIDE_ORDER)
    return out.select("reading_id", *[f"wait_lead_{k}" for k in range(1, 5)])


def moving_average(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trailing means of the current wait over the last 3, 6 and 12 readings, current included."""
    df = clean(spark, table_dir).select("reading_id", "ride", "observed_at", "current_wait_time")
    out = trailing_means(df, "current_wait_time", {"ma_3": 3, "ma_6": 6, "ma_12": 12}, ["ride"], RIDE_ORDER)
    return out.select("reading_id", "ma_3", "ma_6", "ma_12")


def _training(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean(spark, table_dir).filter(F.col(LABEL).isNotNull())


def time_split(spark: SparkSession, table_dir: str, test_size: float = 0.2) -> DataFrame:
    """The earliest floor((1 - test_size) n) training readings train, the rest test."""
    df = _training(spark, table_dir).select("reading_id", "observed_at")
    return df.select("reading_id", time_role(df, test_size).alias("role"))


def k_folds(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """Training readings numbered into k contiguous folds in time order."""
    df = _training(spark, table_dir).select("reading_id", "observed_at")
    n = df.count()
    pos = ordinal(df, RIDE_ORDER, out="_pos")
    return pos.select("reading_id", contiguous_fold(F.col("_pos"), n, k).alias("fold"))


def expanding_folds(spark: SparkSession, table_dir: str, k: int = 3, per_ride: bool = False) -> DataFrame:
    """Expanding-window folds: fold i tests the next block of m = n div (k + 1) rows and trains on
    everything before it, globally or within each ride."""
    df = _training(spark, table_dir).select("reading_id", "ride", "observed_at")
    parts = ["ride"] if per_ride else []
    pos = ordinal(df, RIDE_ORDER, parts, out="_pos")
    if per_ride:
        sizes = df.groupBy("ride").agg(F.count(F.lit(1)).alias("_n"))
        pos = pos.join(sizes, "ride")
        n = F.col("_n")
    else:
        n = F.lit(df.count())
    rows = expanding_fold_rows(pos, F.col("_pos"), n, k)
    return rows.select(F.col("fold").cast("int"), "reading_id", "role")


def random_split(spark: SparkSession, table_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 holdout of the training readings; a row's role depends on (id, seed) only."""
    df = _training(spark, table_dir).select("reading_id")
    return seeded_split(df, "reading_id", test_size, seed)


def label_decile_bins(df: DataFrame, label: str = LABEL, out: str = "bin") -> DataFrame:
    """Bin of each row among the label's deciles (right-closed, equal edges merged).

    The nine edges are exact interpolated percentiles, found without a single task; the bin of a value
    is the number of distinct edges below it.
    """
    q = exact_quantiles(df, [label], [i / 10 for i in range(1, 10)])[label]
    edges = sorted({float(e) for e in q if e is not None})
    if not edges:
        return df.withColumn(out, F.lit(0))
    arr = ", ".join(repr(e) for e in edges)
    return df.withColumn(out, F.expr(f"size(filter(array({arr}), e -> e < `{label}`))").cast("int"))


def stratified_split(spark: SparkSession, table_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Holdout within label deciles: each bin sends round(test_size * n_bin) rows to test, chosen
    by seeded hash. Fewer than 10 rows or a single bin fall back to the random split."""
    df = _training(spark, table_dir).select("reading_id", LABEL)
    binned = label_decile_bins(df)
    n = df.count()
    n_bins = binned.select("bin").distinct().count()
    if n < 10 or n_bins < 2:
        return seeded_split(binned, "reading_id", test_size, seed).select("reading_id", "bin", "role")
    return hash_rank_split(binned, "reading_id", ["bin"], test_size, seed).select("reading_id", "bin", "role")
