"""Regression jobs: global and per-ride least squares and ridge, scored on clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import linear as L
from panelcast.operators.cleaning import LABEL
from panelcast.plans.common import clean

BASE_INPUTS = ["adjust_capacity", "downtime", "current_wait_time"]


def _fit_and_score(spark: SparkSession, table_dir: str, alpha: float) -> DataFrame:
    df = clean(spark, table_dir)
    m = L.moments(df.filter(F.col(LABEL).isNotNull()), BASE_INPUTS, LABEL)
    b0, w = L.solve_ridge(m, alpha)
    scored = L.complete_rows(df, BASE_INPUTS)
    return scored.select("reading_id", L.linear_prediction(b0, w, BASE_INPUTS).alias("y_pred"))


def linear_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Least squares with intercept of the label on capacity, downtime and wait, fitted on labelled
    rows and scored on every clean reading whose inputs are all present."""
    return _fit_and_score(spark, table_dir, 0.0)


def ridge_regression(spark: SparkSession, table_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge (SSE + alpha ||w||^2, intercept unpenalised) on the same raw inputs."""
    return _fit_and_score(spark, table_dir, alpha)


def per_ride_linear(spark: SparkSession, table_dir: str, min_rows: int = 20) -> DataFrame:
    """One least-squares model per ride (minimum-norm when singular), scoring that ride's readings;
    rides with under ``min_rows`` complete training rows get no rows."""
    df = clean(spark, table_dir)
    coefs = L.grouped_coefficients(df.filter(F.col(LABEL).isNotNull()), "ride", BASE_INPUTS, LABEL, min_rows)
    scored = L.predict_grouped(L.complete_rows(df, BASE_INPUTS), coefs, "ride", BASE_INPUTS)
    return scored.select("reading_id", "ride", "y_pred")
