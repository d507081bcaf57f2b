"""Jobs that fit cleaning and encoding state on training readings and apply it to all readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import transforms as T
from panelcast.operators.cleaning import COUNTDOWNS, LABEL
from panelcast.operators.encoder import RowEncoder, RowEncoderModel
from panelcast.operators.splits import time_role
from panelcast.plans.common import NUMERIC_READING_COLUMNS, clean, with_ride_attributes
from panelcast.session import store
from panelcast.sources.sinks import write_csv, write_parquet
from panelcast.sources.tables import WEATHER_MEASURES, read_weather

SCALED = ["adjust_capacity", "downtime", "current_wait_time"]
KINDS = ["coaster", "dark", "family", "show", "thrill", "water"]


def _train(df: DataFrame) -> DataFrame:
    return df.filter(F.col(LABEL).isNotNull())


def impute_median_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing waits and countdowns filled with training medians, missing ride kinds with the
    most frequent training kind."""
    df = with_ride_attributes(clean(spark, table_dir), spark, table_dir, ("ride_kind",))
    numeric = ["current_wait_time"] + COUNTDOWNS
    train = _train(df)
    medians = T.fit_medians(train, numeric)
    mode = T.fit_mode(train, "ride_kind")
    out = T.fill_with(df, medians, cast="double")
    out = out.withColumn("ride_kind", F.coalesce(F.col("ride_kind"), F.lit(mode)))
    return out.select("reading_id", *numeric, "ride_kind")


def impute_mean_weather(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing or NaN weather measures filled with the column mean."""
    w = read_weather(spark, table_dir)
    return T.fill_with(w, T.fit_means(w, WEATHER_MEASURES)).select("observed_at", *WEATHER_MEASURES)


def impute_gaussian(spark: SparkSession, table_dir: str, seed: int = 7) -> DataFrame:
    """Missing countdowns filled with seeded draws from N(column mean, sample std)."""
    df = clean(spark, table_dir)
    moments = T.fit_moments(df, COUNTDOWNS, sample=True)
    return T.gaussian_fill(df, "reading_id", moments, seed).select("reading_id", *COUNTDOWNS)


def replace_outliers_iqr(spark: SparkSession, table_dir: str) -> DataFrame:
    """Capacity and wait values outside the 1.5-IQR fences replaced by the median."""
    df = clean(spark, table_dir)
    cols = ["adjust_capacity", "current_wait_time"]
    return T.replace_outliers(df, T.fit_iqr_fences(df, cols)).select("reading_id", *cols)


def group_rare_labels(spark: SparkSession, table_dir: str, min_freq: float = 0.01) -> DataFrame:
    """Rides below ``min_freq`` of the training rows (or absent from them) become 'RARE'."""
    df = clean(spark, table_dir)
    kept = T.fit_kept_categories(_train(df), "ride", min_freq)
    return df.select("reading_id", T.group_rare(F.col("ride"), kept).alias("ride_grouped"))


def one_hot_kind(spark: SparkSession, table_dir: str, drop: str = "none") -> DataFrame:
    """One 0/1 column per ride kind of the training vocabulary; unseen kinds give zeros."""
    df = with_ride_attributes(clean(spark, table_dir), spark, table_dir, ("ride_kind",))
    vocab = T.fit_vocabulary(_train(df), "ride_kind")
    cols = T.one_hot(F.col("ride_kind"), vocab, "kind_", drop)
    return df.select("reading_id", *[c.alias(n) for n, c in cols.items()])


def label_encode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each ride's 0-based position among the sorted training rides; unseen rides get null."""
    df = clean(spark, table_dir)
    codes = T.label_codes(_train(df), "ride", "ride_code")
    return df.join(codes, "ride", "left").select("reading_id", "ride_code")


def standard_scale(spark: SparkSession, table_dir: str, std_kind: str = "sample", centre: bool = True) -> DataFrame:
    """Capacity, downtime and wait standardised with training mean and std (zero std as 1)."""
    df = clean(spark, table_dir)
    moments = T.fit_moments(_train(df), SCALED, sample=(std_kind == "sample"))
    return T.standard_scale(df, moments, centre).select("reading_id", *SCALED)


def robust_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Capacity, downtime and wait scaled by training median and IQR (zero IQR as 1)."""
    df = clean(spark, table_dir)
    return T.robust_scale(df, T.fit_robust(_train(df), SCALED)).select("reading_id", *SCALED)


def weather_pca(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """First three principal components of the mean-filled, centred weather measures."""
    w = read_weather(spark, table_dir)
    state = T.fit_pca(w, WEATHER_MEASURES, k)
    return w.select("observed_at", *[c.alias(n) for n, c in T.pca_scores(w, state).items()])


def _encoded(spark: SparkSession, table_dir: str) -> tuple[RowEncoderModel, DataFrame]:
    rows, known = clean(spark, table_dir), F.col(LABEL).isNotNull()
    role = F.when(known, time_role(rows.filter(known))).otherwise("score")
    rows = store(rows.select("reading_id", role.alias("role"), *NUMERIC_READING_COLUMNS, "ride"))
    model = RowEncoder(numbers=NUMERIC_READING_COLUMNS, categories=["ride"]).fit(rows.filter("role = 'train'"))
    return model, model.transform(rows).select("reading_id", "role", *NUMERIC_READING_COLUMNS, "ride_flags")


def encoded_feature_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every clean reading as the numbers a model takes: six scaled numbers and a flag for its ride.

    The encoder is fitted on the training period alone and applied alike to training, holdout ('test') and
    unlabelled ('score') readings.
    """
    return _encoded(spark, table_dir)[1]


def write_encoded_features(spark: SparkSession, table_dir: str, out_dir: str) -> list[str]:
    """Write the encoded readings, the names of their inputs in order, and the encoder for later readings."""
    model, rows = _encoded(spark, table_dir)
    names = spark.createDataFrame(list(enumerate(model.feature_names())), "place int, feature string")
    model.write().overwrite().save(f"{out_dir}/encoder")
    return [write_parquet(rows, f"{out_dir}/rows"), write_csv(names.coalesce(1), f"{out_dir}/names")]
