"""Jobs that attach weather and holiday calendars to readings, and weather encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import centered_hour, weekday, year_offset
from panelcast.functions.events import flag, time_to_next_event
from panelcast.functions.weather import band_flags, comfort_score, comfort_score_full, out_of_season
from panelcast.operators.cleaning import COUNTDOWNS, LABEL
from panelcast.operators.joins import asof_nearest, attach_holiday_score, enrich_exact, holiday_scores
from panelcast.operators.windows import group_zscore
from panelcast.plans.common import clean
from panelcast.sources.sinks import write_parquet
from panelcast.sources.tables import read_table, read_weather

WEATHER_OUT = ["temp", "humidity", "wind_speed", "rain_1h", "snow_1h"]
# The ride that the hot-ride indicator marks, as a canonical ride key.
HOT_RIDE = "thunder lagoon rapids"


def _exact(spark: SparkSession, table_dir: str, how: str) -> DataFrame:
    readings = clean(spark, table_dir).select("reading_id", "observed_at", "ride")
    weather = read_weather(spark, table_dir).select("observed_at", *WEATHER_OUT)
    return enrich_exact(readings, weather, how=how)


def weather_exact_left(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weather of the same timestamp attached to every clean reading; none gives NULL measures."""
    return _exact(spark, table_dir, "left")


def weather_exact_inner(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weather of the same timestamp; readings without one are dropped."""
    return _exact(spark, table_dir, "inner")


def nearest_weather(spark: SparkSession, table_dir: str) -> DataFrame:
    """The weather row nearest in time to each clean reading (ties to the earlier), no tolerance."""
    readings = clean(spark, table_dir).select("reading_id", "observed_at")
    weather = read_weather(spark, table_dir).select("observed_at", *WEATHER_OUT)
    out = asof_nearest(readings, weather, out_time="weather_time")
    return out.select("reading_id", "observed_at", "weather_time", *WEATHER_OUT)


def holiday_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Holiday score of each distinct reading date: summed weights of the calendars holding it."""
    days = clean(spark, table_dir).select(F.to_date("observed_at").alias("day")).distinct()
    scores = holiday_scores(read_table(spark, table_dir, "holiday_calendar"))
    return attach_holiday_score(days.withColumn("observed_at", F.col("day").cast("timestamp_ntz")),
                                scores, out="score").select("day", "score")


def comfort_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """0-to-1 comfort of each weather row from temperature, humidity and rain."""
    w = read_weather(spark, table_dir)
    return w.select("observed_at", "temp", "humidity", "rain_1h",
                    comfort_score(F.col("temp"), F.col("humidity"), F.col("rain_1h")).alias("score"))


def comfort_scores_full(spark: SparkSession, table_dir: str) -> DataFrame:
    """Comfort score with the wind and snow penalties."""
    w = read_weather(spark, table_dir)
    score = comfort_score_full(F.col("temp"), F.col("humidity"), F.col("rain_1h"), F.col("wind_speed"),
                               F.col("snow_1h"))
    return w.select("observed_at", "wind_speed", "snow_1h", score.alias("score_full"))


def weather_bands(spark: SparkSession, table_dir: str) -> DataFrame:
    """Eleven threshold flags of each weather row and two out-of-season flags."""
    w = read_weather(spark, table_dir)
    bands = band_flags(F.col("temp"), F.col("humidity"), F.col("rain_1h"), F.col("wind_speed"), F.col("snow_1h"))
    odd = out_of_season(F.month("observed_at"), F.col("temp"))
    return w.select("observed_at", *[c.alias(n) for n, c in {**bands, **odd}.items()])


def seasonal_anomaly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact-time temperature of each reading minus the mean temperature of its calendar month.

    The monthly means are one small aggregate (twelve rows) joined back, not a window over the
    readings.
    """
    rows = weather_exact_inner(spark, table_dir).withColumn("month", F.month("observed_at"))
    means = rows.groupBy("month").agg(F.avg("temp").alias("_month_mean"))
    out = rows.join(means, "month", "left")
    return out.select("reading_id", "month", "temp", (F.col("temp") - F.col("_month_mean")).alias("anomaly"))


def conditional_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean label under rain and dry weather and in temperature bands, plus the rain-dry gap.

    All conditions are evaluated in one aggregation pass.
    """
    joined = weather_exact_inner(spark, table_dir)
    labels = clean(spark, table_dir).select("reading_id", LABEL)
    rows = joined.join(labels, "reading_id").filter(F.col(LABEL).isNotNull())
    conds = {
        "rain": F.col("rain_1h") > 0,
        "dry": F.col("rain_1h").isNull() | (F.col("rain_1h") <= 0),
        "cold": F.col("temp") < 10,
        "mild": F.col("temp").between(15, 25),
        "hot": F.col("temp") > 30,
    }
    aggs = []
    for name, cond in conds.items():
        aggs += [F.count_if(cond).alias(f"n_{name}"), F.avg(F.when(cond, F.col(LABEL))).alias(f"m_{name}")]
    wide = rows.agg(*aggs)
    parts = ", ".join(f"'{n}', n_{n}, m_{n}" for n in conds)
    long = wide.selectExpr(f"stack({len(conds) + 1}, {parts}, 'rain_gap', CAST(NULL AS BIGINT), m_rain - m_dry) "
                           "AS (condition, n, mean_label)")
    return long.withColumn("n", F.col("n").cast("bigint"))


def feature_table(spark: SparkSession, table_dir: str, one_row_each: bool = False) -> DataFrame:
    """Model-ready features of every clean reading, for training (label known) and scoring rows.

    With ``one_row_each``, a repeated weather time counts with its mean comfort score instead. Exact-time weather (a repeated weather time repeats the reading), holiday score of the date,
    centred hour, weekday, year offset, ride and downtime indicators, capacity standardised within
    the ride, time to the next event and the comfort score; countdowns are dropped.
    """
    readings = clean(spark, table_dir)
    comfort = comfort_score(F.col("temp"), F.col("humidity"), F.col("rain_1h"))
    weather = read_weather(spark, table_dir).select("observed_at", "temp", "humidity", "rain_1h")
    if one_row_each:
        weather = weather.groupBy("observed_at").agg(F.avg(comfort.cast("double")).alias("_comfort"))
        comfort = F.col("_comfort")
    df = enrich_exact(readings, weather, how="left")
    df = attach_holiday_score(df, holiday_scores(read_table(spark, table_dir, "holiday_calendar")))
    df = group_zscore(df, "adjust_capacity", ["ride"], "capacity_normalized", stats_from=readings)
    ts = F.col("observed_at")
    return df.select(
        "reading_id", "observed_at", "ride", "current_wait_time",
        F.col(LABEL).alias("label"),
        centered_hour(ts).alias("hour_centered"),
        weekday(ts).alias("weekday"),
        year_offset(ts).alias("year_offset"),
        F.col("holiday_score").cast("double").alias("holiday_score"),
        flag(F.col("ride") == HOT_RIDE).alias("is_hot_ride"),
        flag(F.col("downtime") > 0).alias("has_downtime"),
        "capacity_normalized",
        time_to_next_event(*[F.col(c) for c in COUNTDOWNS]).alias("time_to_next_event"),
        comfort.alias("weather_comfort"))


def write_feature_table(spark: SparkSession, table_dir: str, out_dir: str) -> tuple[str, str]:
    """Write training rows (label known) and scoring rows as two tables under ``out_dir``."""
    ft = feature_table(spark, table_dir)
    train = write_parquet(ft.filter(F.col("label").isNotNull()), f"{out_dir}/train")
    score = write_parquet(ft.filter(F.col("label").isNull()), f"{out_dir}/score")
    return train, score
