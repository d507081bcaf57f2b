"""Weather and calendar joins, weather encodings and the horizon lookup against SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators.joins import asof_nearest, asof_nearest_times, horizon_matches
from panelcast.plans import covariates as C
from panelcast.plans import lookup as L
from tests.oracle import assert_matches

COVARIATE_JOBS = {
    "weather_exact_left": C.weather_exact_left,
    "weather_exact_inner": C.weather_exact_inner,
    "holiday_score": C.holiday_score,
    "comfort_score": C.comfort_scores,
    "comfort_score_full": C.comfort_scores_full,
    "weather_bands": C.weather_bands,
    "seasonal_anomaly": C.seasonal_anomaly,
    "conditional_means": C.conditional_means,
    "feature_table": C.feature_table,
}

LOOKUP_JOBS = {
    "horizon_lookup": L.horizon_lookup,
    "horizon_misses": L.horizon_misses,
    "lookup_coverage": L.lookup_coverage,
    "lookup_with_fallback": L.lookup_with_fallback,
}


@pytest.mark.parametrize("name", sorted(LOOKUP_JOBS))
def test_lookup_jobs(spark, sf01, name):
    assert_matches(LOOKUP_JOBS[name](spark, sf01), name, sf01)


@pytest.mark.parametrize("name", ["horizon_lookup", "feature_table", "lookup_coverage"])
def test_on_odd_tables(spark, odd, name):
    jobs = {**COVARIATE_JOBS, **LOOKUP_JOBS}
    assert_matches(jobs[name](spark, odd), name, odd)


def test_nearest_weather_times(spark, sf01):
    from tests.oracle import run_statement
    got = C.nearest_weather(spark, sf01).select("reading_id", "weather_time").toPandas()
    want = run_statement("nearest_weather", sf01)[["reading_id", "weather_time"]]
    merged = got.merge(want, on="reading_id", suffixes=("_s", "_d"))
    assert len(merged) == len(got) == len(want)
    assert (merged.weather_time_s == merged.weather_time_d).all()


def test_hits_and_misses_partition_the_readings(spark, odd):
    hits = L.horizon_lookup(spark, odd).select("reading_id")
    misses = L.horizon_misses(spark, odd).select("reading_id")
    clean_ids = C.clean(spark, odd).select("reading_id")
    assert hits.join(misses, "reading_id").count() == 0
    assert hits.count() + misses.count() == clean_ids.count()


def _t(h, m=0):
    return dt.datetime(2022, 5, 1, h, m)


def test_horizon_probe_order(spark):
    # Query at 10:00; readings at 11:55 and 12:05 -> the 11:55 one, offset 5.
    rows = [(1, "a", _t(10), 10), (2, "a", _t(11, 55), 20), (3, "a", _t(12, 5), 30),
            # query at 13:00 with an exact hit at 15:00 and one at 14:55: exact wins
            (4, "a", _t(13), 5), (5, "a", _t(14, 55), 7), (6, "a", _t(15), 9),
            # query at 16:00: readings at 18:03 and 18:15 only -> miss; null wait at 18:00 is no hit
            (7, "a", _t(16), 1), (8, "a", _t(18, 3), 2), (9, "a", _t(18, 15), 3), (10, "a", _t(18), None)]
    df = spark.createDataFrame(rows, "reading_id long, ride string, observed_at timestamp_ntz, current_wait_time int")
    got = {r.reading_id: (r.y_lookup, r.offset_minutes) for r in horizon_matches(df).collect()}
    assert got[1] == (20.0, 5)
    assert got[4] == (9.0, 0)
    assert got[7] == (None, None)


def test_asof_nearest_ties_go_earlier(spark):
    base = dt.datetime(2022, 1, 1)
    left = spark.createDataFrame([(1, base + dt.timedelta(minutes=5)), (2, base + dt.timedelta(minutes=9)),
                                  (3, base + dt.timedelta(days=3))], "id long, t timestamp_ntz")
    right = spark.createDataFrame([(base, 1.0), (base + dt.timedelta(minutes=10), 2.0)], "t timestamp_ntz, v double")
    got = {r.id: r.v for r in asof_nearest(left, right, "t", "t", "wt").collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 2.0}


def test_nearest_times_read_no_frame_to_its_end(spark, capsys):
    """Such a frame takes time with the square of a day's different times."""
    base = dt.datetime(2022, 1, 1)
    times = spark.createDataFrame([(base + dt.timedelta(minutes=i),) for i in range(3)], "t timestamp_ntz")
    asof_nearest_times(times, times).explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_one_row_per_reading_has_the_mean_comfort_of_its_time(spark, sf001):
    keys = ["reading_id", "observed_at", "ride"]
    short = {tuple(r[:3]): r[3] for r in C.feature_table(spark, sf001, one_row_each=True).select(*keys, "weather_comfort").collect()}
    every = C.feature_table(spark, sf001)
    means = {tuple(r[:3]): r[3] for r in every.groupBy(*keys).agg({"weather_comfort": "avg"}).collect()}
    assert len(short) == len(means) < every.count()
    assert all(short[k] == v or abs(short[k] - v) < 1e-12 for k, v in means.items())
