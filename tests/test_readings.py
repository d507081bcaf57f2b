"""Clean readings and the per-row jobs built on them, against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.plans import readings as R
from tests.oracle import assert_matches

SIMPLE = ["ride_value_counts", "entities_with_enough_rows", "ride_day_slice", "complete_columns",
          "null_pattern_segments", "calendar_features", "event_features"]


def test_clean_readings_matches_sql(spark, sf01):
    n = assert_matches(R.clean_readings(spark, sf01), "clean_readings", sf01)
    assert n > 0


def test_clean_readings_laws(spark, odd):
    df = R.clean_readings(spark, odd)
    assert df.groupBy("ride", "observed_at").count().filter("count > 1").count() == 0
    raw_ids = spark.read.parquet(f"{odd}/wait_readings.parquet").select("reading_id").distinct()
    assert df.join(raw_ids, "reading_id", "left_anti").count() == 0
    assert df.filter(F.col("ride") != F.lower(F.trim(F.col("ride")))).count() == 0


def test_clean_readings_odd_matches_sql(spark, odd):
    assert_matches(R.clean_readings(spark, odd), "clean_readings", odd)


@pytest.mark.parametrize("name", SIMPLE)
def test_simple_jobs(spark, sf01, name):
    assert_matches(getattr(R, name)(spark, sf01), name, sf01)


def test_first_readings(spark, sf01):
    assert_matches(R.first_readings(spark, sf01), "first_readings", sf01, ordered=True)


def test_label_validation_rejects_constant(spark):
    from panelcast.operators.cleaning import validate_label
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id long, wait_time_in_2h double")
    with pytest.raises(ValueError, match="constant"):
        validate_label(df)
    with pytest.raises(ValueError, match="absent"):
        validate_label(df.drop("wait_time_in_2h"))
    nulls = spark.createDataFrame([(1, None)], "id long, wait_time_in_2h double")
    with pytest.raises(ValueError, match="null"):
        validate_label(nulls)


def test_name_collision_is_an_error(spark):
    from panelcast.functions.names import normalize_columns, normalize_name
    assert normalize_name(" Wait Time (2H) ") == "wait_time_2h"
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_B` int")
    with pytest.raises(ValueError, match="normalise"):
        normalize_columns(df)


def test_readings_are_sorted_only_after_the_shuffle(spark, capsys):
    from panelcast.operators.cleaning import latest_per_key
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 6), ("a", 2, 7), (None, 3, 8), (None, 3, 9)], "ride string, at int, id int")
    kept = latest_per_key(rows.filter("id > 0"), ["ride"], ["at", "id"])
    kept.explain()
    assert capsys.readouterr().out.count("Sort ") == 1
    assert {(r.ride, r.id) for r in kept.collect()} == {("a", 7), (None, 9)}


def test_ride_key_drops_outer_white_space_of_every_kind(spark):
    from panelcast.sources.tables import ride_key
    rows = spark.createDataFrame([("\t\r\n Big  Wheel\x0b\f ",), (" \n",), (None,)], "name string")
    assert [r[0] for r in rows.select(ride_key(F.col("name"))).collect()] == ["big  wheel", "", None]
