"""Order-dependent jobs and splits: SQL statements, small chunk sizes and split laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelcast.operators.windows import average_rank, ordinal, shifted_values, trailing_means
from panelcast.plans import sequences as S
from tests.oracle import assert_matches

JOBS = ["lag_features", "lead_features", "moving_average", "time_split", "k_folds", "expanding_folds"]


@pytest.mark.parametrize("name", JOBS)
def test_sequence_jobs(spark, sf01, name):
    assert_matches(getattr(S, name)(spark, sf01), name, sf01)


def test_lags_on_odd_tables(spark, odd):
    assert_matches(S.lag_features(spark, odd), "lag_features", odd)


def _panel(spark):
    base = dt.datetime(2022, 3, 1, 9)
    rows = []
    rid = 0
    for ride, n in (("hot", 230), ("a", 7), ("b", 1)):
        for i in range(n):
            rid += 1
            wait = None if i % 11 == 3 else i
            rows.append((rid, ride, base + dt.timedelta(hours=5 * i), wait))
    return spark.createDataFrame(rows, "reading_id long, ride string, observed_at timestamp_ntz, current_wait_time int")


def test_chunked_windows_equal_whole_group_windows(spark):
    from pyspark.sql import Window
    df = _panel(spark)
    w = Window.partitionBy("ride").orderBy("observed_at", "reading_id")
    want = df.select("reading_id", F.lag("current_wait_time", 2).over(w).alias("l2"),
                     F.lead("current_wait_time", 3).over(w).alias("d3"),
                     F.avg("current_wait_time").over(w.rowsBetween(-4, 0)).alias("m5"))
    got = shifted_values(df, "current_wait_time", {"l2": 2, "d3": -3}, ["ride"], ["observed_at", "reading_id"],
                         chunk_rows=10)
    got = got.join(trailing_means(df, "current_wait_time", {"m5": 5}, ["ride"], ["observed_at", "reading_id"],
                                  chunk_rows=7).select("reading_id", "m5"), "reading_id")
    a = sorted(got.select("reading_id", "l2", "d3", "m5").collect())
    b = sorted(want.collect())
    assert a == b


def test_ordinal_is_dense_and_ordered(spark):
    df = _panel(spark)
    pos = ordinal(df, ["observed_at", "reading_id"], ["ride"], out="p").collect()
    by_ride: dict[str, list] = {}
    for r in pos:
        by_ride.setdefault(r.ride, []).append((r.observed_at, r.reading_id, r.p))
    for rows in by_ride.values():
        rows.sort()
        assert [p for _, _, p in rows] == list(range(len(rows)))
    glob = ordinal(df, ["observed_at", "reading_id"], out="p").orderBy("p").collect()
    assert [r.p for r in glob] == list(range(len(glob)))
    keys = [(r.observed_at, r.reading_id) for r in glob]
    assert keys == sorted(keys)


def test_average_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 7.0), (3, 7.0), (4, 1.0), (5, None)], "id long, v double")
    got = {r.id: r.rank for r in average_rank(df, "v", descending=True).collect()}
    assert got == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0, 5: None}


def test_random_split_share_and_stability(spark, sf01):
    a = S.random_split(spark, sf01)
    share = a.filter(F.col("role") == "test").count() / a.count()
    assert abs(share - 0.2) < 0.01
    b = S.random_split(spark, sf01).repartition(3)
    assert a.join(b, "reading_id").filter(a["role"] != b["role"]).count() == 0


def test_stratified_split_shares_per_bin(spark, sf01):
    df = S.stratified_split(spark, sf01)
    stats = df.groupBy("bin").agg(F.count(F.lit(1)).alias("n"),
                                  F.avg((F.col("role") == "test").cast("double")).alias("share")).collect()
    assert len(stats) >= 2
    for r in stats:
        if r.n >= 500:
            assert abs(r.share - 0.2) <= 0.02
