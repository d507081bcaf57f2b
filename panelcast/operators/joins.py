"""Joins of readings to covariates, calendars and their own future.

All joins are equi-joins on keys Spark can hash or sort; join strategy (broadcast or
sort-merge) is left to the optimizer and to adaptive execution, which broadcasts a side only
after measuring it against ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def enrich_exact(left: DataFrame, right: DataFrame, left_time: str = "observed_at",
                 right_time: str = "observed_at", how: str = "left") -> DataFrame:
    """Join covariates keyed by time alone on equal timestamps.

    ``how='left'`` keeps readings without a covariate row (NULL measures); ``'inner'`` drops them.
    A covariate time present k times gives the reading k rows.
    """
    r = right.withColumnRenamed(right_time, "_cov_time")
    out = left.join(r, left[left_time] == r["_cov_time"], how)
    return out.drop("_cov_time")


def holiday_scores(calendar: DataFrame, date_col: str = "holiday_date", calendar_col: str = "calendar",
                   weight_col: str = "weight") -> DataFrame:
    """Per date, the sum of the weights of the distinct calendars holding it: (day, score).

    Exact duplicate calendar rows count once.
    """
    distinct = calendar.select(F.col(date_col).alias("day"), calendar_col, weight_col).distinct()
    return distinct.groupBy("day").agg(F.sum(weight_col).alias("score"))


def attach_holiday_score(df: DataFrame, scores: DataFrame, time_col: str = "observed_at",
                         out: str = "holiday_score") -> DataFrame:
    """Add the date's holiday score, 0 for dates no calendar holds (also outside its years)."""
    s = scores.select(F.col("day").alias("_hday"), F.col("score").alias("_hscore"))
    joined = df.join(s, F.to_date(F.col(time_col)) == F.col("_hday"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_hscore"), F.lit(0.0))).drop("_hday", "_hscore")


def asof_nearest_times(left_times: DataFrame, right_times: DataFrame, time_col: str = "t",
                       bucket: str = "day") -> DataFrame:
    """For each distinct left time, the nearest right time (ties to the earlier one).

    Both inputs are single-column frames of timestamps. Left and right times are stacked and
    cut into time buckets (``bucket`` is a ``date_trunc`` unit); within a bucket, range windows
    give the latest right time at or before each left time and the earliest at or after it.
    Left times whose bucket has no right time on one side take it from a per-bucket summary:
    one row per bucket, whose running max / min carries the nearest right time across empty
    buckets. No window ever spans more than one bucket of the data; the summary has one row
    per bucket of the time span, not per row.
    Output: (t, prev_time, next_time, match_time).
    """
    lt = left_times.select(F.col(time_col).alias("t")).distinct().withColumn("is_right", F.lit(False))
    rt = right_times.select(F.col(time_col).alias("t")).distinct().withColumn("is_right", F.lit(True))
    both = lt.unionByName(rt).withColumn("b", F.date_trunc(bucket, F.col("t")))
    right_t = F.when(F.col("is_right"), F.col("t"))
    w_prev = Window.partitionBy("b").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Times are read backwards: a frame that runs to a bucket's end is added up anew for every row.
    w_next = Window.partitionBy("b").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = (both.withColumn("prev_in", F.max(right_t).over(w_prev))
             .withColumn("next_in", F.min(right_t).over(w_next))
             .filter(~F.col("is_right")))
    summary = rt.withColumn("b", F.date_trunc(bucket, F.col("t"))).groupBy("b").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    w_before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    # All distinct buckets of either side, so empty-right buckets still get carried values.
    buckets = both.select("b").distinct().join(summary, "b", "left")
    carry = buckets.select(
        "b",
        F.max("last_t").over(w_before).alias("prev_out"),
        F.min("first_t").over(w_after).alias("next_out"))
    res = local.join(carry, "b", "left").select(
        "t",
        F.coalesce("prev_in", "prev_out").alias("prev_time"),
        F.coalesce("next_in", "next_out").alias("next_time"))
    gap_prev = F.unix_micros(F.col("t").cast("timestamp")) - F.unix_micros(F.col("prev_time").cast("timestamp"))
    gap_next = F.unix_micros(F.col("next_time").cast("timestamp")) - F.unix_micros(F.col("t").cast("timestamp"))
    choose_prev = F.col("next_time").isNull() | (F.col("prev_time").isNotNull() & (gap_prev <= gap_next))
    return res.withColumn("match_time", F.when(choose_prev, F.col("prev_time")).otherwise(F.col("next_time")))


def asof_nearest(left: DataFrame, right: DataFrame, left_time: str = "observed_at",
                 right_time: str = "observed_at", out_time: str = "weather_time") -> DataFrame:
    """Attach to each left row the right row nearest in time, with no tolerance.

    Equal distances go to the earlier right time. When a right time repeats, one of its rows
    is taken (the greatest by value, so reruns agree). One output row per left row.
    """
    times = asof_nearest_times(left.select(F.col(left_time).alias("t")),
                               right.select(F.col(right_time).alias("t")))
    measures = [c for c in right.columns if c != right_time]
    one_per_time = right.groupBy(right_time).agg(F.max(F.struct(*measures)).alias("_m")).select(
        F.col(right_time).alias(out_time), *[F.col(f"_m.{c}").alias(c) for c in measures])
    mapped = left.join(times.select(F.col("t").alias("_lt"), F.col("match_time").alias(out_time)),
                       F.col(left_time) == F.col("_lt"), "left").drop("_lt")
    return mapped.join(one_per_time, out_time, "left")


def horizon_matches(readings: DataFrame, horizon_minutes: int = 120, offsets: tuple[int, ...] = (0, -5, 5),
                    entity: str = "ride", time_col: str = "observed_at", value: str = "current_wait_time",
                    key: str = "reading_id") -> DataFrame:
    """For each reading (entity, t), its entity's value at t + horizon, else at the next probe offset.

    Probes are tried in the order of ``offsets`` (minutes added to t + horizon); the first probe
    time holding a non-null value wins. Instead of exploding every reading into its probes, each
    candidate future reading is exploded into the (at most ``len(offsets)``) reading times it
    could answer, keeping the best probe per time with a map-side partial aggregate. The result
    is then joined to the readings on their own unique key (entity, t), so the readings side keeps
    its partitioning and the hot entity is spread by time.
    Output: readings' columns plus y_lookup, source_time, offset_minutes (null when no hit).
    """
    probes = F.array(*[F.lit(i) for i in range(len(offsets))])
    off_of = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pri") + 1)
    cand = (readings.filter(F.col(value).isNotNull())
            .select(F.col(entity).alias("_e"), F.col(time_col).alias("_src"), F.col(value).alias("_v"))
            .withColumn("_pri", F.explode(probes))
            .withColumn("_t", F.col("_src") - F.make_dt_interval(mins=F.lit(horizon_minutes) + off_of))
            .groupBy("_e", "_t")
            .agg(*[F.max(F.when(F.col("_pri") == i, F.col("_v"))).alias(f"_v{i}") for i in range(len(offsets))]))
    joined = readings.join(cand, (readings[entity] == cand["_e"]) & (readings[time_col] == cand["_t"]), "left")
    hit_off = F.lit(None).cast("int")
    for i in reversed(range(len(offsets))):
        hit_off = F.when(F.col(f"_v{i}").isNotNull(), F.lit(offsets[i])).otherwise(hit_off)
    return joined.select(
        *[readings[c] for c in readings.columns],
        F.coalesce(*[F.col(f"_v{i}") for i in range(len(offsets))]).cast("double").alias("y_lookup"),
        (readings[time_col] + F.make_dt_interval(mins=F.lit(horizon_minutes) + hit_off)).alias("source_time"),
        F.abs(hit_off).cast("int").alias("offset_minutes"))
