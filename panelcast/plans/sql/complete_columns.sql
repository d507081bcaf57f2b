-- Null count per clean-reading column.
WITH c AS (
    SELECT count(*) - count(reading_id) AS reading_id, count(*) - count(observed_at) AS observed_at,
           count(*) - count(ride) AS ride, count(*) - count(attraction) AS attraction,
           count(*) - count(adjust_capacity) AS adjust_capacity, count(*) - count(downtime) AS downtime,
           count(*) - count(current_wait_time) AS current_wait_time, count(*) - count(posted_wait) AS posted_wait,
           count(*) - count(time_to_parade_1) AS time_to_parade_1, count(*) - count(time_to_parade_2) AS time_to_parade_2,
           count(*) - count(time_to_night_show) AS time_to_night_show, count(*) - count(status_note) AS status_note,
           count(*) - count(wait_time_in_2h) AS wait_time_in_2h, count(*) - count(ingested_at) AS ingested_at
    FROM clean_readings
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, nulls = 0 AS kept
FROM c UNPIVOT (nulls FOR column_name IN (reading_id, observed_at, ride, attraction, adjust_capacity, downtime,
    current_wait_time, posted_wait, time_to_parade_1, time_to_parade_2, time_to_night_show, status_note,
    wait_time_in_2h, ingested_at))
