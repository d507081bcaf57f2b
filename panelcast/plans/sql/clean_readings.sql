-- Clean readings: one row per (ride, observed_at), latest ingestion wins, larger id on ties.
WITH src AS (
    SELECT *, lower(regexp_replace(attraction, '^\s+|\s+$', '', 'g')) AS ride
    FROM wait_readings
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ride, observed_at
                                 ORDER BY ingested_at DESC, reading_id DESC) AS rn
    FROM src
)
SELECT reading_id, observed_at, ride, attraction,
       CASE WHEN isnan(adjust_capacity) THEN NULL ELSE adjust_capacity END AS adjust_capacity,
       downtime, current_wait_time, posted_wait,
       CASE WHEN isnan(time_to_parade_1) THEN NULL ELSE time_to_parade_1 END AS time_to_parade_1,
       CASE WHEN isnan(time_to_parade_2) THEN NULL ELSE time_to_parade_2 END AS time_to_parade_2,
       CASE WHEN isnan(time_to_night_show) THEN NULL ELSE time_to_night_show END AS time_to_night_show,
       status_note,
       CASE WHEN isnan(wait_time_in_2h) THEN NULL ELSE wait_time_in_2h END AS wait_time_in_2h,
       ingested_at
FROM ranked
WHERE rn = 1
