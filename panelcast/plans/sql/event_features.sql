-- Countdown summaries, proximity, downtime, water-ride flag and load ratio.
WITH a AS (
    SELECT lower(regexp_replace(attraction, '^\s+|\s+$', '', 'g')) AS ride, is_water_ride FROM attractions
), j AS (
    SELECT r.*, a.is_water_ride,
           least(abs(time_to_parade_1), abs(time_to_parade_2), abs(time_to_night_show)) AS near
    FROM clean_readings r LEFT JOIN a ON r.ride = a.ride
)
SELECT reading_id,
       least(coalesce(time_to_parade_1, 240), coalesce(time_to_parade_2, 240), coalesce(time_to_night_show, 240), 240.0)
           AS time_to_next_event,
       near AS nearest_event,
       CASE WHEN near <= 60 THEN 1 ELSE 0 END AS within_60,
       CASE WHEN near <= 120 THEN 1 ELSE 0 END AS within_120,
       CASE WHEN downtime > 0 THEN 1 ELSE 0 END AS has_downtime,
       CASE WHEN is_water_ride THEN 1 ELSE 0 END AS is_water,
       current_wait_time / (adjust_capacity + 1) AS load_ratio
FROM j
