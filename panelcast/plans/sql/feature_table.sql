-- Model-ready feature table.
WITH cal AS (SELECT DISTINCT holiday_date, calendar, weight FROM holiday_calendar),
     hol AS (SELECT holiday_date, sum(weight) AS score FROM cal GROUP BY holiday_date),
     st AS (SELECT ride, avg(adjust_capacity) AS m, stddev_samp(adjust_capacity) AS s FROM clean_readings GROUP BY ride),
     j AS (
        SELECT r.*, w.temp, w.humidity, w.rain_1h, coalesce(h.score, 0.0) AS holiday_score, st.m, st.s
        FROM clean_readings r
        LEFT JOIN weather w ON r.observed_at = w.observed_at
        LEFT JOIN hol h ON CAST(r.observed_at AS DATE) = h.holiday_date
        LEFT JOIN st ON r.ride = st.ride)
SELECT reading_id, observed_at, ride, current_wait_time, wait_time_in_2h AS label,
       (hour(observed_at) - 15) / 6.0 AS hour_centered,
       CAST(isodow(observed_at) - 1 AS INTEGER) AS weekday,
       CAST(year(observed_at) - 2019 AS INTEGER) AS year_offset,
       holiday_score,
       CASE WHEN ride = 'thunder lagoon rapids' THEN 1 ELSE 0 END AS is_hot_ride,
       CASE WHEN downtime > 0 THEN 1 ELSE 0 END AS has_downtime,
       CASE WHEN s IS NOT NULL AND s <> 0 AND NOT isnan(s) THEN (adjust_capacity - m) / s ELSE adjust_capacity - m END
           AS capacity_normalized,
       least(coalesce(time_to_parade_1, 240), coalesce(time_to_parade_2, 240), coalesce(time_to_night_show, 240), 240.0)
           AS time_to_next_event,
       CASE WHEN temp IS NULL OR humidity IS NULL THEN NULL ELSE
         least(greatest(
           least(greatest(1 - abs(temp - 20) / 25, 0), 1) * least(greatest(1 - abs(humidity - 50) / 50, 0), 1)
           * CASE WHEN rain_1h > 0 THEN 0.3 ELSE 1.0 END, 0), 1) END AS weather_comfort
FROM j
