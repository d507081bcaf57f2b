-- Trailing means over the last 3, 6 and 12 readings of each ride.
SELECT reading_id,
       avg(current_wait_time) OVER (PARTITION BY ride ORDER BY observed_at, reading_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma_3,
       avg(current_wait_time) OVER (PARTITION BY ride ORDER BY observed_at, reading_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma_6,
       avg(current_wait_time) OVER (PARTITION BY ride ORDER BY observed_at, reading_id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS ma_12
FROM clean_readings
