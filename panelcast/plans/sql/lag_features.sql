-- Current wait 1..3 readings earlier within each ride.
SELECT reading_id, ride, observed_at,
       lag(current_wait_time, 1) OVER w AS wait_lag_1,
       lag(current_wait_time, 2) OVER w AS wait_lag_2,
       lag(current_wait_time, 3) OVER w AS wait_lag_3
FROM clean_readings
WINDOW w AS (PARTITION BY ride ORDER BY observed_at, reading_id)
