-- Current wait 1..4 readings later within each ride.
SELECT reading_id,
       lead(current_wait_time, 1) OVER w AS wait_lead_1, lead(current_wait_time, 2) OVER w AS wait_lead_2,
       lead(current_wait_time, 3) OVER w AS wait_lead_3, lead(current_wait_time, 4) OVER w AS wait_lead_4
FROM clean_readings
WINDOW w AS (PARTITION BY ride ORDER BY observed_at, reading_id)
