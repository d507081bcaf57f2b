-- One ride's clean readings on one date.
SELECT reading_id, observed_at, ride, current_wait_time
FROM clean_readings
WHERE ride = 'thunder lagoon rapids'
  AND observed_at >= TIMESTAMP '2021-07-15 00:00:00' AND observed_at < TIMESTAMP '2021-07-16 00:00:00'
ORDER BY observed_at, reading_id
