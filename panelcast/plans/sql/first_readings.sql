-- The first 20 clean readings by time, ride and id.
SELECT reading_id, observed_at, ride
FROM clean_readings
ORDER BY observed_at NULLS LAST, ride NULLS LAST, reading_id NULLS LAST
LIMIT 20
