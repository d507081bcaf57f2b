-- Readings with no recorded wait at any probe time.
SELECT reading_id, ride, observed_at, observed_at + INTERVAL 120 MINUTE AS target_time
FROM horizon_hits WHERE y_lookup IS NULL
