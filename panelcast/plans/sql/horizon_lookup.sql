-- Readings with a recorded wait at a probe time.
SELECT reading_id, ride, observed_at, y_lookup, source_time, offset_minutes, TRUE AS lookup
FROM horizon_hits WHERE y_lookup IS NOT NULL
