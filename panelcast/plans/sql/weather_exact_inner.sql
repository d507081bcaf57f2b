-- Exact-time weather, dropping readings without one.
SELECT r.reading_id, r.observed_at, r.ride, w.temp, w.humidity, w.wind_speed, w.rain_1h, w.snow_1h
FROM clean_readings r JOIN weather w ON r.observed_at = w.observed_at
