-- Exact-time temperature minus its calendar month's mean.
WITH j AS (
    SELECT r.reading_id, CAST(month(r.observed_at) AS INTEGER) AS month, w.temp
    FROM clean_readings r JOIN weather w ON r.observed_at = w.observed_at
)
SELECT reading_id, month, temp, temp - avg(temp) OVER (PARTITION BY month) AS anomaly FROM j
