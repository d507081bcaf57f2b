-- Distinct validation predictions joined to the recorded label.
WITH d AS (SELECT DISTINCT * FROM forecast_runs WHERE split_key = 'Validation')
SELECT d.run_name, d.observed_at, d.attraction, d.y_pred, r.ride, r.reading_id, r.wait_time_in_2h AS label
FROM d JOIN clean_readings r
  ON r.ride = lower(regexp_replace(d.attraction, '^\s+|\s+$', '', 'g')) AND r.observed_at = d.observed_at
WHERE r.wait_time_in_2h IS NOT NULL
