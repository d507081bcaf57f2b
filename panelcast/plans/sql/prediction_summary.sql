-- Distinct predictions summarised per run and ride.
WITH d AS (SELECT DISTINCT * FROM forecast_runs)
SELECT run_name, attraction, count(y_pred) AS n, avg(y_pred) AS mean, stddev_samp(y_pred) AS std,
       min(y_pred) AS min, max(y_pred) AS max
FROM d GROUP BY run_name, attraction
