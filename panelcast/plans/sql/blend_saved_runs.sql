-- Validation keys blended with weights proportional to 1 / (reported RMSE - 8)^2.
WITH d AS (SELECT DISTINCT * FROM forecast_runs WHERE split_key = 'Validation'),
     w AS (SELECT run_name, (1.0 / ((reported_rmse - 8) * (reported_rmse - 8)))
                  / sum(1.0 / ((reported_rmse - 8) * (reported_rmse - 8))) OVER () AS w FROM run_scores),
     j AS (SELECT d.observed_at, d.attraction, d.split_key, d.run_name, d.y_pred * w.w AS wy FROM d JOIN w USING (run_name))
SELECT observed_at, attraction, split_key, sum(wy) AS y_pred
FROM j GROUP BY observed_at, attraction, split_key
HAVING count(DISTINCT run_name) = (SELECT count(*) FROM run_scores)
