-- Lowest-RMSE run per ride, ties to the first name.
WITH s AS (SELECT run_name, ride, sqrt(avg((label - y_pred) ^ 2)) AS rmse FROM validation_rows GROUP BY run_name, ride)
SELECT ride, arg_min(run_name, (rmse, run_name)) AS run_name, min(rmse) AS rmse FROM s GROUP BY ride
