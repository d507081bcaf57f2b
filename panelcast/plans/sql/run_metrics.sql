-- MAE, RMSE and R^2 of each run's validation predictions.
SELECT run_name, count(*) AS n, avg(abs(label - y_pred)) AS mae, sqrt(avg((label - y_pred) ^ 2)) AS rmse,
       CASE WHEN var_pop(label) > 0 THEN 1 - sum((label - y_pred) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM validation_rows GROUP BY run_name
