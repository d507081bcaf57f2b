-- Scoring readings: lookup, else the saved run's Final prediction, else none.
WITH preds AS (
    SELECT lower(regexp_replace(attraction, '^\s+|\s+$', '', 'g')) AS ride, observed_at, max(y_pred) AS y_model
    FROM forecast_runs WHERE run_name = 'knn_25' AND split_key = 'Final'
    GROUP BY 1, 2
)
SELECT h.reading_id, h.ride, h.observed_at, coalesce(h.y_lookup, p.y_model) AS y_pred,
       CASE WHEN h.y_lookup IS NOT NULL THEN 'lookup' WHEN p.y_model IS NOT NULL THEN 'model' ELSE 'none' END AS source
FROM horizon_hits h LEFT JOIN preds p ON h.ride = p.ride AND h.observed_at = p.observed_at
WHERE h.wait_time_in_2h IS NULL
