-- One run's distinct Final predictions with a constant key.
SELECT DISTINCT observed_at, attraction, y_pred, 'Final' AS KEY
FROM forecast_runs WHERE run_name = 'boost_fast' AND split_key = 'Final'
