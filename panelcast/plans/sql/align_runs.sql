-- Saved runs pivoted to one prediction column per run; keys every run predicts.
WITH d AS (SELECT DISTINCT * FROM forecast_runs)
SELECT observed_at, attraction, split_key,
       max(y_pred) FILTER (WHERE run_name = 'boost_fast') AS pred_boost_fast,
       max(y_pred) FILTER (WHERE run_name = 'boost_slow') AS pred_boost_slow,
       max(y_pred) FILTER (WHERE run_name = 'forest_d12') AS pred_forest_d12,
       max(y_pred) FILTER (WHERE run_name = 'knn_25') AS pred_knn_25,
       max(y_pred) FILTER (WHERE run_name = 'per_ride_blend') AS pred_per_ride_blend,
       max(y_pred) FILTER (WHERE run_name = 'ridge_calendar') AS pred_ridge_calendar,
       max(y_pred) FILTER (WHERE run_name = 'seed_bag_35') AS pred_seed_bag_35,
       max(y_pred) FILTER (WHERE run_name = 'tree_leaf1450') AS pred_tree_leaf1450
FROM d
GROUP BY observed_at, attraction, split_key
HAVING count(*) FILTER (WHERE run_name = 'boost_fast') > 0 AND count(*) FILTER (WHERE run_name = 'boost_slow') > 0 AND count(*) FILTER (WHERE run_name = 'forest_d12') > 0 AND count(*) FILTER (WHERE run_name = 'knn_25') > 0 AND count(*) FILTER (WHERE run_name = 'per_ride_blend') > 0 AND count(*) FILTER (WHERE run_name = 'ridge_calendar') > 0 AND count(*) FILTER (WHERE run_name = 'seed_bag_35') > 0 AND count(*) FILTER (WHERE run_name = 'tree_leaf1450') > 0
