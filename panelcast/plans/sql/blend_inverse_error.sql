-- Final keys blended per ride with weights proportional to 1 / (validation RMSE + 0.1).
WITH s AS (SELECT run_name, ride, sqrt(avg((label - y_pred) ^ 2)) AS rmse FROM validation_rows GROUP BY run_name, ride),
     wt AS (SELECT run_name, ride, (1 / (rmse + 0.1)) / sum(1 / (rmse + 0.1)) OVER (PARTITION BY ride) AS weight FROM s),
     w AS (SELECT ride, max(weight) FILTER (WHERE run_name = 'boost_fast') AS w_boost_fast, max(weight) FILTER (WHERE run_name = 'boost_slow') AS w_boost_slow, max(weight) FILTER (WHERE run_name = 'forest_d12') AS w_forest_d12, max(weight) FILTER (WHERE run_name = 'knn_25') AS w_knn_25, max(weight) FILTER (WHERE run_name = 'per_ride_blend') AS w_per_ride_blend, max(weight) FILTER (WHERE run_name = 'ridge_calendar') AS w_ridge_calendar, max(weight) FILTER (WHERE run_name = 'seed_bag_35') AS w_seed_bag_35, max(weight) FILTER (WHERE run_name = 'tree_leaf1450') AS w_tree_leaf1450 FROM wt GROUP BY ride),
     a AS (WITH d AS (SELECT DISTINCT * FROM forecast_runs)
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
HAVING count(*) FILTER (WHERE run_name = 'boost_fast') > 0 AND count(*) FILTER (WHERE run_name = 'boost_slow') > 0 AND count(*) FILTER (WHERE run_name = 'forest_d12') > 0 AND count(*) FILTER (WHERE run_name = 'knn_25') > 0 AND count(*) FILTER (WHERE run_name = 'per_ride_blend') > 0 AND count(*) FILTER (WHERE run_name = 'ridge_calendar') > 0 AND count(*) FILTER (WHERE run_name = 'seed_bag_35') > 0 AND count(*) FILTER (WHERE run_name = 'tree_leaf1450') > 0)
SELECT a.observed_at, a.attraction, coalesce(w.w_boost_fast, 0) * a.pred_boost_fast + coalesce(w.w_boost_slow, 0) * a.pred_boost_slow + coalesce(w.w_forest_d12, 0) * a.pred_forest_d12 + coalesce(w.w_knn_25, 0) * a.pred_knn_25 + coalesce(w.w_per_ride_blend, 0) * a.pred_per_ride_blend + coalesce(w.w_ridge_calendar, 0) * a.pred_ridge_calendar + coalesce(w.w_seed_bag_35, 0) * a.pred_seed_bag_35 + coalesce(w.w_tree_leaf1450, 0) * a.pred_tree_leaf1450 AS y_pred
FROM a JOIN w ON w.ride = lower(regexp_replace(a.attraction, '^\s+|\s+$', '', 'g'))
WHERE a.split_key = 'Final'
