-- Residual summary per equal-width bin of one run's predictions.
WITH r AS (SELECT y_pred, label - y_pred AS residual FROM validation_rows WHERE run_name = 'boost_fast'),
     mm AS (SELECT min(y_pred) AS lo, max(y_pred) AS hi FROM r),
     b AS (SELECT r.*, CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((y_pred - lo) / ((hi - lo) / 20)), 19) END AS INTEGER) AS bin
           FROM r, mm)
SELECT bin, count(*) AS n, avg(y_pred) AS mean_pred, avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual
FROM b GROUP BY bin
