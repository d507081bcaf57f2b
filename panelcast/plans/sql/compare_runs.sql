-- Two runs side by side and their difference.
WITH d AS (SELECT DISTINCT * FROM forecast_runs WHERE run_name IN ('boost_fast', 'boost_slow')),
     s AS (SELECT run_name, CAST(count(y_pred) AS DOUBLE) AS n, avg(y_pred) AS mean, stddev_samp(y_pred) AS std
           FROM d GROUP BY run_name),
     a AS (SELECT * FROM s WHERE run_name = 'boost_fast'), b AS (SELECT * FROM s WHERE run_name = 'boost_slow')
SELECT 'boost_fast' AS run, n, mean, std FROM a
UNION ALL SELECT 'boost_slow', n, mean, std FROM b
UNION ALL SELECT 'difference', b.n - a.n, b.mean - a.mean, b.std - a.std FROM a, b
