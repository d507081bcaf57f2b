-- Gaussian kernel density of the current wait on 200 grid points.
WITH v AS (SELECT CAST(current_wait_time AS DOUBLE) AS x FROM clean_readings WHERE current_wait_time IS NOT NULL),
     s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
     g AS (SELECT CAST(range AS INTEGER) AS point, lo - 3 * h + range * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS gx, n, h
           FROM range(200), s)
SELECT point, gx AS x, sum(exp(-0.5 * ((gx - x) / h) ^ 2) / (sqrt(2 * pi()) * h)) / any_value(n) AS density
FROM g, v GROUP BY point, gx
