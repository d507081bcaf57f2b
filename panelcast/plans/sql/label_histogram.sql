-- 50-bin histogram of the label with density.
WITH v AS (SELECT wait_time_in_2h AS y FROM clean_readings WHERE wait_time_in_2h IS NOT NULL),
     mm AS (SELECT min(y) AS lo, max(y) AS hi, count(*) AS n, (max(y) - min(y)) / 50 AS w FROM v),
     b AS (SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((y - lo) / w), 49) END AS INTEGER) AS bin FROM v, mm),
     c AS (SELECT bin, count(*) AS c FROM b GROUP BY bin),
     g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT g.bin, lo + g.bin * w AS lo, CASE WHEN g.bin = 49 THEN hi ELSE lo + (g.bin + 1) * w END AS hi,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count,
       coalesce(c.c, 0) / (n * CASE WHEN w = 0 THEN 1 ELSE w END) AS density
FROM g CROSS JOIN mm LEFT JOIN c ON g.bin = c.bin
