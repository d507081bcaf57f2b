-- Lookup coverage per ride and overall.
SELECT ride, count(*) AS total, count(y_lookup) AS hits, count(*) - count(y_lookup) AS misses,
       count(y_lookup) / count(*) AS hit_rate,
       count(*) FILTER (WHERE offset_minutes = 0) AS exact_hits,
       count(*) FILTER (WHERE offset_minutes > 0) AS approx_hits,
       avg(CAST(offset_minutes AS DOUBLE)) FILTER (WHERE offset_minutes > 0) AS mean_approx_offset
FROM horizon_hits
GROUP BY ROLLUP (ride)
