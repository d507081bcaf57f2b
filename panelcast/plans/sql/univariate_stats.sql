-- Pearson, Spearman (average ranks) and sample covariance on complete pairs.
WITH l AS (
    SELECT feature, x, y FROM (
        UNPIVOT (SELECT wait_time_in_2h AS y, adjust_capacity, CAST(downtime AS DOUBLE) AS downtime,
                        CAST(current_wait_time AS DOUBLE) AS current_wait_time, time_to_parade_1, time_to_parade_2,
                        time_to_night_show FROM clean_readings WHERE wait_time_in_2h IS NOT NULL)
        ON adjust_capacity, downtime, current_wait_time, time_to_parade_1, time_to_parade_2, time_to_night_show
        INTO NAME feature VALUE x)
), r AS (
    SELECT feature, x, y,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY feature ORDER BY y) + (count(*) OVER (PARTITION BY feature, y) - 1) / 2.0 AS ry
    FROM l
)
SELECT feature,
       CASE WHEN count(*) >= 3 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS pearson,
       CASE WHEN count(*) >= 3 AND stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN corr(rx, ry) END AS spearman,
       CASE WHEN count(*) >= 3 THEN covar_samp(x, y) END AS covariance
FROM r GROUP BY feature
