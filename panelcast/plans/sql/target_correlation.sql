-- Pearson r of each feature with the label, ranked by magnitude.
WITH l AS (
    SELECT feature, x, y FROM (
        UNPIVOT (SELECT wait_time_in_2h AS y, adjust_capacity, CAST(downtime AS DOUBLE) AS downtime,
                        CAST(current_wait_time AS DOUBLE) AS current_wait_time, time_to_parade_1, time_to_parade_2,
                        time_to_night_show FROM clean_readings WHERE wait_time_in_2h IS NOT NULL)
        ON adjust_capacity, downtime, current_wait_time, time_to_parade_1, time_to_parade_2, time_to_night_show
        INTO NAME feature VALUE x)
), s AS (
    SELECT feature, CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 AND count(*) >= 2 THEN corr(x, y) END AS r,
           count(*) AS n FROM l GROUP BY feature
)
SELECT feature, r, n, CAST(rank() OVER (ORDER BY abs(r) DESC NULLS LAST) AS INTEGER) AS rank FROM s
