-- Description of each numeric reading column.
WITH l AS (
    UNPIVOT (SELECT CAST(adjust_capacity AS DOUBLE) AS adjust_capacity, CAST(downtime AS DOUBLE) AS downtime,
                    CAST(current_wait_time AS DOUBLE) AS current_wait_time, time_to_parade_1, time_to_parade_2,
                    time_to_night_show, wait_time_in_2h FROM clean_readings)
    ON COLUMNS(*) INTO NAME feature VALUE value
)
SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM l GROUP BY feature
