-- Standardised with training mean and sample std.
WITH m AS (SELECT avg(adjust_capacity) AS ma, stddev_samp(adjust_capacity) AS sa, avg(downtime) AS md,
                  stddev_samp(downtime) AS sd, avg(current_wait_time) AS mw, stddev_samp(current_wait_time) AS sw
           FROM clean_readings WHERE wait_time_in_2h IS NOT NULL)
SELECT reading_id,
       (adjust_capacity - ma) / CASE WHEN sa = 0 OR sa IS NULL THEN 1 ELSE sa END AS adjust_capacity,
       (downtime - md) / CASE WHEN sd = 0 OR sd IS NULL THEN 1 ELSE sd END AS downtime,
       (current_wait_time - mw) / CASE WHEN sw = 0 OR sw IS NULL THEN 1 ELSE sw END AS current_wait_time
FROM clean_readings, m
