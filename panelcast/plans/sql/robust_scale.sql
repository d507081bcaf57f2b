-- Scaled by training median and IQR.
WITH q AS (SELECT quantile_cont(adjust_capacity, [0.25, 0.5, 0.75]) AS a,
                  quantile_cont(CAST(downtime AS DOUBLE), [0.25, 0.5, 0.75]) AS d,
                  quantile_cont(CAST(current_wait_time AS DOUBLE), [0.25, 0.5, 0.75]) AS w
           FROM clean_readings WHERE wait_time_in_2h IS NOT NULL)
SELECT reading_id,
       (adjust_capacity - a[2]) / CASE WHEN a[3] - a[1] = 0 THEN 1 ELSE a[3] - a[1] END AS adjust_capacity,
       (downtime - d[2]) / CASE WHEN d[3] - d[1] = 0 THEN 1 ELSE d[3] - d[1] END AS downtime,
       (current_wait_time - w[2]) / CASE WHEN w[3] - w[1] = 0 THEN 1 ELSE w[3] - w[1] END AS current_wait_time
FROM clean_readings, q
