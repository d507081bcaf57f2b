-- Values beyond the 1.5-IQR fences become the median.
WITH q AS (SELECT quantile_cont(adjust_capacity, [0.25, 0.5, 0.75]) AS a,
                  quantile_cont(CAST(current_wait_time AS DOUBLE), [0.25, 0.5, 0.75]) AS w FROM clean_readings)
SELECT reading_id,
       CASE WHEN adjust_capacity < a[1] - 1.5 * (a[3] - a[1]) OR adjust_capacity > a[3] + 1.5 * (a[3] - a[1])
            THEN a[2] ELSE adjust_capacity END AS adjust_capacity,
       CASE WHEN current_wait_time < w[1] - 1.5 * (w[3] - w[1]) OR current_wait_time > w[3] + 1.5 * (w[3] - w[1])
            THEN w[2] ELSE CAST(current_wait_time AS DOUBLE) END AS current_wait_time
FROM clean_readings, q
