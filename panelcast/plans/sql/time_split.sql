-- Earliest 80 % of training readings train.
WITH t AS (
    SELECT reading_id, row_number() OVER (ORDER BY observed_at, reading_id) - 1 AS pos, count(*) OVER () AS n
    FROM clean_readings WHERE wait_time_in_2h IS NOT NULL
)
SELECT reading_id, CASE WHEN pos < floor(0.8 * n + 1e-9) THEN 'train' ELSE 'test' END AS role FROM t
