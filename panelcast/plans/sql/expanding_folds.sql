-- Three expanding-window folds over time-ordered training readings.
WITH t AS (
    SELECT reading_id, row_number() OVER (ORDER BY observed_at, reading_id) - 1 AS pos, count(*) OVER () AS n
    FROM clean_readings WHERE wait_time_in_2h IS NOT NULL
), f AS (SELECT t.*, fold, n // 4 AS m FROM t, range(3) r(fold))
SELECT CAST(fold AS INTEGER) AS fold, reading_id,
       CASE WHEN pos >= n - (3 - fold) * m AND pos < n - (3 - fold - 1) * m THEN 'test' ELSE 'train' END AS role
FROM f
WHERE pos < n - (3 - fold - 1) * m
