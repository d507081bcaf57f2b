-- Five contiguous time-ordered folds; the first n mod 5 hold one row more.
WITH t AS (
    SELECT reading_id, row_number() OVER (ORDER BY observed_at, reading_id) - 1 AS pos, count(*) OVER () AS n
    FROM clean_readings WHERE wait_time_in_2h IS NOT NULL
), q AS (SELECT *, n // 5 AS q, n % 5 AS r FROM t)
SELECT reading_id,
       CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // q END AS INTEGER) AS fold
FROM q
