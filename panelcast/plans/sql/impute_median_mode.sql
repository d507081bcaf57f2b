-- Training medians and the most frequent training ride kind fill the gaps.
WITH a AS (SELECT lower(regexp_replace(attraction, '^\s+|\s+$', '', 'g')) AS ride, ride_kind FROM attractions),
     r AS (SELECT c.*, a.ride_kind FROM clean_readings c LEFT JOIN a ON c.ride = a.ride),
     t AS (SELECT * FROM r WHERE wait_time_in_2h IS NOT NULL),
     m AS (SELECT quantile_cont(current_wait_time, 0.5) AS w, quantile_cont(time_to_parade_1, 0.5) AS p1,
                  quantile_cont(time_to_parade_2, 0.5) AS p2, quantile_cont(time_to_night_show, 0.5) AS ns FROM t),
     k AS (SELECT ride_kind FROM t WHERE ride_kind IS NOT NULL GROUP BY ride_kind ORDER BY count(*) DESC, ride_kind LIMIT 1)
SELECT reading_id, coalesce(CAST(current_wait_time AS DOUBLE), m.w) AS current_wait_time,
       coalesce(time_to_parade_1, m.p1) AS time_to_parade_1, coalesce(time_to_parade_2, m.p2) AS time_to_parade_2,
       coalesce(time_to_night_show, m.ns) AS time_to_night_show,
       coalesce(r.ride_kind, (SELECT ride_kind FROM k)) AS ride_kind
FROM r, m
