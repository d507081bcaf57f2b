-- Rides under 1 % of training rows become RARE.
WITH t AS (SELECT ride, count(*) AS n, sum(count(*)) OVER () AS total FROM clean_readings
           WHERE wait_time_in_2h IS NOT NULL GROUP BY ride),
     k AS (SELECT ride FROM t WHERE n >= 0.01 * total)
SELECT reading_id, CASE WHEN ride IN (SELECT ride FROM k) THEN ride ELSE 'RARE' END AS ride_grouped
FROM clean_readings
