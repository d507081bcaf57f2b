-- Ride codes in code-point order of training rides.
WITH t AS (SELECT DISTINCT ride FROM clean_readings WHERE wait_time_in_2h IS NOT NULL),
     c AS (SELECT ride, CAST(row_number() OVER (ORDER BY ride COLLATE "binary") - 1 AS INTEGER) AS ride_code FROM t)
SELECT r.reading_id, c.ride_code FROM clean_readings r LEFT JOIN c ON r.ride = c.ride
