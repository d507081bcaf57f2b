-- Rides with at least 20 labelled clean readings.
SELECT ride, count(*) AS n
FROM clean_readings
WHERE wait_time_in_2h IS NOT NULL
GROUP BY ride
HAVING count(*) >= 20
