-- Clean readings per ride and their share of all clean readings.
SELECT ride, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM clean_readings
GROUP BY ride
