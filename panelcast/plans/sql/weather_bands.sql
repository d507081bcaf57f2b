-- Threshold flags and seasonal oddities of each weather row.
SELECT observed_at,
       CASE WHEN temp < 10 THEN 1 ELSE 0 END AS t_cold,
       CASE WHEN temp BETWEEN 10 AND 18 THEN 1 ELSE 0 END AS t_cool,
       CASE WHEN temp BETWEEN 18 AND 25 THEN 1 ELSE 0 END AS t_mild,
       CASE WHEN temp BETWEEN 25 AND 30 THEN 1 ELSE 0 END AS t_warm,
       CASE WHEN temp > 30 THEN 1 ELSE 0 END AS t_hot,
       CASE WHEN rain_1h > 0 THEN 1 ELSE 0 END AS rain_any,
       CASE WHEN rain_1h > 2 THEN 1 ELSE 0 END AS rain_heavy,
       CASE WHEN snow_1h > 0 THEN 1 ELSE 0 END AS snow_any,
       CASE WHEN wind_speed > 15 THEN 1 ELSE 0 END AS windy,
       CASE WHEN humidity < 40 THEN 1 ELSE 0 END AS dry_air,
       CASE WHEN humidity > 70 THEN 1 ELSE 0 END AS humid,
       CASE WHEN month(observed_at) IN (6, 7, 8) AND temp < 15 THEN 1 ELSE 0 END AS cold_summer,
       CASE WHEN month(observed_at) IN (12, 1, 2) AND temp > 25 THEN 1 ELSE 0 END AS warm_winter
FROM weather
