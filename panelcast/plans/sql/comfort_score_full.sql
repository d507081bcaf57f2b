-- Comfort score with wind and snow penalties.
SELECT observed_at, wind_speed, snow_1h,
       CASE WHEN temp IS NULL OR humidity IS NULL THEN NULL ELSE
         least(greatest(
           least(greatest(1 - abs(temp - 20) / 25, 0), 1) * least(greatest(1 - abs(humidity - 50) / 50, 0), 1)
           * CASE WHEN rain_1h > 0 THEN 0.3 ELSE 1.0 END, 0), 1)
         * CASE WHEN wind_speed > 15 THEN 0.5 ELSE 1.0 END * CASE WHEN snow_1h > 0 THEN 0.2 ELSE 1.0 END END AS score_full
FROM weather
