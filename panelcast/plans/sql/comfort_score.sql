-- Comfort score of each weather row.
SELECT observed_at, temp, humidity, rain_1h,
       CASE WHEN temp IS NULL OR humidity IS NULL THEN NULL ELSE
         least(greatest(
           least(greatest(1 - abs(temp - 20) / 25, 0), 1) * least(greatest(1 - abs(humidity - 50) / 50, 0), 1)
           * CASE WHEN rain_1h > 0 THEN 0.3 ELSE 1.0 END, 0), 1) END AS score
FROM weather
