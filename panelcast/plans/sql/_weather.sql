-- Weather rows with NaN measures as NULL.
SELECT observed_at,
       CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
       CASE WHEN isnan(dew_point) THEN NULL ELSE dew_point END AS dew_point,
       CASE WHEN isnan(feels_like) THEN NULL ELSE feels_like END AS feels_like,
       CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
       CASE WHEN isnan(rain_1h) THEN NULL ELSE rain_1h END AS rain_1h,
       CASE WHEN isnan(snow_1h) THEN NULL ELSE snow_1h END AS snow_1h,
       CASE WHEN isnan(clouds_all) THEN NULL ELSE clouds_all END AS clouds_all
FROM weather_hourly
