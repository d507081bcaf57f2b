-- Weather gaps filled with column means.
SELECT observed_at,
       coalesce(temp, avg(temp) OVER ()) AS temp, coalesce(dew_point, avg(dew_point) OVER ()) AS dew_point,
       coalesce(feels_like, avg(feels_like) OVER ()) AS feels_like, coalesce(pressure, avg(pressure) OVER ()) AS pressure,
       coalesce(humidity, avg(humidity) OVER ()) AS humidity, coalesce(wind_speed, avg(wind_speed) OVER ()) AS wind_speed,
       coalesce(rain_1h, avg(rain_1h) OVER ()) AS rain_1h, coalesce(snow_1h, avg(snow_1h) OVER ()) AS snow_1h,
       coalesce(clouds_all, avg(clouds_all) OVER ()) AS clouds_all
FROM weather
