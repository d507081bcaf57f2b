-- Nearest weather time to each reading (ties to the earlier); measures of one row at that time.
WITH wt AS (SELECT DISTINCT observed_at AS wt FROM weather),
     r AS (SELECT reading_id, observed_at FROM clean_readings),
     back AS (SELECT r.reading_id, r.observed_at, wt.wt AS prev_t FROM r ASOF LEFT JOIN wt ON r.observed_at >= wt.wt),
     fwd AS (SELECT r.reading_id, wt.wt AS next_t FROM r ASOF LEFT JOIN
                (SELECT wt FROM wt) wt ON r.observed_at <= wt.wt),
     pick AS (
        SELECT b.reading_id, b.observed_at,
               CASE WHEN f.next_t IS NULL THEN b.prev_t
                    WHEN b.prev_t IS NULL THEN f.next_t
                    WHEN epoch_us(b.observed_at) - epoch_us(b.prev_t) <= epoch_us(f.next_t) - epoch_us(b.observed_at)
                        THEN b.prev_t ELSE f.next_t END AS weather_time
        FROM back b JOIN fwd f ON b.reading_id = f.reading_id),
     one AS (SELECT observed_at, max((temp, humidity, wind_speed, rain_1h, snow_1h)) AS m FROM weather GROUP BY observed_at)
SELECT p.reading_id, p.observed_at, p.weather_time,
       one.m[1] AS temp, one.m[2] AS humidity, one.m[3] AS wind_speed, one.m[4] AS rain_1h, one.m[5] AS snow_1h
FROM pick p LEFT JOIN one ON p.weather_time = one.observed_at
