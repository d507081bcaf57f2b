-- Calendar parts, cyclical encodings, season and month flags of each reading.
SELECT reading_id,
       CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
       CAST(day(observed_at) AS INTEGER) AS day, CAST(hour(observed_at) AS INTEGER) AS hour,
       CAST(minute(observed_at) AS INTEGER) AS minute,
       CAST(isodow(observed_at) - 1 AS INTEGER) AS weekday,
       CAST(60 * hour(observed_at) + minute(observed_at) AS INTEGER) AS minute_of_day,
       CASE WHEN isodow(observed_at) - 1 >= 5 THEN 1 ELSE 0 END AS weekend,
       sin(2 * pi() * hour(observed_at) / 24) AS hour_sin, cos(2 * pi() * hour(observed_at) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(observed_at) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(observed_at) - 1) / 7) AS weekday_cos,
       sin(2 * pi() * (60 * hour(observed_at) + minute(observed_at)) / 1440) AS minute_sin,
       cos(2 * pi() * (60 * hour(observed_at) + minute(observed_at)) / 1440) AS minute_cos,
       CASE WHEN month(observed_at) IN (12, 1, 2) THEN 0 WHEN month(observed_at) IN (9, 10, 11) THEN 1
            WHEN month(observed_at) IN (3, 4, 5) THEN 2 WHEN month(observed_at) IN (6, 7, 8) THEN 3 ELSE -1 END AS season,
       CASE WHEN year(observed_at) * 100 + month(observed_at) BETWEEN 202001 AND 202205 THEN 1 ELSE 0 END AS period_flag,
       CASE WHEN month(observed_at) IN (2, 4, 7, 8, 12) THEN 1 ELSE 0 END AS vacation_flag
FROM clean_readings
