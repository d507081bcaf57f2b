-- Each clean reading with its first probe hit (t+2h, t+2h-5m, t+2h+5m) or NULLs.
WITH probes AS (
    SELECT r.reading_id, r.ride, r.observed_at, r.wait_time_in_2h, p.pri, p.off
    FROM clean_readings r, (VALUES (0, 0), (1, -5), (2, 5)) p(pri, off)
), hits AS (
    SELECT p.reading_id, p.pri, p.off, f.current_wait_time AS v, f.observed_at AS src
    FROM probes p JOIN clean_readings f
      ON f.ride = p.ride AND f.observed_at = p.observed_at + INTERVAL 120 MINUTE + p.off * INTERVAL 1 MINUTE
    WHERE f.current_wait_time IS NOT NULL
), best AS (
    SELECT reading_id, arg_min(v, pri) AS v, arg_min(src, pri) AS src, arg_min(off, pri) AS off
    FROM hits GROUP BY reading_id
)
SELECT r.reading_id, r.ride, r.observed_at, r.wait_time_in_2h,
       CAST(b.v AS DOUBLE) AS y_lookup, b.src AS source_time, CAST(abs(b.off) AS INTEGER) AS offset_minutes
FROM clean_readings r LEFT JOIN best b ON r.reading_id = b.reading_id
