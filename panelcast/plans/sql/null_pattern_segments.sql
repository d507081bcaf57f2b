-- Segment of each clean reading by which countdowns are present.
SELECT reading_id, ride, observed_at,
       CASE WHEN time_to_parade_1 IS NOT NULL AND time_to_parade_2 IS NOT NULL AND time_to_night_show IS NOT NULL
                THEN 'ALL_EVENTS'
            WHEN (time_to_parade_1 IS NOT NULL OR time_to_night_show IS NOT NULL) AND time_to_parade_2 IS NULL
                THEN 'P1_NIGHT'
            WHEN time_to_parade_1 IS NULL AND time_to_parade_2 IS NULL AND time_to_night_show IS NULL
                THEN 'NO_EVENTS'
            ELSE 'OTHER' END AS segment
FROM clean_readings
