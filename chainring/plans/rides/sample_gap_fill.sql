-- Readings carried forward, then backward.
-- needs: clean_samples
WITH filled AS (
    SELECT activity_id, seq,
        coalesce(last_value(distance IGNORE NULLS) OVER forward,
                 last_value(distance IGNORE NULLS) OVER backward) AS distance,
        coalesce(last_value(altitude IGNORE NULLS) OVER forward,
                 last_value(altitude IGNORE NULLS) OVER backward) AS altitude,
        coalesce(last_value(grade IGNORE NULLS) OVER forward,
                 last_value(grade IGNORE NULLS) OVER backward) AS grade,
        coalesce(last_value(power IGNORE NULLS) OVER forward,
                 last_value(power IGNORE NULLS) OVER backward) AS power,
        coalesce(last_value(temperature IGNORE NULLS) OVER forward,
                 last_value(temperature IGNORE NULLS) OVER backward) AS temperature,
        coalesce(last_value(heart_rate IGNORE NULLS) OVER forward,
                 last_value(heart_rate IGNORE NULLS) OVER backward) AS heart_rate,
        coalesce(last_value(cadence IGNORE NULLS) OVER forward,
                 last_value(cadence IGNORE NULLS) OVER backward) AS cadence,
        list_count([s.distance, s.altitude, s.grade, s.power, s.temperature, s.heart_rate, s.cadence]) AS n_measured
    FROM clean_samples s
    WINDOW forward AS (PARTITION BY activity_id ORDER BY sample_no),
           backward AS (PARTITION BY activity_id ORDER BY sample_no DESC)
)
SELECT * EXCLUDE (n_measured),
    (list_count([distance, altitude, grade, power, temperature, heart_rate, cadence]) - n_measured)::INT AS n_filled
FROM filled
