-- Readings interpolated by row place: p at place a and q at place b are the nearest known values.
-- needs: clean_samples
WITH cells AS (
    SELECT activity_id, seq, sample_no AS i, sensor, reading
    FROM clean_samples
    UNPIVOT INCLUDE NULLS (reading FOR sensor IN (distance, altitude, grade, power, temperature, heart_rate, cadence))
), neighbours AS (
    SELECT *,
        last_value(reading IGNORE NULLS) OVER forward AS p, max(IF(reading IS NULL, NULL, i)) OVER forward AS a,
        last_value(reading IGNORE NULLS) OVER backward AS q, min(IF(reading IS NULL, NULL, i)) OVER backward AS b
    FROM cells
    WINDOW forward AS (PARTITION BY activity_id, sensor ORDER BY i),
           backward AS (PARTITION BY activity_id, sensor ORDER BY i DESC)
), filled AS (
    SELECT activity_id, seq, sensor, coalesce(reading, p + (q - p) * (i - a) / (b - a), p) AS reading FROM neighbours
)
SELECT activity_id, seq,
    max(reading) FILTER (sensor = 'distance') AS distance,
    max(reading) FILTER (sensor = 'altitude') AS altitude,
    max(reading) FILTER (sensor = 'grade') AS grade,
    max(reading) FILTER (sensor = 'power') AS power,
    max(reading) FILTER (sensor = 'temperature') AS temperature,
    max(reading) FILTER (sensor = 'heart_rate') AS heart_rate,
    max(reading) FILTER (sensor = 'cadence') AS cadence
FROM filled
GROUP BY ALL
