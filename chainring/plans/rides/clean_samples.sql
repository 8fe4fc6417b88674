-- The distinct samples that have a time, numbered within their ride.
-- needs: distinct_samples
SELECT activity_id, seq, athlete_id,
    row_number() OVER (PARTITION BY activity_id ORDER BY ts, seq) - 1 AS sample_no,
    ts, ts::DATE AS ride_date, hour(ts)::INT AS hour_of_day,
    CASE WHEN isfinite(distance) THEN distance END AS distance,
    CASE WHEN isfinite(altitude) THEN altitude END AS altitude,
    CASE WHEN isfinite(grade) THEN grade END AS grade,
    CASE WHEN isfinite(power) THEN power END AS power,
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    CASE WHEN isfinite(heart_rate) THEN heart_rate END AS heart_rate,
    CASE WHEN isfinite(cadence) THEN cadence END AS cadence,
    position_lat, position_long
FROM distinct_samples
WHERE ts IS NOT NULL
