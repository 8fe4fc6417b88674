-- Missing and non-finite cells per column.
-- needs: distinct_samples
WITH cells AS (
    SELECT activity_id, column_name, cell
    FROM (SELECT * REPLACE (epoch(ts) AS ts, position_lat::DOUBLE AS position_lat,
                            position_long::DOUBLE AS position_long) FROM distinct_samples)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        ts, distance, altitude, grade, power, temperature, heart_rate, cadence, position_lat, position_long))
)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_null,
    count(*) FILTER (isnan(cell)) AS n_nan, count(*) FILTER (isinf(cell)) AS n_infinite,
    count(DISTINCT activity_id) - count(DISTINCT activity_id) FILTER (isfinite(cell)) AS n_activities_without
FROM cells
GROUP BY ALL
