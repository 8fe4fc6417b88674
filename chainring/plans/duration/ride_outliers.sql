-- Summary values outside the box-plot fences.
-- needs: activity_summary
WITH cells AS (
    SELECT athlete_id, activity_id, ride_date, measure, observed
    FROM (SELECT *, distance_meters / nullif(duration_seconds, 0) * 3.6 AS speed_kmh FROM activity_summary)
    UNPIVOT (observed FOR measure IN (distance_meters, elevation_gain, duration_seconds, speed_kmh))
), quartiles AS (
    SELECT measure, quantile_cont(observed, 0.25) AS q1, quantile_cont(observed, 0.75) AS q3 FROM cells GROUP BY ALL
)
SELECT cells.*, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM cells JOIN quartiles USING (measure)
WHERE observed NOT BETWEEN low_fence AND high_fence
