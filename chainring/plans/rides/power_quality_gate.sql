-- Missing and infinite raw inputs of the power model, per ride.
-- needs: distinct_samples, wellness_prepared
WITH cells AS (
    SELECT activity_id, seq, name, cell, cell IS NULL OR isnan(cell) AS is_missing
    FROM (SELECT s.*, atl_start, ctl_start, watt_kg
          FROM distinct_samples s
          LEFT JOIN wellness_prepared w ON s.athlete_id = w.athlete_id AND s.ts::DATE = w.wellness_date
          WHERE ts IS NOT NULL)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (
        distance, altitude, grade, power, temperature, atl_start, ctl_start, watt_kg))
), judged AS (
    SELECT *, count(*) FILTER (isfinite(cell)) OVER (PARTITION BY activity_id, name) = 0 AS is_empty FROM cells
), rides AS (
    SELECT activity_id, count(DISTINCT seq) AS n_samples, count(*) FILTER (is_missing) AS missing_cells,
        count(*) FILTER (isinf(cell)) AS infinite_cells, count(DISTINCT seq) FILTER (is_missing) AS incomplete_rows,
        coalesce(list_sort(list(DISTINCT name) FILTER (is_empty)), []) AS empty_columns
    FROM judged
    GROUP BY ALL
)
SELECT *, CASE WHEN infinite_cells > 0 THEN 'infinite' WHEN len(empty_columns) > 0 THEN 'unfillable'
               WHEN missing_cells > 0 THEN 'fillable' ELSE 'complete' END AS verdict
FROM rides
