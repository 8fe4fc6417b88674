-- Each feature of the requests beside the same feature of the training rows.
-- needs: duration_cells, request_features
WITH trained AS (
    SELECT column_no, column_name AS feature, avg(cell) AS training_mean, min(cell) AS low, max(cell) AS high,
        CASE WHEN min(cell) < max(cell) THEN stddev_pop(cell) END AS deviation
    FROM duration_cells
    GROUP BY ALL
), asked AS (
    SELECT unnest(range(14)) AS column_no, unnest(features) AS cell FROM request_features
)
SELECT feature, training_mean, avg(cell) AS request_mean, (avg(cell) - training_mean) / deviation AS shift,
    count(*) AS n_values, count(*) FILTER (cell < low - 1e-9 OR cell > high + 1e-9) AS n_outside
FROM asked JOIN trained USING (column_no)
GROUP BY feature, training_mean, deviation
