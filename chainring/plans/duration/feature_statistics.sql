-- The distribution of each duration feature and of the label.
-- needs: duration_cells
WITH binned AS (
    SELECT *, (cell - min(cell) OVER named) / nullif(max(cell) OVER named - min(cell) OVER named, 0) AS fraction
    FROM duration_cells
    WINDOW named AS (PARTITION BY column_name)
), figures AS (
    SELECT column_name, count(*) AS n_rows, avg(cell) AS mean_value, stddev_pop(cell) AS std_value,
        min(cell) AS min_value, median(cell) AS median_value, max(cell) AS max_value,
        list(least(floor(coalesce(fraction, 0) * 10), 9)) AS bins
    FROM binned
    GROUP BY ALL
)
SELECT * EXCLUDE (bins), [len([b FOR b IN bins IF b = n]) FOR n IN range(10)] AS histogram FROM figures
