-- Samples and forward metres per ride and slope band.
-- needs: clean_samples, sample_slopes
WITH steps AS (
    SELECT activity_id, slope_color, distance - lag(distance) OVER (PARTITION BY activity_id ORDER BY sample_no) AS step
    FROM clean_samples JOIN sample_slopes USING (activity_id, seq)
), bands AS (
    SELECT activity_id, unnest(['dh_extreme', 'dh', 'green', 'yellow', 'orange', 'red', 'black']) AS slope_color,
        unnest(range(7))::INT AS band_no
    FROM (SELECT DISTINCT activity_id FROM steps)
), totals AS (
    SELECT bands.*, count(steps.activity_id) AS n_samples, sum(IF(step > 0, step, 0)) AS meters
    FROM bands LEFT JOIN steps ON bands.activity_id = steps.activity_id AND bands.slope_color = steps.slope_color
    GROUP BY ALL
)
SELECT *, meters / nullif(sum(meters) OVER (PARTITION BY activity_id), 0) AS share FROM totals
