-- Steps and slopes, with missing distance and altitude as 0.
-- needs: clean_samples
WITH steps AS (
    SELECT activity_id, seq,
        coalesce(coalesce(distance, 0) - lag(coalesce(distance, 0)) OVER ride, 0) AS distance_diff,
        coalesce(coalesce(altitude, 0) - lag(coalesce(altitude, 0)) OVER ride, 0) AS altitude_diff,
        (epoch_us(ts) - epoch_us(min(ts) OVER ride)) / 1e6 AS elapsed_time
    FROM clean_samples
    WINDOW ride AS (PARTITION BY activity_id ORDER BY sample_no)
), sloped AS (
    SELECT *, IF(distance_diff = 0, 0, least(greatest(altitude_diff / distance_diff * 100, -100), 100)) AS slope
    FROM steps
)
SELECT activity_id, seq, distance_diff, altitude_diff, slope,
    CASE WHEN slope <= -15 THEN 'dh_extreme' WHEN slope <= -1 THEN 'dh' WHEN slope <= 4 THEN 'green'
         WHEN slope <= 8 THEN 'yellow' WHEN slope <= 12 THEN 'orange' WHEN slope <= 20 THEN 'red'
         ELSE 'black' END AS slope_color,
    elapsed_time
FROM sloped
