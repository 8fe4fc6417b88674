-- Altitude dropouts and the climb with and without them.
-- needs: clean_samples
WITH steps AS (
    SELECT activity_id, altitude, count(altitude) OVER ride AS run,
        coalesce(altitude, 0) - lag(coalesce(altitude, 0)) OVER ride AS zero_filled,
        altitude - lag(altitude IGNORE NULLS) OVER ride AS carried
    FROM clean_samples
    WINDOW ride AS (PARTITION BY activity_id ORDER BY sample_no)
), gaps AS (
    SELECT *, count(*) FILTER (altitude IS NULL) OVER (PARTITION BY activity_id, run) AS gap FROM steps
)
SELECT activity_id, count(*) AS n_samples, count(*) - count(altitude) AS n_missing, max(gap) AS longest_gap,
    sum(IF(zero_filled > 0, zero_filled, 0)) AS gain_zero_filled, sum(IF(carried > 0, carried, 0)) AS gain_carried
FROM gaps
GROUP BY ALL
