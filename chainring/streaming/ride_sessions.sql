-- Each athlete's samples, cut at breaks of more than 1800 seconds.
-- needs: clean_samples
WITH breaks AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY athlete_id ORDER BY ts)) > 1800e6 AS is_break
    FROM clean_samples
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY athlete_id ORDER BY ts) AS session_no FROM breaks
)
SELECT athlete_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_samples,
    count(DISTINCT activity_id) AS n_activities
FROM numbered
GROUP BY athlete_id, session_no
