-- Where each paired activity is found.
-- needs: current_workouts, distinct_samples
WITH asked AS (
    SELECT DISTINCT paired_activity_id AS activity_id,
        paired_activity_id IN (SELECT activity_id FROM activity_blobs WHERE body <> '') AS in_cache
    FROM current_workouts
    WHERE paired_activity_id IS NOT NULL
)
SELECT activity_id, in_cache OR count(seq) > 0 AS is_found, in_cache, count(seq) AS n_samples,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM asked LEFT JOIN distinct_samples USING (activity_id)
GROUP BY activity_id, in_cache
