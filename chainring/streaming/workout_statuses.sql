-- Whether each planned workout has been ridden.
-- needs: current_workouts
WITH activities AS (
    SELECT activity_id, sport
    FROM activity_feed
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
)
SELECT workout_id, athlete_id, paired_activity_id,
    CASE WHEN paired_activity_id IS NULL THEN 'unpaired' WHEN activity_id IS NULL THEN 'missing'
         ELSE 'done' END AS status,
    sport
FROM current_workouts LEFT JOIN activities ON activity_id = paired_activity_id
