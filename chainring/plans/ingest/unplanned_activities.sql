-- The rides that no current workout is paired with.
-- needs: current_workouts
WITH rides AS (
    SELECT athlete_id, activity_id, count(DISTINCT seq) AS n_samples,
        count(*) OVER (PARTITION BY athlete_id) AS athlete_activities
    FROM ride_samples
    GROUP BY athlete_id, activity_id
)
SELECT *, count(*) OVER (PARTITION BY athlete_id) AS athlete_unplanned
FROM rides
WHERE NOT EXISTS (SELECT 1 FROM current_workouts WHERE paired_activity_id = rides.activity_id)
