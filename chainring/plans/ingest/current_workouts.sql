-- The latest version of each planned workout.
SELECT workout_id, athlete_id, paired_activity_id,
        CASE WHEN regexp_full_match(start_date_local, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             THEN TRY_CAST(start_date_local AS TIMESTAMP) END AS start_time
FROM planned_workouts
QUALIFY row_number() OVER (PARTITION BY workout_id ORDER BY fetched_at DESC) = 1
