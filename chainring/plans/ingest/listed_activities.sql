-- The current activities from 2025-01-01 to the day after 2025-06-30.
WITH newest AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_date_local, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             THEN TRY_CAST(start_date_local AS TIMESTAMP) END AS start_time
    FROM activity_feed
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
)
SELECT activity_id, athlete_id, start_time, sport, title,
    activity_id IN (SELECT activity_id FROM activity_blobs WHERE body <> '') AS cached
FROM newest
WHERE start_time::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-07-01'
