-- One row per ride and date.
-- needs: clean_samples, sample_slopes, wellness_prepared
WITH samples AS (
    SELECT * REPLACE (coalesce(distance, 0) AS distance) FROM clean_samples JOIN sample_slopes USING (activity_id, seq)
), days AS (
    SELECT athlete_id, activity_id, ride_date, max(distance) AS distance_meters,
        sum(greatest(altitude_diff, 0)) AS elevation_gain, max(elapsed_time) AS duration_seconds,
        arg_min(hour_of_day, sample_no) AS hour_of_day, avg(temperature) AS avg_temperature
    FROM samples
    GROUP BY ALL
), shares AS (
    SELECT activity_id,
        sum(IF(slope_color = 'dh_extreme', distance, 0)) / nullif(sum(distance), 0) AS dh_extreme_pct,
        sum(IF(slope_color = 'dh', distance, 0)) / nullif(sum(distance), 0) AS dh_pct,
        sum(IF(slope_color = 'green', distance, 0)) / nullif(sum(distance), 0) AS green_pct,
        sum(IF(slope_color = 'yellow', distance, 0)) / nullif(sum(distance), 0) AS yellow_pct,
        sum(IF(slope_color = 'orange', distance, 0)) / nullif(sum(distance), 0) AS orange_pct,
        sum(IF(slope_color = 'red', distance, 0)) / nullif(sum(distance), 0) AS red_pct,
        sum(IF(slope_color = 'black', distance, 0)) / nullif(sum(distance), 0) AS black_pct
    FROM samples
    GROUP BY ALL
)
SELECT days.* EXCLUDE (avg_temperature), atl_start, ctl_start, watt_kg, avg_temperature, shares.* EXCLUDE (activity_id)
FROM days
JOIN shares ON shares.activity_id = days.activity_id
JOIN wellness_prepared w ON w.athlete_id = days.athlete_id AND w.wellness_date = days.ride_date
WHERE atl_start + ctl_start + watt_kg + avg_temperature IS NOT NULL
