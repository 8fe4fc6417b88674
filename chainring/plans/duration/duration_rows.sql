-- The complete summary rows as features and label.
-- needs: activity_summary
SELECT athlete_id, activity_id, ride_date,
    [distance_meters, elevation_gain, hour_of_day, atl_start, ctl_start, watt_kg, avg_temperature,
     dh_extreme_pct, dh_pct, green_pct, yellow_pct, orange_pct, red_pct, black_pct] AS features,
    duration_seconds
FROM activity_summary
WHERE green_pct IS NOT NULL
