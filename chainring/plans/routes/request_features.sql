-- The duration features of each valid request and quarter.
-- needs: request_scenarios, route_prefixes
SELECT request_id, quart, athlete_id,
    [distance_meters, elevation_gain, hour_of_day, atl, ctl, watt_kg, avg_temperature,
     dh_extreme_pct, dh_pct, green_pct, yellow_pct, orange_pct, red_pct, black_pct] AS features
FROM request_scenarios JOIN route_prefixes USING (route_id, reversed)
WHERE is_valid AND distance_meters > 0
