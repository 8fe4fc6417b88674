-- Ridge finish times in both directions and at three levels of power.
-- needs: request_scenarios, route_summary, usable_models
WITH variants AS (
    SELECT request_id, athlete_id, r.reversed, watts_change, (watts + watts_change) / kilos AS changed_watt_kg,
        r.reversed = s.reversed AND watts_change = 0 AS as_requested,
        [distance_meters, elevation_gain, hour_of_day, atl, ctl, changed_watt_kg, avg_temperature,
         dh_extreme_pct, dh_pct, green_pct, yellow_pct, orange_pct, red_pct, black_pct] AS features
    FROM (SELECT *, unnest([-20, 0, 20]) AS watts_change FROM request_scenarios) s JOIN route_summary r USING (route_id)
    WHERE is_valid AND distance_meters > 0
)
SELECT request_id, reversed, watts_change, changed_watt_kg AS watt_kg,
    intercept + list_sum([(features[i] - means[i]) / spreads[i] * weights[i] FOR i IN range(1, 15)])
        AS predicted_seconds,
    as_requested
FROM variants JOIN usable_models USING (athlete_id)
WHERE model = 'Ridge'
