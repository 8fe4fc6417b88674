-- The steps of each route, forward.
-- needs: route_steps
SELECT route_id, point_no, step_distance, altitude_diff, slope, slope_color, distance_accumulated,
    coalesce(step_distance - lag(step_distance) OVER (PARTITION BY route_id ORDER BY point_no), 0) AS distance_diff
FROM route_steps
WHERE NOT reversed
