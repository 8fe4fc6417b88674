-- The points and steps of each route, backward.
-- needs: route_steps
SELECT route_id, (row_number() OVER way - 1)::INT AS point_no, latitude, longitude, altitude,
    step_distance, altitude_diff, slope, slope_color, distance_accumulated,
    coalesce(step_distance - lag(step_distance) OVER way, 0) AS distance_diff
FROM route_steps
WHERE reversed
WINDOW way AS (PARTITION BY route_id ORDER BY step_no)
