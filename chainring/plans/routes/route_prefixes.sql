-- Totals of the first quarters of each route and direction.
-- needs: route_steps
WITH candidates AS (
    SELECT *, max(distance_accumulated) OVER (PARTITION BY route_id, reversed) * (part / 100) AS distance
    FROM (SELECT *, unnest([25, 50, 75, 100]) AS part FROM route_steps)
)
SELECT route_id, reversed, '0-' || part || '%' AS quart, distance, count(*)::INT AS n_points,
    arg_max(latitude, step_no) AS lat, arg_max(longitude, step_no) AS lon,
    sum(step_distance) AS distance_meters, sum(greatest(altitude_diff, 0)) AS elevation_gain,
    sum(IF(slope_color = 'dh_extreme', step_distance, 0)) / nullif(sum(step_distance), 0) AS dh_extreme_pct,
    sum(IF(slope_color = 'dh', step_distance, 0)) / nullif(sum(step_distance), 0) AS dh_pct,
    sum(IF(slope_color = 'green', step_distance, 0)) / nullif(sum(step_distance), 0) AS green_pct,
    sum(IF(slope_color = 'yellow', step_distance, 0)) / nullif(sum(step_distance), 0) AS yellow_pct,
    sum(IF(slope_color = 'orange', step_distance, 0)) / nullif(sum(step_distance), 0) AS orange_pct,
    sum(IF(slope_color = 'red', step_distance, 0)) / nullif(sum(step_distance), 0) AS red_pct,
    sum(IF(slope_color = 'black', step_distance, 0)) / nullif(sum(step_distance), 0) AS black_pct
FROM candidates
WHERE distance_accumulated <= distance
GROUP BY ALL
