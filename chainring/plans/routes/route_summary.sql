-- Totals per route and direction.
-- needs: route_steps
SELECT route_id, reversed, count(*)::INT AS n_points, sum(step_distance) AS distance_meters,
    sum(greatest(altitude_diff, 0)) AS elevation_gain,
    sum(IF(slope_color = 'dh_extreme', step_distance, 0)) / nullif(sum(step_distance), 0) AS dh_extreme_pct,
    sum(IF(slope_color = 'dh', step_distance, 0)) / nullif(sum(step_distance), 0) AS dh_pct,
    sum(IF(slope_color = 'green', step_distance, 0)) / nullif(sum(step_distance), 0) AS green_pct,
    sum(IF(slope_color = 'yellow', step_distance, 0)) / nullif(sum(step_distance), 0) AS yellow_pct,
    sum(IF(slope_color = 'orange', step_distance, 0)) / nullif(sum(step_distance), 0) AS orange_pct,
    sum(IF(slope_color = 'red', step_distance, 0)) / nullif(sum(step_distance), 0) AS red_pct,
    sum(IF(slope_color = 'black', step_distance, 0)) / nullif(sum(step_distance), 0) AS black_pct,
    avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM route_steps
GROUP BY ALL
