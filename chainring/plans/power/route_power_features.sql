-- The power features of each route point for the default rider.
-- needs: route_geometry
SELECT route_id, point_no, slope AS grade, sum(greatest(altitude_diff, 0)) OVER way AS ascent_meters,
    distance_accumulated AS distance_meters,
    50::DOUBLE AS atl_start, 60::DOUBLE AS ctl_start, 3.5::DOUBLE AS watt_kg, 20::DOUBLE AS temperature,
    step_distance AS distance_diff, avg(slope) OVER (way ROWS 4 PRECEDING) AS grade_5s_avg,
    coalesce(slope - lag(slope) OVER way, 0) AS grade_diff, avg(slope) OVER (way ROWS 29 PRECEDING) AS grade_30s_avg
FROM route_geometry
WINDOW way AS (PARTITION BY route_id ORDER BY point_no)
