-- The line from each route point's predecessor to it.
-- needs: gpx_points, route_geometry
SELECT b.route_id, b.point_no, a.latitude AS from_lat, a.longitude AS from_lon, b.latitude AS to_lat,
    b.longitude AS to_lon, IF(starts_with(slope_color, 'dh'), 'blue', slope_color) AS color
FROM gpx_points b
JOIN route_geometry USING (route_id, point_no)
JOIN gpx_points a ON a.route_id = b.route_id AND a.point_no = b.point_no - 1
