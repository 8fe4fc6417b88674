-- Height above the first point by kilometre.
-- needs: gpx_points, route_geometry
SELECT p.route_id, p.point_no, distance_accumulated / 1000 AS distance_km, p.altitude - origin.altitude AS elevation
FROM gpx_points p
JOIN route_geometry USING (route_id, point_no)
JOIN gpx_points origin ON origin.route_id = p.route_id AND origin.point_no = 0
