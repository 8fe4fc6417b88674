-- Every route point in both directions, with the step that leads to it.
-- needs: gpx_points
WITH directed AS (
    SELECT *, IF(reversed, -point_no, point_no) AS step_no
    FROM (SELECT *, unnest([false, true]) AS reversed, radians(latitude) AS y, radians(longitude) AS x FROM gpx_points)
), steps AS (
    SELECT *, coalesce(altitude - lag(altitude) OVER way, 0) AS altitude_diff,
        2 * 6371008.8 * asin(sqrt(least(1, coalesce(sin((y - lag(y) OVER way) / 2) ** 2
            + cos(lag(y) OVER way) * cos(y) * sin((x - lag(x) OVER way) / 2) ** 2, 0)))) AS step_distance
    FROM directed
    WINDOW way AS (PARTITION BY route_id, reversed ORDER BY step_no)
), sloped AS (
    SELECT *, IF(step_distance = 0, 0, least(greatest(altitude_diff / step_distance * 100, -100), 100)) AS slope,
        sum(step_distance) OVER (PARTITION BY route_id, reversed ORDER BY step_no) AS distance_accumulated
    FROM steps
)
SELECT *,
    CASE WHEN slope <= -15 THEN 'dh_extreme' WHEN slope <= -1 THEN 'dh' WHEN slope <= 4 THEN 'green'
         WHEN slope <= 8 THEN 'yellow' WHEN slope <= 12 THEN 'orange' WHEN slope <= 20 THEN 'red'
         ELSE 'black' END AS slope_color
FROM sloped
