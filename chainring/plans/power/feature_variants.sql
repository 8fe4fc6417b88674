-- The power features of unplanned rides three times over: per ride with gaps carried or interpolated,
-- and carried through each athlete's whole history. p at place a and q at place b are the nearest known values.
-- needs: raw_export, current_workouts
WITH placed AS (
    SELECT *, IF(variant = 'continuous', athlete_id, activity_id) AS series,
        row_number() OVER (PARTITION BY variant, series ORDER BY activity_id, ts, seq) AS i
    FROM (SELECT *, unnest(['carried', 'interpolated', 'continuous']) AS variant FROM raw_export)
), changed AS (
    SELECT *, distance AS distance_meters, distance - lag(distance) OVER along AS distance_diff,
        altitude - lag(altitude) OVER along AS rise, coalesce(grade - lag(grade) OVER along, 0) AS grade_diff,
        (epoch_us(ts) - epoch_us(first_value(ts) OVER along)) / 1e6 AS seconds_from_start
    FROM placed
    WINDOW along AS (PARTITION BY variant, series ORDER BY i)
), cells AS (
    SELECT variant, series, i, sensor, reading
    FROM changed
    UNPIVOT INCLUDE NULLS (reading FOR sensor IN (
        distance_meters, distance_diff, grade, power, temperature, atl_start, ctl_start, watt_kg))
), neighbours AS (
    SELECT *,
        last_value(reading IGNORE NULLS) OVER forward AS p, max(IF(reading IS NULL, NULL, i)) OVER forward AS a,
        last_value(reading IGNORE NULLS) OVER backward AS q, min(IF(reading IS NULL, NULL, i)) OVER backward AS b
    FROM cells
    WINDOW forward AS (PARTITION BY variant, series, sensor ORDER BY i),
           backward AS (PARTITION BY variant, series, sensor ORDER BY i DESC)
), filled AS (
    SELECT variant, series, i,
        max(closed) FILTER (sensor = 'distance_meters') AS distance_meters,
        max(closed) FILTER (sensor = 'distance_diff') AS distance_diff,
        max(closed) FILTER (sensor = 'grade') AS grade,
        max(closed) FILTER (sensor = 'power') AS power,
        max(closed) FILTER (sensor = 'temperature') AS temperature,
        max(closed) FILTER (sensor = 'atl_start') AS atl_start,
        max(closed) FILTER (sensor = 'ctl_start') AS ctl_start,
        max(closed) FILTER (sensor = 'watt_kg') AS watt_kg
    FROM (SELECT *, IF(variant = 'interpolated' AND a < b, p + (q - p) * (i - a) / (b - a), coalesce(p, q)) AS closed
          FROM neighbours)
    GROUP BY ALL
), features AS (
    SELECT variant, activity_id, seq, athlete_id, seconds_from_start, f.grade,
        sum(IF(rise > 0, rise, 0)) OVER along AS ascent_meters,
        f.distance_meters, f.atl_start, f.ctl_start, f.watt_kg, f.temperature, f.distance_diff,
        avg(f.grade) OVER (along ROWS 4 PRECEDING) AS grade_5s_avg, grade_diff,
        avg(f.grade) OVER (along ROWS 29 PRECEDING) AS grade_30s_avg,
        avg(f.power) OVER (along ROWS 4 PRECEDING) AS power_5s_avg
    FROM changed JOIN filled f USING (variant, series, i)
    WINDOW along AS (PARTITION BY variant, series ORDER BY i)
)
SELECT * FROM (SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT EXISTS (SELECT 1 FROM current_workouts WHERE paired_activity_id = activity_id)
