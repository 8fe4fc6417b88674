-- Requests completed with defaults.
-- needs: current_fitness
WITH completed AS (
    SELECT DISTINCT request_id, route_id, athlete_id, coalesce(reversed, false) AS reversed,
        coalesce(hour_of_day, 10) AS hour_of_day, coalesce(avg_temperature, 20) AS avg_temperature,
        coalesce(watts, ftp) AS watts, coalesce(kilos, weight_kg) AS kilos,
        coalesce(r.atl, f.atl) AS atl, coalesce(r.ctl, f.ctl) AS ctl
    FROM route_requests r LEFT JOIN current_fitness f USING (athlete_id)
)
SELECT *, watts / nullif(kilos, 0) AS watt_kg,
    coalesce(hour_of_day BETWEEN 0 AND 23 AND avg_temperature BETWEEN -20 AND 50 AND watts BETWEEN 0 AND 1000
        AND kilos BETWEEN 1 AND 200 AND atl BETWEEN 0 AND 200 AND ctl BETWEEN 0 AND 200, false) AS is_valid
FROM completed
