-- Windows of 60 route points.
-- needs: route_power_features
SELECT route_id, point_no AS start_no,
    list([grade, ascent_meters, distance_meters, atl_start, ctl_start, watt_kg, temperature, distance_diff,
          grade_5s_avg, grade_diff, grade_30s_avg]::FLOAT[])
        OVER (PARTITION BY route_id ORDER BY point_no ROWS BETWEEN CURRENT ROW AND 59 FOLLOWING) AS sequence
FROM route_power_features
QUALIFY len(sequence) = 60
