-- The duration rows with one line per feature and one for the label.
-- needs: duration_rows
SELECT athlete_id, activity_id, ride_date, unnest(range(15)) AS column_no,
    unnest(['distance_meters', 'elevation_gain', 'hour_of_day', 'atl_start', 'ctl_start', 'watt_kg', 'avg_temperature',
            'dh_extreme_pct', 'dh_pct', 'green_pct', 'yellow_pct', 'orange_pct', 'red_pct', 'black_pct',
            'duration_seconds']) AS column_name,
    unnest(list_append(features, duration_seconds)) AS cell
FROM duration_rows
