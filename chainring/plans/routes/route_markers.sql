-- The start and the best model's arrival times of each request.
-- needs: route_time_prediction, request_scenarios, route_steps
WITH best AS (
    SELECT *, floor(prediction_seconds / 3600)::BIGINT AS whole_hours
    FROM route_time_prediction
    QUALIFY rank() OVER (PARTITION BY request_id ORDER BY r2_score DESC NULLS LAST, model) = 1
), starts AS (
    SELECT route_id, reversed, arg_min(latitude, step_no) AS lat, arg_min(longitude, step_no) AS lon
    FROM route_steps
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY prediction_seconds, distance)::INT AS marker_no,
    model, lat, lon, 'red' AS color,
    printf('Prediction: %dh %dm', whole_hours, (prediction_seconds - whole_hours * 3600) // 60) AS label
FROM best
UNION
SELECT request_id, 0, model, starts.lat, starts.lon, 'blue', 'Start'
FROM best JOIN request_scenarios USING (request_id) JOIN starts USING (route_id, reversed)
