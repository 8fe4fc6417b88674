-- One finish time per request, or the reason why there is none.
-- needs: request_scenarios, request_features, route_time_prediction
WITH best AS (
    SELECT * FROM route_time_prediction
    WHERE quart = '0-100%'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY r2_score DESC NULLS LAST, model) = 1
)
SELECT request_id,
    CASE WHEN model IS NOT NULL THEN 'answered' WHEN NOT is_valid THEN 'invalid'
         WHEN request_id NOT IN (SELECT request_id FROM request_features) THEN 'no_route' ELSE 'no_model' END AS status,
    model, prediction_seconds, prediction_parsed
FROM request_scenarios LEFT JOIN best USING (request_id)
