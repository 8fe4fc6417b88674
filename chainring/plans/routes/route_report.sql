-- The predictions of each request's best-scoring models.
-- needs: route_time_prediction
SELECT request_id, model, quart, r2_score, prediction_parsed, avg_speed_kmh,
    round(distance / 1000, 2)::VARCHAR || ' km' AS distance_label, altitude_gain
FROM route_time_prediction
QUALIFY r2_score = max(r2_score) OVER (PARTITION BY request_id)
