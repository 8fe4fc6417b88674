-- Each request's quarters under the rider's models of the latest run.
-- needs: request_features, request_scenarios, route_prefixes, usable_models
WITH metrics AS (
    SELECT DISTINCT athlete_id, model, make_timestamp(epoch_us(trained_at)) AS trained_at,
        IF(isnan(r2_score_mean), NULL, r2_score_mean) AS r2_score
    FROM model_metrics
), scored AS (
    SELECT request_id, quart, athlete_id, model,
        IF(model = 'RandomForest',
           list_avg([leaf.seconds FOR leaf IN leaves
                     IF len([t FOR t IN leaf.turns IF (scaled[t.feature + 1] <= t.threshold) <> t.is_low]) = 0]),
           intercept + list_sum([scaled[i] * weights[i] FOR i IN range(1, 15)])) AS predicted_seconds
    FROM (SELECT *, [(features[i] - means[i]) / spreads[i] FOR i IN range(1, 15)] AS scaled
          FROM request_features JOIN usable_models USING (athlete_id))
    WHERE model IN ('RandomForest', 'Lasso', 'Ridge')
), timed AS (
    SELECT *, trunc(predicted_seconds)::BIGINT AS seconds, floor(seconds / 3600)::BIGINT AS whole_hours,
        seconds - whole_hours * 3600 AS rest
    FROM scored JOIN metrics USING (athlete_id, model)
    QUALIFY trained_at = max(trained_at) OVER (PARTITION BY request_id)
)
SELECT request_id, quart, model, seconds AS prediction_seconds,
    printf('%02d:%02d:%02d', whole_hours, rest // 60, rest % 60) AS prediction_parsed,
    distance / nullif(seconds, 0) * 3.6 AS avg_speed_kmh, lat, lon, distance, elevation_gain AS altitude_gain,
    r2_score, trained_at
FROM timed JOIN request_scenarios USING (request_id) JOIN route_prefixes USING (route_id, reversed, quart)
