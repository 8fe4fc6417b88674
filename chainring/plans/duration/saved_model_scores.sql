-- Each duration row under each usable model of its athlete.
-- needs: duration_rows, usable_models
SELECT athlete_id, activity_id, ride_date, model,
    IF(model = 'RandomForest',
       list_avg([leaf.seconds FOR leaf IN leaves
                 IF len([t FOR t IN leaf.turns IF (scaled[t.feature + 1] <= t.threshold) <> t.is_low]) = 0]),
       intercept + list_sum([scaled[i] * weights[i] FOR i IN range(1, 15)])) AS predicted_seconds,
    duration_seconds
FROM (SELECT *, [(features[i] - means[i]) / spreads[i] FOR i IN range(1, 15)] AS scaled
      FROM duration_rows JOIN usable_models USING (athlete_id))
