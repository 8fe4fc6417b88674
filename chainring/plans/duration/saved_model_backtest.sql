-- The errors of each athlete's saved models.
-- needs: saved_model_scores
SELECT athlete_id, model, count(*) AS n_rows, avg(miss ** 2) AS mse, avg(abs(miss)) AS mae,
    100 * avg(abs(miss) / nullif(duration_seconds, 0)) AS mape,
    CASE WHEN count(DISTINCT duration_seconds) > 1 THEN 1 - avg(miss ** 2) / var_pop(duration_seconds) END AS r2_score
FROM (SELECT *, predicted_seconds - duration_seconds AS miss FROM saved_model_scores)
GROUP BY ALL
