-- Each athlete's training runs with the greatest R squared.
WITH best AS (
    SELECT DISTINCT athlete_id, model, make_timestamp(epoch_us(trained_at)) AS trained_at, r2_score_mean AS r2_score,
        mse_mean, mae_mean
    FROM model_metrics
    -- Not isnan(), which DuckDB may answer from Parquet statistics, and those leave NaN out.
    WHERE r2_score_mean::VARCHAR NOT LIKE '%nan'
    QUALIFY r2_score_mean = max(r2_score_mean) OVER (PARTITION BY athlete_id)
)
SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY trained_at DESC, model) = 1 AS is_shown FROM best
