-- The best mean power per athlete and duration over the 90 days to 2025-06-30.
-- needs: clean_samples, listed_activities
WITH samples AS (
    SELECT l.athlete_id, activity_id, epoch_us(ts) AS micros, power, unnest([5, 30, 60, 300, 1200]) AS duration_seconds
    FROM clean_samples JOIN listed_activities l USING (activity_id)
    WHERE sport IN ('Ride', 'VirtualRide') AND start_time::DATE BETWEEN DATE '2025-04-02' AND DATE '2025-06-30'
), efforts AS (
    SELECT athlete_id, activity_id, duration_seconds,
        avg(power) OVER (ride RANGE duration_seconds * 1000000::BIGINT - 1 PRECEDING) AS effort
    FROM samples
    WINDOW ride AS (PARTITION BY activity_id, duration_seconds ORDER BY micros)
    QUALIFY micros - min(micros) OVER ride >= duration_seconds * 1000000::BIGINT
)
SELECT athlete_id, duration_seconds, effort AS best_power, activity_id
FROM efforts
WHERE effort IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id, duration_seconds ORDER BY effort DESC, activity_id) = 1
