-- The summary with distance and altitude carried over gaps, and distance and band shares of the forward steps.
-- needs: activity_summary, clean_samples, sample_gap_fill
WITH steps AS (
    SELECT athlete_id, activity_id, ride_date, sample_no,
        coalesce(f.distance - lag(f.distance) OVER ride, 0) AS run,
        coalesce(f.altitude - lag(f.altitude) OVER ride, 0) AS rise
    FROM clean_samples JOIN sample_gap_fill f USING (activity_id, seq)
    WINDOW ride AS (PARTITION BY activity_id ORDER BY sample_no)
), days AS (
    SELECT athlete_id, activity_id, ride_date, max(ridden) AS reached, sum(greatest(rise, 0)) AS gain
    FROM (SELECT *, sum(greatest(run, 0)) OVER (PARTITION BY activity_id ORDER BY sample_no) AS ridden FROM steps)
    GROUP BY ALL
), shares AS (
    SELECT activity_id,
        sum(IF(slope <= -15, run, 0)) / sum(run) AS dh_extreme_pct,
        sum(IF(slope > -15 AND slope <= -1, run, 0)) / sum(run) AS dh_pct,
        sum(IF(slope > -1 AND slope <= 4, run, 0)) / sum(run) AS green_pct,
        sum(IF(slope > 4 AND slope <= 8, run, 0)) / sum(run) AS yellow_pct,
        sum(IF(slope > 8 AND slope <= 12, run, 0)) / sum(run) AS orange_pct,
        sum(IF(slope > 12 AND slope <= 20, run, 0)) / sum(run) AS red_pct,
        sum(IF(slope > 20, run, 0)) / sum(run) AS black_pct
    FROM (SELECT *, rise / run * 100 AS slope FROM steps WHERE run > 0)
    GROUP BY ALL
)
SELECT athlete_id, activity_id, ride_date, reached AS distance_meters, gain AS elevation_gain, duration_seconds,
    hour_of_day, atl_start, ctl_start, watt_kg, avg_temperature, shares.* EXCLUDE (activity_id)
FROM activity_summary JOIN days USING (athlete_id, activity_id, ride_date) LEFT JOIN shares USING (activity_id)
