-- Power and grade per ride and 30 seconds.
-- needs: clean_samples
SELECT activity_id, time_bucket(INTERVAL 30 SECONDS, ts) AS window_start, count(*) AS n_samples,
    avg(power) AS avg_power, max(power) AS max_power, avg(grade) AS avg_grade
FROM clean_samples
GROUP BY ALL
