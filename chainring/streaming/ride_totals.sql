-- Distance, climb, duration and mean power per ride.
-- needs: clean_samples, sample_slopes
SELECT activity_id, count(*) AS n_samples, max(coalesce(distance, 0)) AS distance_meters,
    sum(greatest(altitude_diff, 0)) AS elevation_gain, max(elapsed_time) AS duration_seconds, avg(power) AS avg_power
FROM clean_samples JOIN sample_slopes USING (activity_id, seq)
GROUP BY ALL
