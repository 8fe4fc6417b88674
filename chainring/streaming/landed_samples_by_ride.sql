-- Stored and quarantined samples per ride.
-- needs: distinct_samples
SELECT activity_id, count(ts) AS n_stored, count(*) - count(ts) AS n_quarantined, count(DISTINCT ts::DATE) AS n_dates,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM distinct_samples
GROUP BY ALL
