-- The summary, with the last of the three loads that holds a sample of the ride.
-- needs: activity_summary
WITH arrivals AS (SELECT activity_id, make_timestamp(epoch_us(max(landed_at))) AS landed FROM ride_samples GROUP BY ALL)
SELECT activity_summary.*,
    CASE WHEN landed < DATE '2025-03-01' THEN 1 WHEN landed < DATE '2025-05-01' THEN 2 ELSE 3 END AS last_load
FROM activity_summary JOIN arrivals USING (activity_id)
