-- Every clean sample with its day's wellness.
-- needs: clean_samples, wellness_prepared
SELECT s.* EXCLUDE (sample_no), w.* EXCLUDE (athlete_id, wellness_date)
FROM clean_samples s LEFT JOIN wellness_prepared w ON s.athlete_id = w.athlete_id AND s.ride_date = w.wellness_date
