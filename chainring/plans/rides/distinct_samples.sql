-- Each delivered sample once, with its time as a plain UTC timestamp.
SELECT DISTINCT * EXCLUDE (landed_at) REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM ride_samples
