-- The latest version of each athlete's day, unchanged.
SELECT athlete_id, date_text, ctl, atl, weight, sport_info, make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM wellness_days
QUALIFY row_number() OVER (PARTITION BY athlete_id, date_text ORDER BY wellness_days.fetched_at DESC) = 1
