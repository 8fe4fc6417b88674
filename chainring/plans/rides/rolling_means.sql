-- Means over the last rows and over the last seconds.
-- needs: clean_samples
SELECT activity_id, seq,
    avg(power) OVER (by_row ROWS 4 PRECEDING) AS power_5_rows,
    avg(grade) OVER (by_row ROWS 4 PRECEDING) AS grade_5_rows,
    avg(grade) OVER (by_row ROWS 29 PRECEDING) AS grade_30_rows,
    avg(power) OVER (by_time RANGE 4999999 PRECEDING) AS power_5_seconds,
    avg(grade) OVER (by_time RANGE 4999999 PRECEDING) AS grade_5_seconds,
    avg(grade) OVER (by_time RANGE 29999999 PRECEDING) AS grade_30_seconds
FROM clean_samples
WINDOW by_row AS (PARTITION BY activity_id ORDER BY sample_no),
       by_time AS (PARTITION BY activity_id ORDER BY epoch_us(ts))
