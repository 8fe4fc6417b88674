-- Windows of 60 samples with the next sample's power.
-- needs: power_features
SELECT activity_id, row_number() OVER ride - 1 AS start_no,
    list([grade, ascent_meters, distance_meters, atl_start, ctl_start, watt_kg, temperature, distance_diff,
          grade_5s_avg, grade_diff, grade_30s_avg]::FLOAT[])
        OVER (ride ROWS BETWEEN CURRENT ROW AND 59 FOLLOWING) AS sequence,
    lead(power_5s_avg, 60) OVER ride AS target, lead(seq, 60) OVER ride AS target_seq
FROM power_features
WINDOW ride AS (PARTITION BY activity_id ORDER BY seconds_from_start, seq)
QUALIFY target_seq IS NOT NULL
