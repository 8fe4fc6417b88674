-- Power per athlete and day, against threshold power and weight.
-- needs: raw_export
SELECT athlete_id, ride_date, count(*) AS n_samples, avg(power) AS avg_power, eftp,
    CASE WHEN eftp IS NOT NULL THEN count(*) FILTER (power > eftp) END AS n_above_eftp,
    avg(power) / nullif(weight, 0) AS power_per_kg
FROM raw_export
GROUP BY athlete_id, ride_date, eftp, weight
