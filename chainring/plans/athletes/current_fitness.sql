-- Each athlete's last prepared day, in whole numbers.
-- needs: wellness_prepared
SELECT athlete_id, wellness_date, TRY_CAST(trunc(atl) AS INT) AS atl, TRY_CAST(trunc(ctl) AS INT) AS ctl,
    TRY_CAST(trunc(eftp) AS INT) AS ftp, TRY_CAST(trunc(weight) AS INT) AS weight_kg
FROM wellness_prepared
QUALIFY wellness_date = max(wellness_date) OVER (PARTITION BY athlete_id)
