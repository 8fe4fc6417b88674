-- One filled row per athlete and valid day.
-- needs: wellness_upsert
WITH days AS (
    SELECT athlete_id, TRY_CAST(date_text AS DATE) AS wellness_date,
        CASE WHEN isfinite(ctl) THEN ctl END AS ctl,
        CASE WHEN isfinite(atl) THEN atl END AS atl,
        CASE WHEN isfinite(weight) THEN weight END AS weight,
        CASE WHEN isfinite(sport_info[1].eftp) THEN sport_info[1].eftp END AS eftp
    FROM wellness_upsert
    WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND TRY_CAST(date_text AS DATE) >= DATE '0001-01-01'
), filled AS (
    SELECT athlete_id, wellness_date, ctl, atl,
        lag(ctl) OVER forward AS ctl_start,
        lag(atl) OVER forward AS atl_start,
        coalesce(last_value(weight IGNORE NULLS) OVER forward, last_value(weight IGNORE NULLS) OVER backward) AS weight,
        coalesce(last_value(eftp IGNORE NULLS) OVER forward, last_value(eftp IGNORE NULLS) OVER backward) AS eftp
    FROM days
    WINDOW forward AS (PARTITION BY athlete_id ORDER BY wellness_date),
           backward AS (PARTITION BY athlete_id ORDER BY wellness_date DESC)
)
SELECT *, eftp / nullif(weight, 0) AS watt_kg FROM filled
