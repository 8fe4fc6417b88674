-- The last setting that names each of the four sports.
WITH asked AS (
    SELECT athlete_id, unnest(['Ride', 'Run', 'Swim', 'Other']) AS sport FROM athlete_profiles
), settings AS (
    SELECT athlete_id, unnest(sport_settings) AS setting, generate_subscripts(sport_settings, 1) - 1 AS setting_no
    FROM athlete_profiles
)
SELECT asked.athlete_id, sport, setting_no::INT AS setting_no, setting.ftp AS ftp, setting.lthr AS lthr
FROM asked LEFT JOIN settings ON asked.athlete_id = settings.athlete_id AND list_contains(setting.types, sport)
QUALIFY row_number() OVER (PARTITION BY asked.athlete_id, sport ORDER BY setting_no DESC) = 1
