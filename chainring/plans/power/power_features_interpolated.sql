-- The power features per ride, with gaps bridged by straight lines.
-- needs: feature_variants
SELECT * EXCLUDE (variant, athlete_id) FROM feature_variants WHERE variant = 'interpolated'
