-- The power features per ride, with readings carried over gaps.
-- needs: feature_variants
SELECT * EXCLUDE (variant, athlete_id) FROM feature_variants WHERE variant = 'carried'
