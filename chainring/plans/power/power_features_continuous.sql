-- The power features over each athlete's whole history.
-- needs: feature_variants
SELECT * EXCLUDE (variant) FROM feature_variants WHERE variant = 'continuous'
