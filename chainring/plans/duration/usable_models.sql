-- The saved models that can be evaluated, with a forest's leaves as a list.
-- needs: tree_leaves
WITH forests AS (
    SELECT athlete_id, model, list({turns: turns, seconds: seconds} ORDER BY tree_no) AS leaves
    FROM tree_leaves
    GROUP BY ALL
    HAVING count(seconds) = count(*)
)
SELECT athlete_id, model, means, [IF(x = 0, 1, x) FOR x IN scales] AS spreads, intercept, weights, leaves
FROM saved_models LEFT JOIN forests USING (athlete_id, model)
WHERE len(means) = 14 AND len([x FOR x IN means IF isfinite(x)]) = 14
    AND len(scales) = 14 AND len([x FOR x IN scales IF isfinite(x)]) = 14
    AND IF(model = 'RandomForest', leaves IS NOT NULL,
           isfinite(intercept) AND len(weights) = 14 AND len([x FOR x IN weights IF isfinite(x)]) = 14)
