-- Every path of the saved trees with its turns. A path that ends without seconds shows a broken tree.
WITH RECURSIVE paths AS (
    SELECT athlete_id, model, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree, 0 AS place,
        []::STRUCT(feature INT, threshold DOUBLE, is_low BOOLEAN)[] AS turns, []::INT[] AS visited
    FROM saved_models
    WHERE model = 'RandomForest'
    UNION ALL
    SELECT athlete_id, model, tree_no, tree, IF(is_low, node.low, node.high),
        list_append(turns, {feature: node.feature, threshold: node.threshold, is_low: is_low}),
        list_append(visited, place)
    FROM (SELECT *, tree[place + 1] AS node, unnest([true, false]) AS is_low FROM paths)
    WHERE place >= 0 AND node.feature IS NOT NULL AND NOT list_contains(visited, place)
)
SELECT athlete_id, model, tree_no, turns,
    CASE WHEN place >= 0 AND node.feature IS NULL AND isfinite(node.seconds)
          AND len([t FOR t IN turns IF t.feature BETWEEN 0 AND 13 AND isfinite(t.threshold)]) = len(turns)
         THEN node.seconds END AS seconds
FROM (SELECT *, tree[place + 1] AS node FROM paths)
WHERE place < 0 OR node.feature IS NULL OR list_contains(visited, place)
