-- The fields that each cached document has and lacks.
-- needs: readable_documents
WITH common AS (
    SELECT list_sort(list_distinct(flatten(list(field_names)))) AS names FROM readable_documents
), lists AS (
    SELECT activity_id, field_names,
        [name FOR name IN names IF NOT list_contains(field_names, name)] AS absent_fields,
        [name FOR name IN ['altitude', 'distance', 'timestamp'] IF NOT list_contains(field_names, name)] AS lacking
    FROM (SELECT *, (SELECT names FROM common) AS names FROM readable_documents)
)
SELECT activity_id,
    CASE WHEN field_names IS NULL THEN 'unreadable' WHEN len(lacking) = 0 THEN 'ok' ELSE 'incomplete' END AS status,
    field_names, absent_fields, lacking AS missing_required
FROM activity_blobs LEFT JOIN lists USING (activity_id)
