-- The cached documents that are JSON objects of objects.
WITH objects AS (
    SELECT activity_id, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM activity_blobs
)
SELECT activity_id, document, list_sort(list_distinct(json_keys(document))) AS field_names
FROM objects
WHERE json_type(document) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(document, '$.*'))
