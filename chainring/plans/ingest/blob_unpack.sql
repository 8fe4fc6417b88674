-- One record per usable cached document and row number.
-- needs: readable_documents
WITH fields AS (
    SELECT activity_id, unnest(json_keys(document)) AS field, unnest(json_extract(document, '$.*')) AS entries
    FROM readable_documents
    WHERE list_contains(field_names, 'timestamp')
), texts AS (
    SELECT activity_id, field, unnest(json_keys(entries)) AS key, unnest(json_extract_string(entries, '$.*')) AS text
    FROM fields
), cells AS (
    SELECT activity_id, field, TRY_CAST(key AS BIGINT) AS seq,
        IF(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(text AS DOUBLE), NULL) AS cell
    FROM texts
    WHERE regexp_full_match(key, '-?\d+')
)
SELECT activity_id, seq,
    make_timestamp(max(cell) FILTER (field = 'timestamp')::BIGINT * 1000) AS ts,
    max(cell) FILTER (field = 'distance') AS distance,
    max(cell) FILTER (field = 'altitude') AS altitude,
    max(cell) FILTER (field = 'grade') AS grade,
    max(cell) FILTER (field = 'power') AS power,
    max(cell) FILTER (field = 'temperature') AS temperature,
    max(cell) FILTER (field = 'heart_rate') AS heart_rate,
    max(cell) FILTER (field = 'cadence') AS cadence,
    TRY_CAST(max(cell) FILTER (field = 'position_lat' AND cell = trunc(cell)) AS INT) AS position_lat,
    TRY_CAST(max(cell) FILTER (field = 'position_long' AND cell = trunc(cell)) AS INT) AS position_long
FROM cells
GROUP BY ALL
