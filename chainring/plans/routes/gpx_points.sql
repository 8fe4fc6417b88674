-- The track points of the readable routes. DuckDB has no XML parser, so tags are matched by pattern,
-- and a file counts as well-formed if it ends with its closing tag.
WITH texts AS (
    SELECT route_id, regexp_replace(gpx, '<!--.*?-->|<!\[CDATA\[.*?\]\]>|<extensions>.*?</extensions>', '', 'gs') AS xml
    FROM route_files
), tags AS (
    SELECT route_id, unnest(found) AS tag, generate_subscripts(found, 1) AS tag_no
    FROM (SELECT route_id, regexp_extract_all(xml, '(?s)<trk\b|<trkseg\b|<trkpt\b[^>]*/>|<trkpt\b.*?</trkpt>') AS found
          FROM texts WHERE regexp_matches(xml, '</gpx>\s*$'))
), tracks AS (
    SELECT *, count(*) FILTER (tag = '<trk') OVER (PARTITION BY route_id ORDER BY tag_no) - 1 AS track_no FROM tags
), points AS (
    SELECT route_id, tag_no, track_no,
        count(*) FILTER (tag = '<trkseg') OVER (PARTITION BY route_id, track_no ORDER BY tag_no) - 1 AS segment_no,
        TRY_CAST(regexp_extract(tag, '\slat=["'']([^"'']*)', 1) AS DOUBLE) AS latitude,
        TRY_CAST(regexp_extract(tag, '\slon=["'']([^"'']*)', 1) AS DOUBLE) AS longitude,
        TRY_CAST(regexp_extract(tag, '<ele>([^<]*)', 1) AS DOUBLE) AS height,
        trim(regexp_extract(tag, '<time>([^<]*)', 1)) AS clock
    FROM tracks
    QUALIFY starts_with(tag, '<trkpt')
)
SELECT route_id, (row_number() OVER (PARTITION BY route_id ORDER BY tag_no) - 1)::INT AS point_no,
    track_no::INT AS track_no, segment_no::INT AS segment_no, latitude, longitude,
    CASE WHEN isfinite(height) THEN height END AS altitude,
    make_timestamp(epoch_us(TRY_CAST(
        IF(regexp_matches(clock, '(Z|[+-]\d\d:\d\d)$'), clock, clock || 'Z') AS TIMESTAMPTZ))) AS point_time
FROM points
QUALIFY bool_and(coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)) OVER (PARTITION BY route_id)
