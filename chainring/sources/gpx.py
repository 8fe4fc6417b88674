"""Read GPX routes with Spark's built-in XML parser."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import is_true
from chainring.functions.numeric import parse_double, finite_or_null
from chainring.functions.times import parse_iso_timestamp
from chainring.operators.frames import with_expensive_column

_POINT_TYPE = "STRUCT<_lat STRING, _lon STRING, ele STRING, time STRING>"
_GPX_SCHEMA = f"gpx ARRAY<STRUCT<trk ARRAY<STRUCT<trkseg ARRAY<STRUCT<trkpt ARRAY<{_POINT_TYPE}>>>>>>>, _corrupt_record STRING"

# XML allows whitespace, comments and processing instructions before and after the root element.
_XML_MISC_PATTERN = r"\s++|<!--.*?-->|<\?.*?\?>"
_PROLOG_PATTERN = rf"(?s)\A\x{{FEFF}}?(?:{_XML_MISC_PATTERN}|<!DOCTYPE[^>\[]*(?:\[.*?\])?\s*>)*+(?=<gpx[\s/>])"
_EPILOG_PATTERN = rf"(?s)</gpx\s*>(?:{_XML_MISC_PATTERN})*+\z"
# Matches the delimiter before a GPX tag or attribute name with uppercase letters. XML is case-sensitive; Spark is not.
_MISCASED_NAME_PATTERN = r"(?:</?|\s)(?=[a-z]{0,5}+[A-Z])(?i:(?<!\s)(?=(?:trk|trkseg|trkpt|ele|time)[\s/>])|(?=(?:lat|lon)\s*=))"


def read_gpx_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.gpx`` files in a directory as route table rows.

    A numeric file name, such as ``17.gpx``, provides the ``route_id``; otherwise a hash of the path is used.
    """
    raw_df = spark.read.text(
        folder,
        wholetext=True,
        pathGlobFilter="*.[gG][pP][xX]",
        recursiveFileLookup=True,
    )
    numeric_id = F.regexp_extract("_metadata.file_name", r"^(\d+)\.\w+$", 1).try_cast(
        "bigint"
    )
    return raw_df.select(
        F.coalesce(numeric_id, F.xxhash64("_metadata.file_path")).alias("route_id"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("gpx"),
    )


def parse_routes(route_files: DataFrame) -> DataFrame:
    """Parse each file into one row with ``route_id``, ordered track ``points`` and a failure ``reason``, if any."""
    sanitized_xml = F.regexp_replace("gpx", _MISCASED_NAME_PATTERN, "$0other-")
    # The parser stops at the end of the root element, so add a wrapper element to make it read the whole document.
    wrapped_xml = F.concat(
        F.regexp_replace(sanitized_xml, _PROLOG_PATTERN, "$0<file>"), F.lit("</file>")
    )
    parsed = with_expensive_column(
        route_files, "file", F.from_xml(wrapped_xml, _GPX_SCHEMA)
    )
    tracks = F.get("file.gpx", 0)["trk"]
    has_one_root = F.isnull("file._corrupt_record") & (F.size("file.gpx") == 1)
    is_well_formed = has_one_root & (
        tracks.isNull() | F.col("gpx").rlike(_EPILOG_PATTERN)
    )
    reason = (
        F.when(~is_true(F.col("gpx") != ""), "no_text")
        .when(~is_true(is_well_formed), "malformed_xml")
        .when(~F.forall("points", _has_valid_coordinates), "bad_coordinates")
    )
    return with_expensive_column(
        parsed, "points", _flatten_track_points(tracks)
    ).select("route_id", "points", reason.alias("reason"))


def explode_track_points(parsed_routes: DataFrame) -> DataFrame:
    """Explode valid routes to one row per point. ``point_no`` is a zero-based index across all tracks and segments."""
    points = parsed_routes.filter(F.isnull("reason")).select(
        "route_id", F.posexplode("points").alias("point_no", "point")
    )
    return points.select(
        "route_id",
        "point_no",
        "point.track_no",
        "point.segment_no",
        "point.latitude",
        "point.longitude",
        finite_or_null(parse_double("point.ele")).alias("altitude"),
        parse_iso_timestamp("point.time").alias("point_time"),
    )


def find_unreadable_routes(parsed_routes: DataFrame) -> DataFrame:
    """Return ``route_id`` and ``reason`` for files that failed parsing or validation."""
    return parsed_routes.filter(F.isnotnull("reason")).select("route_id", "reason")


def _flatten_track_points(tracks: Column) -> Column:
    """Flatten the points of all tracks and segments into a single array."""

    def parse_track(track: Column, track_no: Column) -> Column:
        def parse_segment(segment: Column, segment_no: Column) -> Column:
            return _transform_elements(
                segment["trkpt"],
                lambda point: _parse_point(point, track_no, segment_no),
            )

        return F.flatten(_transform_elements(track["trkseg"], parse_segment))

    return F.flatten(_transform_elements(tracks, parse_track))


def _transform_elements(elements: Column, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each XML element, treating a null array (no elements) as empty."""
    return F.transform(F.coalesce(elements, F.array()), func)


def _parse_point(point: Column, track_no: Column, segment_no: Column) -> Column:
    return F.struct(
        track_no.alias("track_no"),
        segment_no.alias("segment_no"),
        parse_double(point["_lat"]).alias("latitude"),
        parse_double(point["_lon"]).alias("longitude"),
        point["ele"].alias("ele"),
        point["time"].alias("time"),
    )


def _has_valid_coordinates(point: Column) -> Column:
    return is_true(
        (F.abs(point["latitude"]) <= 90) & (F.abs(point["longitude"]) <= 180)
    )
