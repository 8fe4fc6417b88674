"""Route geometry: step distances, slopes, totals and prefixes in 25% increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.numeric import or_zero, positive_part
from chainring.functions.terrain import (
    SLOPE_BANDS,
    band_shares,
    sum_by_band,
    great_circle_meters,
    classify_slope,
    slope_percent,
)
from chainring.jobs import job
from chainring.operators.frames import ensure_min_partitions
from chainring.sources.commits import publish
from chainring.sources.gpx import (
    parse_routes,
    read_gpx_folder,
    explode_track_points,
    find_unreadable_routes,
)
from chainring.sources.tables import read_table
from chainring.workspace import checkpoint, generate_output_path

# Durations are predicted at these percentages of the route length.
PREFIX_PERCENTS = (25, 50, 75, 100)

DIRECTED_ROUTE_KEY = ("route_id", "reversed")

_STEP_COLUMNS = (
    "step_distance",
    "altitude_diff",
    "slope",
    "slope_color",
    "distance_accumulated",
    "distance_diff",
)


def read_routes(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> DataFrame:
    """Read the route files under ``gpx_folder`` if given, otherwise the uploaded routes in ``data_dir``."""
    return (
        read_gpx_folder(spark, gpx_folder)
        if gpx_folder
        else read_table(spark, data_dir, "route_files")
    )


def parse_route_points(route_files: DataFrame) -> DataFrame:
    """Parse the readable routes into track points, partitioned by route.

    Repartitioning the files balances the parsing work and avoids shuffles in later per-route steps.
    Each route is a single string value, so its points always fit in one task.
    """
    return explode_track_points(parse_routes(route_files.repartition("route_id")))


def reverse_points(points: DataFrame) -> DataFrame:
    """Renumber each route's points in reverse order, starting from 0."""
    return points.withColumn(
        "point_no",
        F.max("point_no").over(Window.partitionBy("route_id")) - F.col("point_no"),
    )


def with_step_geometry(points: DataFrame, both_ways: bool = False) -> DataFrame:
    """Add the previous coordinates, step distance, slope, slope band and cumulative distance to each point.

    With ``both_ways``, each point appears once per direction, distinguished by ``reversed``. ``step_no``
    increases in the direction of travel.
    """
    point_no = F.col("point_no")
    if both_ways:
        points = points.withColumn("reversed", F.explode(F.lit([False, True])))
        points = points.withColumn(
            "step_no", F.when(F.col("reversed"), -point_no).otherwise(point_no)
        )
        route_window = Window.partitionBy(*DIRECTED_ROUTE_KEY).orderBy("step_no")
    else:
        points = points.withColumns({"reversed": F.lit(False), "step_no": point_no})
        route_window = Window.partitionBy("route_id").orderBy("point_no")
    lag_columns = {
        "from_lat": F.lag("latitude").over(route_window),
        "from_lon": F.lag("longitude").over(route_window),
        "altitude_diff": or_zero(
            F.col("altitude") - F.lag("altitude").over(route_window)
        ),
    }
    step_metrics = {
        "distance_accumulated": F.sum("step_distance").over(route_window),
        "distance_diff": or_zero(
            F.col("step_distance") - F.lag("step_distance").over(route_window)
        ),
        "slope": slope_percent("altitude_diff", "step_distance"),
    }
    return (
        points.withColumns(lag_columns)
        .withColumn(
            "step_distance",
            or_zero(
                great_circle_meters("from_lat", "from_lon", "latitude", "longitude")
            ),
        )
        .withColumns(step_metrics)
        .withColumn("slope_color", classify_slope("slope"))
    )


def compute_route_geometry(route_files: DataFrame, reverse: bool = False) -> DataFrame:
    """Parse the readable routes and apply ``with_step_geometry`` in one direction."""
    points = parse_route_points(route_files)
    return with_step_geometry(reverse_points(points) if reverse else points)


def summarize_routes(geometry: DataFrame) -> DataFrame:
    """Compute length, elevation gain, distance share per slope band and map centre for each route and direction."""
    totals = geometry.groupBy(*DIRECTED_ROUTE_KEY).agg(
        F.count("*").cast("int").alias("n_points"),
        F.sum("step_distance").alias("distance_meters"),
        F.sum(positive_part("altitude_diff")).alias("elevation_gain"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
        *sum_by_band("step_distance"),
    )
    shares = band_shares("distance_meters")
    return totals.select(
        *DIRECTED_ROUTE_KEY,
        "n_points",
        "distance_meters",
        "elevation_gain",
        *shares,
        "center_lat",
        "center_lon",
    )


def describe_prefixes(geometry: DataFrame) -> DataFrame:
    """Compute length, elevation gain and band shares per route, direction and prefix (``quart``).

    ``distance`` is the prefix cutoff in metres. ``lat`` and ``lon`` locate the prefix's last point, and
    ``start_lat`` and ``start_lon`` its first. The route length comes from the same running sum that is
    compared with the cutoffs, so rounding cannot exclude the last point from the 100% prefix. Each point
    is aggregated once, into the shortest prefix containing it; longer prefixes sum those increments.
    """
    percent = F.col("percent")
    prefixes = (
        _aggregate_prefix_increments(geometry)
        .withColumn("percent", F.explode(F.lit(list(PREFIX_PERCENTS))))
        .filter(percent >= F.col("first_percent"))
        .groupBy(*DIRECTED_ROUTE_KEY, "percent")
        .agg(
            *(F.max(name).alias(name) for name in ("length", "distance_meters")),
            *(
                F.sum(name).alias(name)
                for name in ("n_points", "elevation_gain", *SLOPE_BANDS)
            ),
            *(F.max_by(name, "first_percent").alias(name) for name in ("lat", "lon")),
            *(
                F.min_by(name, "first_percent").alias(name)
                for name in ("start_lat", "start_lon")
            ),
        )
    )
    return prefixes.select(
        *DIRECTED_ROUTE_KEY,
        F.format_string("0-%d%%", percent).alias("quart"),
        (F.col("length") * (percent / 100)).alias("distance"),
        F.col("n_points").cast("int"),
        "lat",
        "lon",
        "distance_meters",
        "elevation_gain",
        *band_shares("distance_meters"),
        "start_lat",
        "start_lon",
    )


def filter_full_routes(prefixes: DataFrame) -> DataFrame:
    """Keep only the prefixes that cover the full route."""
    return prefixes.filter(F.col("quart") == "0-100%")


@job
def gpx_points(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    gpx_folder: str | None = None,
) -> DataFrame:
    """Parse the routes into one table of ordered track points, and quarantine unreadable files with a reason."""
    parsed = checkpoint(
        parse_routes(
            ensure_min_partitions(read_routes(spark, data_dir, gpx_folder), "route_id")
        )
    )
    publish(
        find_unreadable_routes(parsed),
        f"{out or generate_output_path(spark, 'routes')}/quarantine/routes",
    )
    return explode_track_points(parsed)


@job
def route_geometry(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> DataFrame:
    """Compute each route point's step distance, altitude delta, slope, slope band and cumulative distance."""
    return compute_route_geometry(read_routes(spark, data_dir, gpx_folder)).select(
        "route_id", "point_no", *_STEP_COLUMNS
    )


@job
def route_reverse(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> DataFrame:
    """Reverse each route, renumbering its points and computing their step distances and slopes."""
    reversed_geometry = compute_route_geometry(
        read_routes(spark, data_dir, gpx_folder), reverse=True
    )
    return reversed_geometry.select(
        "route_id", "point_no", "latitude", "longitude", "altitude", *_STEP_COLUMNS
    )


@job
def route_summary(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> DataFrame:
    """Summarise every route in both directions: length, elevation gain, slope-band shares and map centre."""
    return summarize_routes(
        with_step_geometry(
            parse_route_points(read_routes(spark, data_dir, gpx_folder)), both_ways=True
        )
    )


@job
def route_prefixes(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> DataFrame:
    """Summarise the first 25, 50, 75 and 100 percent of every route, in both directions."""
    geometry = with_step_geometry(
        parse_route_points(read_routes(spark, data_dir, gpx_folder)), both_ways=True
    )
    return describe_prefixes(geometry).drop("start_lat", "start_lon")


def _aggregate_prefix_increments(geometry: DataFrame) -> DataFrame:
    """Aggregate points by route, direction and the shortest prefix that contains them (``first_percent``)."""
    route_window = Window.partitionBy(*DIRECTED_ROUTE_KEY).orderBy("step_no")
    full_route_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_distance = F.col("distance_accumulated")
    length = F.col("length")
    first_percent = F.coalesce(
        *(
            F.when(cumulative_distance <= length * (percent / 100), percent)
            for percent in PREFIX_PERCENTS
        )
    )
    with_length = geometry.withColumn(
        "length", F.max(cumulative_distance).over(full_route_window)
    )
    return with_length.groupBy(
        *DIRECTED_ROUTE_KEY, first_percent.alias("first_percent")
    ).agg(
        F.max(length).alias("length"),
        F.count("*").alias("n_points"),
        F.max(cumulative_distance).alias("distance_meters"),
        F.sum(positive_part("altitude_diff")).alias("elevation_gain"),
        F.max_by("latitude", "step_no").alias("lat"),
        F.max_by("longitude", "step_no").alias("lon"),
        F.min_by("latitude", "step_no").alias("start_lat"),
        F.min_by("longitude", "step_no").alias("start_lon"),
        *sum_by_band("step_distance"),
    )
