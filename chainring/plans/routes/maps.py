"""Tables for rendering route maps and elevation profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.display import format_hours_minutes
from chainring.functions.terrain import get_map_color
from chainring.jobs import job
from chainring.plans.routes.geometry import read_routes, compute_route_geometry
from chainring.plans.routes.timing import (
    best_timing_model,
    predict_with_selected_models,
)


def build_map_markers(predictions: DataFrame) -> DataFrame:
    """Build each request's map markers: the start as marker 0, then the prefixes ordered by predicted time.

    Expects predictions from a single model per request.
    """
    arrival_window = Window.partitionBy("request_id").orderBy(
        "prediction_seconds", "distance"
    )
    label = F.concat(F.lit("Prediction: "), format_hours_minutes("prediction_seconds"))
    arrival = _build_marker(F.col("arrival_no"), "lat", "lon", "red", label)
    start = _build_marker(F.lit(0), "start_lat", "start_lon", "blue", F.lit("Start"))
    markers = F.when(F.col("arrival_no") == 1, F.array(start, arrival)).otherwise(
        F.array(arrival)
    )
    return predictions.withColumn(
        "arrival_no", F.row_number().over(arrival_window)
    ).select("request_id", F.inline(markers))


@job
def route_markers(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> DataFrame:
    """Build a start marker and numbered arrival-time markers for each requested route, using the best model."""
    return build_map_markers(
        predict_with_selected_models(spark, data_dir, gpx_folder, best_timing_model)
    )


@job
def route_legs(
    spark: SparkSession,
    data_dir: str,
    gpx_folder: str | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Build the line segments for drawing each route on a map, coloured by slope."""
    legs = compute_route_geometry(
        read_routes(spark, data_dir, gpx_folder), reverse
    ).filter(F.col("point_no") > 0)
    return legs.select(
        "route_id",
        "point_no",
        "from_lat",
        "from_lon",
        F.col("latitude").alias("to_lat"),
        F.col("longitude").alias("to_lon"),
        get_map_color("slope_color").alias("color"),
    )


@job
def elevation_profile(
    spark: SparkSession,
    data_dir: str,
    gpx_folder: str | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Compute each route point's cumulative distance in kilometres and elevation relative to the start."""
    start_altitude = F.first("altitude").over(
        Window.partitionBy("route_id").orderBy("point_no")
    )
    return compute_route_geometry(
        read_routes(spark, data_dir, gpx_folder), reverse
    ).select(
        "route_id",
        "point_no",
        (F.col("distance_accumulated") / 1000).alias("distance_km"),
        (F.col("altitude") - start_altitude).alias("elevation"),
    )


def _build_marker(
    marker_no: Column, lat: str, lon: str, color: str, label: Column
) -> Column:
    return F.struct(
        marker_no.alias("marker_no"),
        "model",
        F.col(lat).alias("lat"),
        F.col(lon).alias("lon"),
        F.lit(color).alias("color"),
        label.alias("label"),
    )
