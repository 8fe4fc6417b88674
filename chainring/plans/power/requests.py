"""Power predictions for route requests, using the requested direction and each rider's fitness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.models.features import POWER_FEATURES, WINDOW_LENGTH
from chainring.models.power import TrainingSet
from chainring.models.ridge_search import fit_ridge
from chainring.operators.frames import create_small_df, union_all
from chainring.operators.sequences import cut_blocks
from chainring.operators.skew import join_spread
from chainring.plans.athletes.wellness import (
    get_latest_wellness_days,
    get_latest_fitness,
)
from chainring.plans.power.features import build_route_features, training_features
from chainring.plans.power.model_folder import load_model, publish_model
from chainring.plans.power.training import STANDARD_SETTINGS
from chainring.plans.routes.geometry import DIRECTED_ROUTE_KEY, read_routes
from chainring.plans.routes.requests import build_scenarios
from chainring.sources.commits import publish
from chainring.sources.tables import read_table
from chainring.workspace import checkpoint, generate_output_path

# Maps each feature that is constant along a route to the scenario column that supplies it.
_CONDITION_COLUMN_MAP = {
    "atl_start": "atl",
    "ctl_start": "ctl",
    "watt_kg": "watt_kg",
    "temperature": "avg_temperature",
}
_TERRAIN_FEATURES = [
    name for name in POWER_FEATURES if name not in _CONDITION_COLUMN_MAP
]
_DISPLAY_COLUMNS = ("distance_meters", "grade_5s_avg", *_CONDITION_COLUMN_MAP)
_REQUEST_ID_COLUMNS = ("request_id", "route_id", "athlete_id")


def predict_request_power(
    route_files: DataFrame,
    requests: DataFrame,
    wellness_feed: DataFrame,
    model_folder: str,
    out: str,
) -> DataFrame:
    """Predict power per route window for valid requests, and write the others to ``out/unanswered`` with a reason.

    Terrain features are computed once per route and direction and shared across requests. Only the blocks are
    replicated per request; the much larger sliding windows are generated inside the tasks.
    """
    model = load_model(requests.sparkSession, model_folder)
    scenarios = checkpoint(
        build_scenarios(
            requests, get_latest_fitness(get_latest_wellness_days(wellness_feed))
        )
    )
    valid_scenarios = scenarios.filter("is_valid")
    blocks = checkpoint(
        union_all(
            _build_terrain_blocks(route_files, valid_scenarios, reverse, model.length)
            for reverse in (False, True)
        )
    )
    publish(
        _find_unanswered_requests(scenarios, blocks, model.length), f"{out}/unanswered"
    )

    def add_rider_conditions(step: Column) -> Column:
        condition_cols = (
            F.col(column).cast("double").alias(name)
            for name, column in _CONDITION_COLUMN_MAP.items()
        )
        return F.struct(
            *(step[name].alias(name) for name in ("place", *_TERRAIN_FEATURES)),
            *condition_cols,
        )

    request_blocks = join_spread(
        valid_scenarios, blocks.hint("merge"), DIRECTED_ROUTE_KEY
    ).select(
        "request_id",
        "athlete_id",
        "first_anchor",
        F.transform("steps", add_rider_conditions).alias("steps"),
    )
    predictions = model.score(
        request_blocks, "request_id", ["place", *_DISPLAY_COLUMNS], with_target=False
    )
    start_no = (F.col("place") - (model.length - 1)).alias("start_no")
    return predictions.select(
        "request_id", start_no, "athlete_id", *_DISPLAY_COLUMNS, "predicted_power"
    )


@job
def score_requests(
    spark: SparkSession,
    data_dir: str,
    model_folder: str,
    out: str | None = None,
    gpx_folder: str | None = None,
) -> DataFrame:
    """Predict power along every requested route using a saved power model and each rider's fitness."""
    return predict_request_power(
        read_routes(spark, data_dir, gpx_folder),
        read_table(spark, data_dir, "route_requests"),
        read_table(spark, data_dir, "wellness_days"),
        model_folder,
        out or generate_output_path(spark, "power"),
    )


@job
def request_power_prediction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a power model, then predict power along every requested route for the requesting rider.

    If no ride is long enough to train on, every request is recorded as unanswered.
    """
    out = out or generate_output_path(spark, "power")
    if model := fit_ridge(
        TrainingSet.of(training_features(spark, data_dir), WINDOW_LENGTH),
        STANDARD_SETTINGS,
    ):
        publish_model(spark, model, out)
        return score_requests(spark, data_dir, out, out)
    requests = (
        read_table(spark, data_dir, "route_requests")
        .select(*_REQUEST_ID_COLUMNS)
        .distinct()
    )
    publish(requests.withColumn("reason", F.lit("no_model")), f"{out}/unanswered")
    double_fields_ddl = ", ".join(
        f"{name} DOUBLE" for name in (*_DISPLAY_COLUMNS, "predicted_power")
    )
    return create_small_df(
        spark,
        [],
        f"request_id BIGINT, start_no INT, athlete_id BIGINT, {double_fields_ddl}",
    )


def _build_terrain_blocks(
    route_files: DataFrame, scenarios: DataFrame, reverse: bool, window_length: int
) -> DataFrame:
    requested_route_ids = (
        scenarios.filter(F.col("reversed") == reverse).select("route_id").distinct()
    )
    points = build_route_features(
        route_files.join(requested_route_ids, "route_id", "left_semi"), reverse=reverse
    )
    return cut_blocks(points, "route_id", _TERRAIN_FEATURES, window_length).withColumn(
        "reversed", F.lit(reverse)
    )


def _find_unanswered_requests(
    scenarios: DataFrame, blocks: DataFrame, window_length: int
) -> DataFrame:
    point_counts = blocks.groupBy(*DIRECTED_ROUTE_KEY).agg(
        (F.max(F.array_max("steps.place")) + 1).alias("n_points")
    )
    reason = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.isnull("n_points"), "no_route")
        .when(F.col("n_points") < window_length, "short_route")
    )
    return (
        join_spread(scenarios, point_counts, DIRECTED_ROUTE_KEY, "left")
        .select(*_REQUEST_ID_COLUMNS, reason.alias("reason"))
        .dropna()
    )
