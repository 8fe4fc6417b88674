"""Batch scoring of recorded rides and planned routes with a saved power model, and feature attribution."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.models.attribution import explain_predictions
from chainring.models.features import POWER_FEATURES, POWER_TARGET, WINDOW_LENGTH
from chainring.models.power import PowerModel, TrainingSet, ride_blocks
from chainring.operators.frames import create_small_df
from chainring.operators.sequences import cut_blocks
from chainring.operators.splits import TEST, filter_by_split
from chainring.plans.ingest.feeds import get_paired_activity_ids
from chainring.plans.power.features import (
    RiderConditions,
    drop_planned_rides,
    load_samples_with_fitness,
    build_ride_features,
    build_route_features,
    training_features,
    filter_usable_rows,
)
from chainring.plans.power.model_folder import load_model
from chainring.plans.power.training import train_standard_model
from chainring.plans.routes.geometry import read_routes
from chainring.sources.tables import read_table
from chainring.workspace import checkpoint, generate_output_path

log = logging.getLogger(__name__)


def predict_ride_power(model: PowerModel, blocks: DataFrame) -> DataFrame:
    """Return predicted and actual power for each sample in the ride blocks that is preceded by a full window."""
    predictions = model.score(blocks, "activity_id", ["seq", POWER_TARGET])
    return predictions.select(
        "activity_id",
        "seq",
        F.col(POWER_TARGET).alias("actual_power"),
        "predicted_power",
    )


def predict_route_power(
    model: PowerModel,
    route_files: DataFrame,
    conditions: RiderConditions = RiderConditions(),
) -> DataFrame:
    """Return predicted power for each route window, with the distance and grade at the window's last point."""
    blocks = cut_blocks(
        build_route_features(route_files, conditions),
        "route_id",
        POWER_FEATURES,
        model.length,
    )
    predictions = model.score(
        blocks,
        "route_id",
        ["place", "distance_meters", "grade_5s_avg"],
        with_target=False,
    )
    start_no = F.col("place") - (model.length - 1)
    return predictions.select(
        "route_id",
        start_no.alias("start_no"),
        "distance_meters",
        "grade_5s_avg",
        "predicted_power",
    )


def load_scoring_blocks(
    spark: SparkSession,
    data_dir: str,
    window_length: int,
    activity_id: int | None = None,
) -> DataFrame:
    """Load blocks for one or all rides, including planned ones. Warns if ``activity_id`` has no usable samples."""
    features = filter_usable_rows(
        build_ride_features(
            load_samples_with_fitness(spark, data_dir, only=activity_id)
        )
    )
    if activity_id is not None and features.isEmpty():
        samples = read_table(spark, data_dir, "ride_samples").filter(
            F.col("activity_id") == activity_id
        )
        reason = (
            "was not found" if samples.isEmpty() else "lacks one of the model's inputs"
        )
        log.warning("Activity %d %s.", activity_id, reason)
    return ride_blocks(features, window_length)


@job
def score_activities(
    spark: SparkSession,
    data_dir: str,
    model_folder: str,
    activity_id: int | None = None,
) -> DataFrame:
    """Score one or all rides with a saved power model. Warns if the given activity has no usable samples."""
    model = load_model(spark, model_folder)
    return predict_ride_power(
        model, load_scoring_blocks(spark, data_dir, model.length, activity_id)
    )


@job
def explain_activities(
    spark: SparkSession,
    data_dir: str,
    model_folder: str,
    activity_id: int | None = None,
    pairs: int = 1,
) -> DataFrame:
    """Compute per-feature Shapley values for a saved power model's predictions on one or all rides.

    One pair of feature permutations is exact for a ridge model. More ``pairs`` refine the estimate for a neural network.
    """
    model = load_model(spark, model_folder)
    return explain_predictions(
        model, load_scoring_blocks(spark, data_dir, model.length, activity_id), pairs
    )


@job
def score_routes(
    spark: SparkSession,
    data_dir: str,
    model_folder: str,
    gpx_folder: str | None = None,
    atl_start: float = RiderConditions.atl_start,
    ctl_start: float = RiderConditions.ctl_start,
    watt_kg: float = RiderConditions.watt_kg,
    temperature: float = RiderConditions.temperature,
) -> DataFrame:
    """Predict power along every route using a saved power model and the given rider conditions."""
    conditions = RiderConditions(atl_start, ctl_start, watt_kg, temperature)
    return predict_route_power(
        load_model(spark, model_folder),
        read_routes(spark, data_dir, gpx_folder),
        conditions,
    )


@job
def power_activity_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a power model on unplanned rides, then score all rides with the saved model."""
    out = out or generate_output_path(spark, "power")
    blocks = checkpoint(load_scoring_blocks(spark, data_dir, WINDOW_LENGTH))
    if blocks.filter(F.size("steps") > WINDOW_LENGTH).isEmpty():
        return create_small_df(
            spark,
            [],
            "activity_id BIGINT, seq BIGINT, actual_power DOUBLE, predicted_power DOUBLE",
        )
    paired_ids = get_paired_activity_ids(
        read_table(spark, data_dir, "planned_workouts")
    )
    train_standard_model(
        TrainingSet.of_blocks(drop_planned_rides(blocks, paired_ids)), out
    )
    return predict_ride_power(load_model(spark, out), blocks)


@job
def route_power_prediction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a power model, then predict power along every uploaded route."""
    out = out or generate_output_path(spark, "power")
    train_standard_model(
        TrainingSet.of(training_features(spark, data_dir), WINDOW_LENGTH), out
    )
    return score_routes(spark, data_dir, out)


@job
def power_feature_attribution(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a power model and compute per-feature Shapley values for each test set prediction."""
    out = out or generate_output_path(spark, "power")
    dataset = TrainingSet.of(training_features(spark, data_dir), WINDOW_LENGTH)
    train_standard_model(dataset, out)
    return explain_predictions(
        load_model(spark, out), filter_by_split(dataset.blocks, TEST)
    )


@job
def power_feature_influence(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate Shapley values by feature to show each feature's effect on test set predictions, in watts."""
    contributions = power_feature_attribution(spark, data_dir, out)
    return contributions.groupBy("feature").agg(
        F.count("*").alias("n_predictions"),
        F.avg(F.abs("contribution")).alias("mean_size"),
        F.min("contribution").alias("least"),
        F.max("contribution").alias("greatest"),
    )
