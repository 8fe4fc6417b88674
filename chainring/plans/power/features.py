"""The power model's eleven features and its target, for recorded rides and planned routes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import all_of
from chainring.functions.numeric import is_finite, or_zero, positive_part
from chainring.functions.times import seconds_between
from chainring.jobs import job
from chainring.models.features import POWER_COLUMNS, POWER_FEATURES, POWER_READINGS
from chainring.operators.fills import carry_over_gaps, interpolate_gaps
from chainring.operators.joins import KeySet
from chainring.operators.scans import FirstNonNull, RunningSum
from chainring.operators.series import Series
from chainring.operators.skew import SkewSplit
from chainring.plans.athletes.wellness import (
    FITNESS_FEATURES,
    prepare_wellness,
    join_wellness_by_key,
)
from chainring.plans.ingest.feeds import get_paired_activity_ids
from chainring.plans.rides.samples import (
    SAMPLE_KEY,
    SAMPLE_ORDER,
    read_samples,
    timed_samples,
)
from chainring.plans.routes.geometry import read_routes, compute_route_geometry
from chainring.sources.commits import publish
from chainring.sources.tables import read_table
from chainring.workspace import generate_output_path

log = logging.getLogger(__name__)

type Fill = Callable[[Series, Sequence[str]], Series]

FILL_COLUMNS = (
    "distance_meters",
    "distance_diff",
    "grade",
    "power",
    "temperature",
    *FITNESS_FEATURES,
)
# Despite the column names, these windows are row-based. Rows equal seconds only at a 1 Hz sample rate.
_GRADE_ROLLING_MEANS = {"grade_5s_avg": ("grade", 5), "grade_30s_avg": ("grade", 30)}
ROLLING_MEANS = {"power_5s_avg": ("power", 5), **_GRADE_ROLLING_MEANS}
DIFF_COLUMNS = {
    "distance_diff": "distance",
    "altitude_diff": "altitude",
    "grade_diff": "grade",
}
FEATURE_ROW_COLUMNS = (
    *SAMPLE_KEY,
    "athlete_id",
    "place",
    "seconds_from_start",
    *POWER_COLUMNS,
)


@dataclass(frozen=True)
class RiderConditions:
    """The rider fitness and weather assumed for a planned route."""

    atl_start: float = 50.0
    ctl_start: float = 60.0
    watt_kg: float = 3.5
    temperature: float = 20.0


def build_sample_features(samples: Series, fill: Fill = carry_over_gaps) -> Series:
    """Add feature and target columns to a series of samples joined with wellness data.

    Differences are computed before gap filling, so a sensor dropout adds no ascent. A column that is
    entirely null within a series stays null.
    """
    unfilled = (
        samples.with_changes(**DIFF_COLUMNS)
        .with_columns(
            distance_meters=F.col("distance"), climb=positive_part("altitude_diff")
        )
        .with_scans(ascent_meters=RunningSum("climb"), start=FirstNonNull("ts"))
    )
    return (
        fill(unfilled, FILL_COLUMNS)
        .with_row_means(**ROLLING_MEANS)
        .with_columns(
            grade_diff=or_zero("grade_diff"),
            seconds_from_start=seconds_between("start", "ts"),
        )
    )


def build_ride_features(rides: SkewSplit, fill: Fill = carry_over_gaps) -> DataFrame:
    """Apply ``build_sample_features`` to each activity separately to prevent leakage between rides."""
    return build_sample_features(Series.of(rides, SAMPLE_ORDER), fill).rows.select(
        *FEATURE_ROW_COLUMNS
    )


def filter_usable_rows(features: DataFrame) -> DataFrame:
    """Drop rides missing a feature or the target. NaN or infinite values fail the job when the row is evaluated."""
    return features.filter(_is_usable())


def drop_planned_rides(df: DataFrame, paired_ids: DataFrame) -> DataFrame:
    """Drop rides paired with a planned workout, since their power reflects the plan rather than the terrain."""
    return KeySet.of(paired_ids, "activity_id").omit(df)


def build_route_features(
    route_files: DataFrame,
    conditions: RiderConditions = RiderConditions(),
    reverse: bool = False,
) -> DataFrame:
    """Build features at every route point for one rider, using the same feature definitions as training."""
    points = compute_route_geometry(route_files, reverse).select(
        "route_id",
        F.col("point_no").alias("place"),
        F.col("slope").alias("grade"),
        F.col("distance_accumulated").alias("distance_meters"),
        F.col("step_distance").alias("distance_diff"),
        positive_part("altitude_diff").alias("climb"),
    )
    condition_cols = {
        name: F.lit(float(value)) for name, value in asdict(conditions).items()
    }
    # Each route is stored as a single string value, so it always fits in one task.
    routes = (
        Series("route_id", light=points, order=("place",))
        .with_changes(grade_diff="grade")
        .with_scans(ascent_meters=RunningSum("climb"))
        .with_row_means(**_GRADE_ROLLING_MEANS)
        .with_columns(grade_diff=or_zero("grade_diff"), **condition_cols)
    )
    return routes.rows.select("route_id", "place", *POWER_FEATURES)


def write_features_with_report(
    rides: SkewSplit, paired_ids: DataFrame, fill: Fill, out: str
) -> DataFrame:
    """Write features for all rides, report what is excluded from training and why, and return the training rows.

    ``out/feature_report`` has one row per outcome (``planned``, ``incomplete``, ``kept``) with its
    activity count, row count and per-column null counts after gap filling.
    """
    flagged_rides = rides.join(paired_ids.withColumn("is_planned", F.lit(True)), "left")
    outcome = (
        F.when(F.col("is_planned"), "planned")
        .when(_is_usable(), "kept")
        .otherwise("incomplete")
    )
    features = build_sample_features(Series.of(flagged_rides, SAMPLE_ORDER), fill).rows
    published_df = publish(
        features.select(*FEATURE_ROW_COLUMNS, outcome.alias("outcome")),
        f"{out}/features",
    )
    report = published_df.groupBy("outcome").agg(
        F.count_if(F.col("place") == 0).alias("n_activities"),
        F.count("*").alias("n_rows"),
        *(F.count_if(F.isnull(name)).alias(f"{name}_nulls") for name in POWER_COLUMNS),
    )
    for row in publish(report, f"{out}/feature_report").collect():
        log.info(
            "Power features: %s",
            {name: value for name, value in row.asDict().items() if value},
        )
    return published_df.filter(F.col("outcome") == "kept").drop("outcome")


def load_samples_with_fitness(
    spark: SparkSession, data_dir: str, only: int | None = None
) -> SkewSplit:
    """Load timestamped samples joined with daily fitness, keyed by activity. ``only`` filters to one activity ID."""
    samples = read_samples(spark, data_dir, POWER_READINGS)
    wellness_feed = read_table(spark, data_dir, "wellness_days")
    if only is not None:
        samples = samples.filter(F.col("activity_id") == only)
        wellness_feed = KeySet.of(samples, "athlete_id").pick(wellness_feed)
    rides = join_wellness_by_key(
        timed_samples(samples), prepare_wellness(wellness_feed), FITNESS_FEATURES
    )
    return rides.drop("ride_date", "hour_of_day")


def training_features(
    spark: SparkSession, data_dir: str, fill: Fill = carry_over_gaps
) -> DataFrame:
    """Return usable feature rows for unplanned rides. Planned rides are filtered out before any window operation."""
    paired_ids = get_paired_activity_ids(
        read_table(spark, data_dir, "planned_workouts")
    )
    flagged_rides = load_samples_with_fitness(spark, data_dir).join(
        paired_ids.withColumn("is_planned", F.lit(True)), "left"
    )
    unplanned_rides = flagged_rides.transform(
        lambda df: df.filter(F.isnull("is_planned")).drop("is_planned")
    )
    return filter_usable_rows(build_ride_features(unplanned_rides, fill))


def build_training_features_with_report(
    spark: SparkSession, data_dir: str, out: str, fill: Fill
) -> DataFrame:
    """Return the same rows as ``training_features``, writing features and a report via ``write_features_with_report``."""
    paired_ids = get_paired_activity_ids(
        read_table(spark, data_dir, "planned_workouts")
    )
    return write_features_with_report(
        load_samples_with_fitness(spark, data_dir), paired_ids, fill, out
    )


@job
def power_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the features and target for every sample of unplanned rides, forward-filling gaps."""
    features = build_training_features_with_report(
        spark, data_dir, out or generate_output_path(spark, "power"), carry_over_gaps
    )
    return features.drop("athlete_id", "place")


@job
def power_features_interpolated(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the features and target for every sample of unplanned rides, filling gaps by linear interpolation."""
    features = build_training_features_with_report(
        spark, data_dir, out or generate_output_path(spark, "power"), interpolate_gaps
    )
    return features.drop("athlete_id", "place")


@job
def route_power_features(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> DataFrame:
    """Build the power model's features for every point of every route."""
    return build_route_features(
        read_routes(spark, data_dir, gpx_folder)
    ).withColumnRenamed("place", "point_no")


def _is_usable() -> Column:
    """Return whether all features and the target are non-null. Raises on a complete row with a non-finite value."""
    non_finite_error = F.raise_error(
        F.format_string(
            "Power features must be finite, but are not in activity %d", "activity_id"
        )
    )
    all_finite, all_non_null = (
        all_of(map(predicate, POWER_COLUMNS)) for predicate in (is_finite, F.isnotnull)
    )
    return (
        F.when(all_finite, True).when(all_non_null, non_finite_error).otherwise(False)
    )
