"""Nightly activity and planned workout feeds, each deduplicated to the latest version of every entry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.numeric import or_zero
from chainring.functions.times import parse_strict_timestamp, utc_date
from chainring.jobs import job
from chainring.operators.frames import latest
from chainring.operators.joins import flag_matches
from chainring.operators.skew import SkewSplit, split_skewed_keys
from chainring.plans.periods import DEFAULT_RUN_DAY, DEFAULT_START_DATE, Season
from chainring.plans.rides.samples import read_samples
from chainring.sources.commits import publish
from chainring.sources.tables import SCHEMAS, column_names, read_table
from chainring.sources.text import publish_csv, publish_json, read_csv, read_json
from chainring.workspace import checkpoint, generate_output_path

REQUIRED_FEED_COLUMNS = ("activity_id", "athlete_id", "start_date_local", "fetched_at")
REQUIRED_WORKOUT_COLUMNS = (
    "workout_id",
    "athlete_id",
    "paired_activity_id",
    "start_date_local",
    "fetched_at",
)

PLANNED_SCHEMA = "workout_id BIGINT, athlete_id BIGINT, paired_activity_id BIGINT, start_time TIMESTAMP"
UNPAIRED_TEXT = "N/A"


def get_latest_entries(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each entry, with a parsed ``start_time`` that is null if invalid."""
    return latest(
        feed.withColumn("start_time", parse_strict_timestamp("start_date_local")),
        [key],
        "fetched_at",
    )


def find_entries_with_invalid_start(feed: DataFrame, key: str) -> DataFrame:
    """Return entries whose latest version has an invalid start time, tagged with a quarantine ``reason``.

    There is no fallback to an older version.
    """
    invalid_df = get_latest_entries(feed, key).filter(F.isnull("start_time"))
    return invalid_df.drop("start_time").withColumn("reason", F.lit("invalid_start"))


def list_activities(feed: DataFrame, season: Season) -> DataFrame:
    """Return the latest version of each activity, filtered to the season.

    Start times are local, so the day after the run day is also included.
    """
    activities = get_latest_entries(feed, "activity_id").filter(
        season.includes(utc_date("start_time"), days_after=1)
    )
    return activities.select(
        "activity_id", "athlete_id", "start_time", "sport", "title"
    )


def get_paired_activity_ids(workouts: DataFrame) -> DataFrame:
    """Return each distinct ``activity_id`` paired with the latest version of a workout."""
    paired_workouts = latest(workouts, ["workout_id"], "fetched_at").filter(
        F.isnotnull("paired_activity_id")
    )
    return paired_workouts.select(
        F.col("paired_activity_id").alias("activity_id")
    ).distinct()


def export_planned_workouts(workouts: DataFrame, season: Season, out: str) -> None:
    """Publish the season's latest workout versions as CSV and quarantine workouts with an invalid start time."""
    planned_df = get_latest_entries(workouts, "workout_id").filter(
        season.includes(utc_date("start_time"))
    )
    publish_csv(
        planned_df.select(*column_names(PLANNED_SCHEMA)),
        f"{out}/planned",
        UNPAIRED_TEXT,
    )
    publish(
        find_entries_with_invalid_start(workouts, "workout_id"),
        f"{out}/quarantine/workouts",
    )


def read_planned_workouts(spark: SparkSession, path: str) -> DataFrame:
    """Read the workouts written by ``export_planned_workouts``."""
    return read_csv(spark, path, PLANNED_SCHEMA, UNPAIRED_TEXT)


def describe_recordings(samples: SkewSplit, keys: Sequence[str]) -> DataFrame:
    """Return the distinct sample count and first and last timestamp per ``keys``, which must include ``activity_id``."""
    agg_exprs = (
        F.count("*").alias("n_samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return samples.distinct(["seq"]).per_key(
        lambda df: df.groupBy(*keys).agg(*agg_exprs)
    )


def list_unplanned_rides(samples: DataFrame, paired_ids: DataFrame) -> DataFrame:
    """Return the rides not paired with a workout, along with each athlete's total and unplanned ride counts."""
    rides = describe_recordings(
        split_skewed_keys(samples, "activity_id"), ["athlete_id", "activity_id"]
    )
    rides = checkpoint(
        flag_matches(
            rides.drop("first_ts", "last_ts"), paired_ids, ["activity_id"], "planned"
        )
    )
    is_unplanned = ~F.col("planned")
    # Aggregate and join back instead of using a window, so Spark can split a skewed athlete's partition.
    athlete_counts = rides.groupBy("athlete_id").agg(
        F.count("*").alias("athlete_activities"),
        F.count_if(is_unplanned).alias("athlete_unplanned"),
    )
    return (
        rides.filter(is_unplanned)
        .drop("planned")
        .join(checkpoint(athlete_counts), "athlete_id")
    )


def look_up_activities(
    requested_ids: DataFrame, cached_activities: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the cache status and sample statistics for each distinct requested ``activity_id``."""
    requested_ids = requested_ids.select("activity_id").distinct()
    sample_stats = describe_recordings(
        split_skewed_keys(samples, "activity_id").join(requested_ids, "left_semi"),
        ["activity_id"],
    )
    return flag_matches(
        requested_ids.join(sample_stats, "activity_id", "left"),
        cached_activities,
        ["activity_id"],
        "in_cache",
    ).select(
        "activity_id",
        (F.col("in_cache") | F.isnotnull("n_samples")).alias("is_found"),
        "in_cache",
        or_zero("n_samples").alias("n_samples"),
        "first_ts",
        "last_ts",
    )


@job
def listed_activities(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start_date: str = DEFAULT_START_DATE,
    run_day: str = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Land the activity feed as JSON and list the season's latest activity versions, flagging those already cached."""
    season = Season.parse(start_date, run_day)
    out = out or generate_output_path(spark, "listing")
    publish_json(
        read_table(spark, data_dir, "activity_feed"), f"{out}/landing/activities"
    )
    feed = read_json(spark, f"{out}/landing/activities", SCHEMAS["activity_feed"])
    publish(
        find_entries_with_invalid_start(feed, "activity_id"),
        f"{out}/quarantine/activities",
    )
    return flag_matches(
        list_activities(feed, season),
        _read_cached_bodies(spark, data_dir),
        ["activity_id"],
        "cached",
    )


@job
def planned_export(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start_date: str = DEFAULT_START_DATE,
    run_day: str = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Export the season's planned workouts as CSV, with N/A for unpaired ones, and read them back."""
    season = Season.parse(start_date, run_day)
    out = out or generate_output_path(spark, "planned")
    export_planned_workouts(
        read_table(spark, data_dir, "planned_workouts", REQUIRED_WORKOUT_COLUMNS),
        season,
        out,
    )
    return read_planned_workouts(spark, f"{out}/planned")


@job
def unplanned_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rides not paired with a workout, along with each athlete's total and unplanned ride counts."""
    paired_ids = get_paired_activity_ids(
        read_table(spark, data_dir, "planned_workouts")
    )
    return list_unplanned_rides(read_samples(spark, data_dir, readings=[]), paired_ids)


@job
def activity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rides paired with workouts in the cache and the sample table, keeping unmatched IDs."""
    requested_ids = get_paired_activity_ids(
        read_table(spark, data_dir, "planned_workouts")
    )
    return look_up_activities(
        requested_ids,
        _read_cached_bodies(spark, data_dir),
        read_samples(spark, data_dir, readings=[]),
    )


def _read_cached_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_blobs").filter(F.col("body") != "")
