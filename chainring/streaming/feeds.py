"""Streaming jobs for the wellness, calendar and activity feeds, whose record versions may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.operators.frames import latest
from chainring.operators.joins import KeySet
from chainring.plans.athletes.wellness import (
    DAY_KEY,
    VERSION_KEY,
    get_latest_wellness_days,
    get_latest_fitness,
    undated_rows,
)
from chainring.session import run_concurrently
from chainring.sources.stored import AppendTable, KeyedTable
from chainring.sources.tables import SCHEMAS
from chainring.streaming.runner import read_table_stream, run_stream
from chainring.workspace import checkpoint, generate_output_path

_DAY_SCHEMA = """athlete_id BIGINT, wellness_date DATE, ctl DOUBLE, atl DOUBLE, weight DOUBLE, eftp DOUBLE,
    fetched_at TIMESTAMP"""
_FITNESS_SCHEMA = (
    "athlete_id BIGINT, wellness_date DATE, atl INT, ctl INT, ftp INT, weight_kg INT"
)
_WORKOUT_SCHEMA = "workout_id BIGINT, athlete_id BIGINT, paired_activity_id BIGINT, fetched_at TIMESTAMP"
_ACTIVITY_SCHEMA = "activity_id BIGINT, sport STRING, fetched_at TIMESTAMP"
_STATUS_SCHEMA = "workout_id BIGINT, athlete_id BIGINT, paired_activity_id BIGINT, status STRING, sport STRING"


def with_pairing_status(workouts: DataFrame, activities: DataFrame) -> DataFrame:
    """Add ``status`` (unpaired, done or missing) and the paired activity's ``sport`` to the current workouts."""
    join_key = "paired_activity_id"
    lookup = activities.select(
        F.col("activity_id").alias(join_key), "sport", F.lit("done").alias("status")
    )
    # Many workouts are unpaired. They bypass the join because their null keys would skew it onto one task.
    paired = (
        workouts.filter(F.isnotnull(join_key))
        .join(lookup, join_key, "left")
        .fillna({"status": "missing"})
    )
    unpaired = workouts.filter(F.isnull(join_key)).withColumn(
        "status", F.lit("unpaired")
    )
    return paired.unionByName(unpaired, allowMissingColumns=True)


@job
def stream_current_fitness(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain each athlete's current training loads, threshold power and weight as days arrive or are revised.

    All days are stored because a revision that removes a value requires falling back to an earlier day's value.
    """
    out = out or generate_output_path(spark, "fitness")
    days = KeyedTable(spark, f"{out}/days", _DAY_SCHEMA, key=DAY_KEY)
    fitness = KeyedTable(spark, f"{out}/fitness", _FITNESS_SCHEMA, key=["athlete_id"])
    quarantine = AppendTable(
        spark, f"{out}/quarantine/wellness", SCHEMAS["wellness_days"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        athlete_keys, *_ = run_concurrently(
            spark,
            lambda: KeySet.of(batch, "athlete_id"),
            lambda: days.upsert_newer(
                get_latest_wellness_days(batch), "fetched_at", label
            ),
            lambda: quarantine.append(
                quarantine.unseen(undated_rows(batch), VERSION_KEY), label
            ),
        )
        fitness.upsert(get_latest_fitness(days.read(athlete_keys)), label)

    run_stream(read_table_stream(spark, data_dir, "wellness_days"), out, process_batch)
    return fitness.read()


@job
def stream_workout_pairing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the status of every planned workout, whether the calendar or the activity feed updates first."""
    out = out or generate_output_path(spark, "pairing")
    workouts = KeyedTable(spark, f"{out}/workouts", _WORKOUT_SCHEMA, key=["workout_id"])
    activities = KeyedTable(
        spark, f"{out}/activities", _ACTIVITY_SCHEMA, key=["activity_id"]
    )
    statuses = KeyedTable(spark, f"{out}/statuses", _STATUS_SCHEMA, key=["workout_id"])

    def process_batch(batch: DataFrame, label: str) -> None:
        workout_updates, activity_updates = (
            batch.dropna(subset=table.key).select(*table.columns)
            for table in (workouts, activities)
        )
        updated_activity_keys, *_ = run_concurrently(
            spark,
            lambda: KeySet.of(
                activity_updates, F.col("activity_id").alias("paired_activity_id")
            ),
            lambda: workouts.upsert_newer(
                latest(workout_updates, workouts.key, "fetched_at"), "fetched_at", label
            ),
            lambda: activities.upsert_newer(
                latest(activity_updates, activities.key, "fetched_at"),
                "fetched_at",
                label,
            ),
        )
        changed_workouts = workout_updates.unionByName(
            updated_activity_keys.pick(workouts.versions())
        )
        affected_workouts = checkpoint(
            workouts.read(KeySet.of(changed_workouts, "workout_id"))
        )
        paired_activity_keys = KeySet.of(
            affected_workouts, F.col("paired_activity_id").alias("activity_id")
        )
        statuses.upsert(
            with_pairing_status(
                affected_workouts, activities.read(paired_activity_keys)
            ),
            label,
        )

    calendar = read_table_stream(spark, data_dir, "planned_workouts")
    feed = read_table_stream(spark, data_dir, "activity_feed")
    run_stream(calendar.unionByName(feed, allowMissingColumns=True), out, process_batch)
    return statuses.read()
