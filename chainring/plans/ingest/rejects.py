"""A consolidated report of the input rows that jobs reject, for feed maintainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.operators.frames import union_all
from chainring.plans.athletes.wellness import undated_rows
from chainring.plans.ingest.feeds import find_entries_with_invalid_start
from chainring.plans.rides.samples import untimed_samples
from chainring.sources.documents import unusable_documents
from chainring.sources.fit import decode_files, rejected_files
from chainring.sources.gpx import parse_routes, find_unreadable_routes
from chainring.sources.tables import read_table

# Table name -> (ID column to report, function returning the rejected rows with a reason).
_CHECKS = {
    "ride_samples": ("activity_id", untimed_samples),
    "fit_files": ("activity_id", lambda files: rejected_files(decode_files(files))),
    "activity_blobs": ("activity_id", unusable_documents),
    "activity_feed": (
        "activity_id",
        lambda feed: find_entries_with_invalid_start(feed, "activity_id"),
    ),
    "planned_workouts": (
        "workout_id",
        lambda feed: find_entries_with_invalid_start(feed, "workout_id"),
    ),
    "wellness_days": ("athlete_id", undated_rows),
    "route_files": (
        "route_id",
        lambda files: find_unreadable_routes(parse_routes(files)),
    ),
}


@job
def rejected_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct quarantined rows by source table, ID and rejection reason."""
    rejected_df = union_all(
        find_rejects(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("source"), F.col(id_col).alias("id"), "reason"
        )
        for table, (id_col, find_rejects) in _CHECKS.items()
    )
    return rejected_df.groupBy("source", "id", "reason").agg(
        F.count("*").alias("n_rows")
    )
