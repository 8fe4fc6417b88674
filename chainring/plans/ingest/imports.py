"""Import one athlete's existing CSV files so that training can start without a new ingest.

These files have no athlete column or sequence numbers. They use ``date`` for the ride date, ``timestamp``
for the sample time and ``id`` for the workout ID. Columns may come in any order, and extra ones are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.numeric import finite_or_null, whole
from chainring.functions.times import parse_strict_timestamp
from chainring.jobs import job
from chainring.models.features import DURATION_FEATURES, DURATION_LABEL
from chainring.plans.athletes.wellness import WELLNESS_VALUE_COLUMNS
from chainring.plans.ingest.feeds import UNPAIRED_TEXT, read_planned_workouts
from chainring.plans.rides.samples import publish_raw, read_raw, timed_samples
from chainring.plans.rides.summary import SUMMARY_SCHEMA, read_summary
from chainring.sources.tables import POSITION_COLUMNS, READING_COLUMNS, column_names
from chainring.sources.text import publish_csv, read_csv_by_name
from chainring.workspace import checkpoint


@job
def import_summary(
    spark: SparkSession, csv_path: str, athlete_id: int, out: str
) -> DataFrame:
    """Import one athlete's ride summaries into ``out/summary`` for use by ``train_from_summary``."""
    numeric_columns = (*DURATION_FEATURES, DURATION_LABEL)
    schema = f"activity_id BIGINT, date DATE, {_build_double_schema(numeric_columns)}"
    summary = read_csv_by_name(
        spark, csv_path, schema, required=column_names(schema)
    ).withColumns(
        {name: finite_or_null(name) for name in numeric_columns}
        | {
            "athlete_id": F.lit(athlete_id),
            "ride_date": F.col("date"),
            "hour_of_day": whole("hour_of_day"),
        }
    )
    publish_csv(summary.select(*column_names(SUMMARY_SCHEMA)), f"{out}/summary")
    return read_summary(spark, f"{out}/summary")


@job
def import_raw(
    spark: SparkSession, csv_path: str, athlete_id: int, out: str
) -> DataFrame:
    """Import one athlete's timestamped samples and wellness values into ``out/raw`` for use by ``train_from_export``.

    ``seq`` increases in file order, so samples with the same timestamp keep their order.
    """
    schema = f"activity_id BIGINT, timestamp TIMESTAMP, {_build_double_schema((*READING_COLUMNS, *POSITION_COLUMNS, *WELLNESS_VALUE_COLUMNS))}"
    samples = read_csv_by_name(
        spark, csv_path, schema, required=["activity_id", "timestamp"]
    ).withColumns(
        {name: whole(name) for name in POSITION_COLUMNS}
        | {
            "athlete_id": F.lit(athlete_id),
            "ts": F.col("timestamp"),
            "seq": F.monotonically_increasing_id(),
        }
    )
    publish_raw(timed_samples(checkpoint(samples)), f"{out}/raw")
    return read_raw(spark, f"{out}/raw")


@job
def import_planned(
    spark: SparkSession, csv_path: str, athlete_id: int, out: str
) -> DataFrame:
    """Import one athlete's planned workouts into ``out/planned`` for use by ``train_from_export``."""
    schema = "id BIGINT, paired_activity_id DECIMAL(19), start_date_local STRING"
    planned_df = read_csv_by_name(
        spark, csv_path, schema, column_names(schema), UNPAIRED_TEXT
    ).select(
        F.col("id").alias("workout_id"),
        F.lit(athlete_id).alias("athlete_id"),
        whole("paired_activity_id", "bigint").alias("paired_activity_id"),
        parse_strict_timestamp("start_date_local").alias("start_time"),
    )
    publish_csv(planned_df, f"{out}/planned", UNPAIRED_TEXT)
    return read_planned_workouts(spark, f"{out}/planned")


def _build_double_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} DOUBLE" for name in names)
