"""Input table schemas and readers. Each table is stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainring.operators.frames import require_columns, create_small_df
from chainring.sources import files

log = logging.getLogger(__name__)

READING_COLUMNS = (
    "distance",
    "altitude",
    "grade",
    "power",
    "temperature",
    "heart_rate",
    "cadence",
)
POSITION_COLUMNS = ("position_lat", "position_long")

# Sensor record columns common to all sources.
RECORD_COLUMNS = ("ts", *READING_COLUMNS, *POSITION_COLUMNS)
SENSOR_SCHEMA = ", ".join(
    [
        *(f"{name} DOUBLE" for name in READING_COLUMNS),
        *(f"{name} INT" for name in POSITION_COLUMNS),
    ]
)
RECORD_SCHEMA = f"ts TIMESTAMP, {SENSOR_SCHEMA}"

TREE_TYPE = (
    "ARRAY<STRUCT<feature INT, threshold DOUBLE, low INT, high INT, seconds DOUBLE>>"
)
MODEL_SCHEMA = f"""model STRING, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, intercept DOUBLE, weights ARRAY<DOUBLE>,
    trees ARRAY<{TREE_TYPE}>"""

SCHEMAS = {
    "ride_samples": f"activity_id BIGINT, athlete_id BIGINT, seq BIGINT, {RECORD_SCHEMA}, landed_at TIMESTAMP",
    "fit_files": "activity_id BIGINT, content BINARY, fetched_at TIMESTAMP",
    "activity_blobs": "activity_id BIGINT, body STRING, saved_at TIMESTAMP",
    "sensor_streams": "activity_id BIGINT, streams ARRAY<STRUCT<type STRING, data ARRAY<DOUBLE>, data2 ARRAY<DOUBLE>>>",
    "activity_feed": """activity_id BIGINT, athlete_id BIGINT, start_date_local STRING, sport STRING, title STRING,
        fetched_at TIMESTAMP""",
    "planned_workouts": """workout_id BIGINT, athlete_id BIGINT, paired_activity_id BIGINT, start_date_local STRING,
        fetched_at TIMESTAMP""",
    "wellness_days": """athlete_id BIGINT, date_text STRING, ctl DOUBLE, atl DOUBLE, weight DOUBLE,
        sport_info ARRAY<STRUCT<type STRING, eftp DOUBLE>>, fetched_at TIMESTAMP""",
    "athlete_profiles": "athlete_id BIGINT, sport_settings ARRAY<STRUCT<types ARRAY<STRING>, ftp INT, lthr INT>>",
    "route_files": "route_id BIGINT, athlete_id BIGINT, file_name STRING, gpx STRING",
    "route_requests": """request_id BIGINT, route_id BIGINT, athlete_id BIGINT, requested_at TIMESTAMP, hour_of_day INT,
        avg_temperature INT, watts INT, kilos INT, atl INT, ctl INT, reversed BOOLEAN""",
    "saved_models": f"athlete_id BIGINT, {MODEL_SCHEMA}",
    "model_metrics": """athlete_id BIGINT, model STRING, r2_score_mean DOUBLE, r2_score_std DOUBLE, mse_mean DOUBLE,
        mse_std DOUBLE, mae_mean DOUBLE, mae_std DOUBLE, trained_at TIMESTAMP""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``, either a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).fieldNames()


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a table with its declared schema. Missing columns are null, or raise if in ``required_columns``."""
    path = table_path(data_dir, table_name)
    if required_columns:
        require_columns(spark.read.parquet(path), required_columns, table_name)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table_or_empty(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Like ``read_table``, but log a warning and return an empty DataFrame if the table does not exist."""
    if files.exists(spark, table_path(data_dir, table_name)):
        return read_table(spark, data_dir, table_name, required_columns)
    log.warning("There is no table %s in %s.", table_name, data_dir)
    return create_small_df(spark, [], SCHEMAS[table_name])
