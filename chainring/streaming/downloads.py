"""Ingest downloaded files into the input tables of a data directory.

The fetcher uses one directory per athlete and saves each raw response under a new file name::

    <athlete id>/wellness/*.json               an array of daily wellness records
    <athlete id>/activities/*.json             an array of activities
    <athlete id>/events/*.json                 an array of planned workouts
    <athlete id>/fit/<activity id>.fit         a FIT recording
    <athlete id>/cache/<activity id>.json      a previously decoded recording, as column-oriented JSON

A file's modification time is used as its fetch time, and empty files are ignored. Spark's file
sink appends each file's rows exactly once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import all_of
from chainring.jobs import job
from chainring.operators.frames import create_small_df
from chainring.session import run_concurrently
from chainring.sources import files
from chainring.sources.tables import SCHEMAS, column_names, table_path
from chainring.streaming.runner import read_file_stream

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def _explode_entries(saved: DataFrame, entry_schema: str) -> DataFrame:
    """Explode each file's JSON array to one row per entry. A file with no parseable array yields one row of nulls."""
    entries = F.from_json("text", f"ARRAY<STRUCT<{entry_schema}>>")
    non_empty_df = saved.filter(~F.json_array_length("text").eqNullSafe(0))
    return non_empty_df.select(
        "path", "athlete_id", "fetched_at", F.inline_outer(entries)
    )


def _extract_id(column_name: str) -> Column:
    """Extract a numeric ID, ignoring an optional letter prefix and file extension."""
    return F.regexp_extract(
        column_name, r"^[A-Za-z]*(\d+)(\.[A-Za-z]+)?\z", 1
    ).try_cast("bigint")


def _parse_wellness_days(saved: DataFrame) -> DataFrame:
    entry_schema = "id STRING, ctl DOUBLE, atl DOUBLE, weight DOUBLE, sportInfo ARRAY<STRUCT<type STRING, eftp DOUBLE>>"
    return _explode_entries(saved, entry_schema).withColumnsRenamed(
        {"id": "date_text", "sportInfo": "sport_info"}
    )


def _parse_activities(saved: DataFrame) -> DataFrame:
    activities = _explode_entries(
        saved, "id STRING, start_date_local STRING, type STRING, name STRING"
    )
    return activities.withColumn("activity_id", _extract_id("id")).withColumnsRenamed(
        {"type": "sport", "name": "title"}
    )


def _parse_workouts(saved: DataFrame) -> DataFrame:
    workouts = _explode_entries(
        saved, "id STRING, paired_activity_id STRING, start_date_local STRING"
    )
    return workouts.withColumns(
        {
            "workout_id": _extract_id("id"),
            "paired_activity_id": _extract_id("paired_activity_id"),
        }
    )


def _prepare_fit_files(saved: DataFrame) -> DataFrame:
    return saved.withColumn("activity_id", _extract_id("file_name"))


def _prepare_documents(saved: DataFrame) -> DataFrame:
    return _prepare_fit_files(saved).withColumnsRenamed(
        {"text": "body", "fetched_at": "saved_at"}
    )


# Maps each table to (glob pattern within an athlete's directory, parser function, required ID column).
_TABLES = {
    "wellness_days": ("wellness/*.json", _parse_wellness_days, "date_text"),
    "activity_feed": ("activities/*.json", _parse_activities, "activity_id"),
    "planned_workouts": ("events/*.json", _parse_workouts, "workout_id"),
    "fit_files": ("fit/*.fit", _prepare_fit_files, "activity_id"),
    "activity_blobs": ("cache/*.json", _prepare_documents, "activity_id"),
}


@job
def land_downloads(spark: SparkSession, downloads_dir: str, data_dir: str) -> DataFrame:
    """Ingest new downloads into the input tables and return cumulative row and reject counts per table.

    For each entry missing its ID or athlete ID, the source file path is written to ``data_dir/quarantine/<table>``.
    """
    tables_with_files = [
        name
        for name in _TABLES
        if files.glob_exists(spark, f"{downloads_dir}/*/{_TABLES[name][0]}")
    ]
    if not tables_with_files:
        raise FileNotFoundError(f"There are no fetched files in {downloads_dir}.")
    counts = run_concurrently(
        spark,
        *(
            partial(_ingest_table, spark, downloads_dir, data_dir, name)
            for name in tables_with_files
        ),
    )
    return create_small_df(
        spark, counts, "table_name STRING, n_rows BIGINT, n_rejected BIGINT"
    )


def _ingest_table(
    spark: SparkSession, downloads_dir: str, data_dir: str, name: str
) -> dict[str, str | int]:
    pattern, parse_files, id_col = _TABLES[name]
    path_parts = F.split("path", "/")
    raw_df = read_file_stream(
        spark, "binaryFile", _FILE_SCHEMA, f"{downloads_dir}/*/{pattern}"
    ).withColumns(
        {
            "athlete_id": F.element_at(path_parts, -3).try_cast("bigint"),
            "file_name": F.element_at(path_parts, -1),
            "fetched_at": F.col("modificationTime"),
            "text": F.col("content").cast("string"),
        }
    )
    parsed_df = parse_files(raw_df)
    has_ids = all_of(map(F.isnotnull, ("athlete_id", id_col)))
    valid_df = parsed_df.filter(has_ids).select(*column_names(SCHEMAS[name]))
    rejected_df = parsed_df.filter(~has_ids).select("path")
    checkpoint_dir = f"{data_dir}/stream_checkpoints/{name}"
    return {
        "table_name": name,
        "n_rows": _append(
            valid_df, table_path(data_dir, name), f"{checkpoint_dir}/kept"
        ),
        "n_rejected": _append(
            rejected_df, f"{data_dir}/quarantine/{name}", f"{checkpoint_dir}/rejected"
        ),
    }


def _append(stream: DataFrame, path: str, checkpoint_path: str) -> int:
    """Append the rows that arrived since the last run and return the table's total row count."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    )
    writer.start(path, format="parquet").awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path).count()
