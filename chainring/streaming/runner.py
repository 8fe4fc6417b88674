"""Helpers for reading tables as streams and processing them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainring.sources import files
from chainring.sources.tables import SCHEMAS, table_path

# Maximum number of files per micro-batch.
FILES_PER_BATCH_SETTING = "spark.chainring.stream.filesPerBatch"
# Trigger interval, such as "1 minute". If unset, a job processes the available files and returns.
INTERVAL_SETTING = "spark.chainring.stream.interval"


def read_file_stream(
    spark: SparkSession, file_format: str, schema: str, path: str
) -> DataFrame:
    """Read a directory or glob pattern as a file stream with an explicit schema."""
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, "10000")
    # By default Spark skips files over a week older than the newest one, which could drop backfilled files.
    return spark.readStream.load(
        path,
        file_format,
        schema,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``data_dir`` as a Parquet file stream."""
    path = table_path(data_dir, name)
    # The file source accepts only directories and globs, so convert a single file's path to a glob.
    source = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    return read_file_stream(spark, "parquet", SCHEMAS[name], source)


def run_stream(
    stream: DataFrame, out: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call ``process_batch`` with each micro-batch and its label, resuming from the checkpoint in ``out``."""
    interval = stream.sparkSession.conf.get(INTERVAL_SETTING, None)
    writer = stream.writeStream.option("checkpointLocation", f"{out}/stream_checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(
        lambda batch, batch_id: process_batch(batch, f"batch-{batch_id}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
