"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainring.workspace import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# These tables are mostly high-cardinality ids and hashes, so Parquet would build a dictionary only to discard it.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that survives executor loss, and read it back.

    Upstream shuffle files are cleaned up as soon as the table is written.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**_WRITE_OPTIONS).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
