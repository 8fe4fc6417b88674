"""Spark session setup and concurrent execution of actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from chainring.sources import files

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batches, loads and epochs repeat the same query plans, so cache more generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Compressed samples expand about 8x in memory. Once the partition cap is reached, sorts spill to disk instead.
_INPUT_BYTES_PER_PARTITION = 32 * 2**20
_MAX_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on these settings, including the time zone."""
    builder = SparkSession.builder.appName("chainring").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_path: str) -> None:
    """Scale up the initial shuffle partition count for the input size, unless it is already configured.

    Adaptive query execution coalesces the partitions for stages that need fewer.
    """
    if spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) is None:
        num_partitions = min(
            files.get_size_bytes(spark, input_path) // _INPUT_BYTES_PER_PARTITION,
            _MAX_PARTITIONS,
        )
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, num_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one can start while another's last tasks finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
