"""Tree reduction of per-task NumPy results, so that no single process receives the output of every task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainring.workspace import ship_package

# Approximate maximum number of upstream tasks that feed one merge task or the final collect.
FAN_IN = 32

type Batches = Iterator[pa.RecordBatch]


def arrow_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def numpy_to_list_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array, with one level of list nesting per axis after the first."""
    list_array = pa.array(values.ravel())
    for size in reversed(values.shape[1:]):
        list_array = pa.ListArray.from_arrays(
            np.arange(0, len(list_array) + 1, size, dtype=np.int32), list_array
        )
    return list_array


def tree_reduce(
    partials_df: DataFrame, n_tasks: int, merge_fn: Callable[[Batches], Batches]
) -> pa.Table:
    """Merge the partial results of ``n_tasks`` tasks level by level, and collect the final level.

    All output of a task goes to the same merge task. A retried task may batch its rows
    differently, so round-robin partitioning could double-count some rows.
    """
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        repartitioned_df = (
            partials_df.withColumn("_task", F.spark_partition_id())
            .repartition(n_tasks, "_task")
            .drop("_task")
        )
        partials_df = repartitioned_df.mapInArrow(merge_fn, partials_df.schema)
    return partials_df.toArrow()


def sum_over_partitions(
    df: DataFrame, partial_sum: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum the equal-length vectors that ``partial_sum`` computes for each partition of a materialized ``df``."""

    def sum_partition(batches: Batches) -> Batches:
        yield pa.record_batch(
            {"vector": numpy_to_list_array(partial_sum(batches)[None])}
        )

    def merge_sums(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "vector": numpy_to_list_array(
                        arrow_to_matrix(batch["vector"]).sum(axis=0, keepdims=True)
                    )
                }
            )

    ship_package(df.sparkSession)
    sums = tree_reduce(
        df.mapInArrow(sum_partition, "vector ARRAY<DOUBLE>"),
        df.rdd.getNumPartitions(),
        merge_sums,
    )
    return arrow_to_matrix(sums["vector"].combine_chunks()).sum(axis=0)
