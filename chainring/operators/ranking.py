"""Exact row numbers and order statistics without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainring.functions.columns import ColumnOrName, any_of
from chainring.operators.frames import create_small_df
from chainring.operators.joins import broadcast_if_small
from chainring.workspace import checkpoint


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add a zero-based row number as ``name`` and the row count as ``n_places``.

    Both are computed per group of the ``within`` columns, which must be non-null. ``order_by`` must
    have no ties. Range partitioning distributes a skewed group across tasks; each task numbers its
    rows locally and is offset by the sizes of the preceding partitions. The checkpoint fixes the
    sampled partition boundaries so that a retried task sees the same rows.
    """
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    sorted_df = checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats_df = sorted_df.groupBy(*within, "_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    offsets_df = (
        _compute_group_offsets(partition_stats_df, within)
        if within
        else _compute_global_offsets(partition_stats_df)
    )
    position = F.col("_id") + F.col("_shift")
    return sorted_df.join(offsets_df, [*within, "_range"]).select(
        *df.columns, position.alias(name), "n_places"
    )


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    id_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute one quantile column per probability for each group, linearly interpolated at ``(n - 1) * probability``.

    ``id_cols`` identify each row and break ties, so a very frequent value can span several tasks.
    """
    non_null_df = df.filter(F.isnotnull(value_col)).select(
        group_col, value_col, F.xxhash64(*id_cols).alias("_tie")
    )
    numbered_df = number_rows(non_null_df, [value_col, "_tie"], within=[group_col])
    position = F.col("place")
    target_positions = {
        name: (F.col("n_places") - 1) * probability
        for name, probability in probabilities.items()
    }
    quantiles = []
    for name, target in target_positions.items():
        lower, upper = (
            F.max(F.when(position == round_fn(target), F.col(value_col)))
            for round_fn in (F.floor, F.ceil)
        )
        quantiles.append(
            (lower + (upper - lower) * F.max(target - F.floor(target))).alias(name)
        )
    is_near_target = any_of(
        F.abs(position - target) < 1 for target in target_positions.values()
    )
    return numbered_df.filter(is_near_target).groupBy(group_col).agg(*quantiles)


def _compute_group_offsets(
    partition_stats_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*within)
    rows_before = F.sum("size").over(window.orderBy("_range")) - F.col("size")
    offsets_df = partition_stats_df.withColumns(
        {
            "_shift": rows_before - F.col("first_id"),
            "n_places": F.sum("size").over(window),
        }
    )
    return broadcast_if_small(offsets_df.drop("size", "first_id"))


def _compute_global_offsets(partition_stats_df: DataFrame) -> DataFrame:
    """Compute ungrouped offsets. One row per shuffle partition is small enough to collect and broadcast."""
    partition_stats = sorted(partition_stats_df.collect())
    *rows_before, total = accumulate((row.size for row in partition_stats), initial=0)
    offsets = [
        {"_range": row["_range"], "_shift": start - row.first_id, "n_places": total}
        for row, start in zip(partition_stats, rows_before, strict=True)
    ]
    return F.broadcast(
        create_small_df(
            partition_stats_df.sparkSession,
            offsets,
            "_range INT, _shift BIGINT, n_places BIGINT",
        )
    )
