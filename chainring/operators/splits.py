"""Deterministic dataset splits of exact size.

Rows are ordered by a seeded hash of their key. Unlike ``randomSplit``, the result is independent of
row order and partitioning, and is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainring.functions.numeric import ceil_div, floor_div
from chainring.operators.ranking import number_rows

SEED = 42
NUM_FOLDS = 5
TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Hold out 1/5 for testing and 1/8 of the remainder (10% overall) for validation. Both sizes are rounded up.
_TEST_ONE_IN = 5
_VALIDATE_ONE_IN = 8


def assign_splits_and_folds(
    df: DataFrame, keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add an 80/20 train/test ``split`` and a shuffled ``fold`` assigned across all rows."""
    position = F.col("_place")
    return number_rows(
        df, [F.xxhash64(F.lit(seed), *keys), *keys], name="_place"
    ).select(
        *df.columns,
        F.when(position < ceil_div("n_places", _TEST_ONE_IN), TEST)
        .otherwise(TRAIN)
        .alias("split"),
        (position % NUM_FOLDS).cast("int").alias("fold"),
    )


def assign_consecutive_folds(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``fold`` as contiguous blocks sorted by ``order_by``. The first folds get one extra row if needed."""
    position = F.col("_place")
    fold_size = floor_div("n_places", NUM_FOLDS)
    n_larger_folds = F.col("n_places") % NUM_FOLDS
    in_larger_fold = position < n_larger_folds * (fold_size + 1)
    fold = F.when(in_larger_fold, floor_div(position, fold_size + 1)).otherwise(
        floor_div(position - n_larger_folds, fold_size)
    )
    return number_rows(df, order_by, within, name="_place").select(
        *df.columns, fold.cast("int").alias("fold")
    )


@dataclass(frozen=True)
class GroupSplit:
    """A 70/10/20 train/validation/test split by group. ``rule`` thresholds the key's hash, so no join is needed."""

    rule: Column
    sizes: dict[str, int]

    @classmethod
    def of(cls, groups_df: DataFrame, key: str, seed: int = SEED) -> GroupSplit:
        """Split ``groups_df``, which must have one row per BIGINT ``key``. Such keys have no hash collisions."""
        key_hash = F.xxhash64(F.lit(seed), key)
        position = F.col("place")
        n_test = ceil_div("n_places", _TEST_ONE_IN)
        n_held_out = n_test + ceil_div(F.col("n_places") - n_test, _VALIDATE_ONE_IN)
        split = (
            F.when(position < n_test, TEST)
            .when(position < n_held_out, VALIDATION)
            .otherwise(TRAIN)
        )
        grouped_by_split = number_rows(
            groups_df.select(key_hash.alias("draw")), ["draw"]
        ).groupBy(split.alias("split"))
        sizes = dict.fromkeys(SPLITS, 0)
        max_hashes = dict.fromkeys(SPLITS)
        for name, size, max_hash in grouped_by_split.agg(
            F.count("*"), F.max("draw")
        ).collect():
            sizes[name], max_hashes[name] = size, max_hash
        rule = (
            F.when(key_hash <= max_hashes[TEST], TEST)
            .when(key_hash <= max_hashes[VALIDATION], VALIDATION)
            .otherwise(TRAIN)
        )
        return cls(rule, sizes)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` of each row's group."""
        return df.withColumn("split", self.rule)


def filter_by_split(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows assigned to any of the given splits."""
    return df.filter(F.col("split").isin(*splits))
