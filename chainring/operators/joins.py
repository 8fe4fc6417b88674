"""Join helpers for key sets of data-dependent size, including conditional broadcasts and salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainring.functions.columns import ColumnOrName
from chainring.workspace import checkpoint

MAX_BROADCAST_KEYS = 1_000_000
N_SALT_BUCKETS = 256


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and count a DataFrame, and add a broadcast hint if it is small enough.

    Rows should be narrow (a few numeric columns). Broadcasting avoids shuffling the much larger side
    of the join. Without it, both sides are shuffled as usual.
    """
    checkpointed_df = checkpoint(df)
    return with_broadcast_hint(checkpointed_df, checkpointed_df.count())


@dataclass(frozen=True)
class KeySet:
    """Distinct join keys for filtering a larger table. Small key sets are broadcast.

    ``in_range`` checks that a row's id is between the minimum and maximum id in the set. Ids mostly
    increase over time, so this predicate can skip a table's older files using Parquet statistics.
    """

    keys: DataFrame
    in_range: Column

    @classmethod
    def of(cls, df: DataFrame, id_column: ColumnOrName, *other_columns: str) -> KeySet:
        """Build a key set from an integer id column and any additional key columns."""
        keys_df = checkpoint(df.select(id_column, *other_columns).distinct())
        id_name = keys_df.columns[0]
        n_keys, min_id, max_id = keys_df.agg(
            F.count("*"), F.min(id_name), F.max(id_name)
        ).first()
        return cls(
            with_broadcast_hint(keys_df, n_keys), F.col(id_name).between(min_id, max_id)
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return df.filter(self.in_range).join(self.keys, self.keys.columns, "left_semi")

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return df.join(self.keys, self.keys.columns, "left_anti")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows with a match in ``lookup_df``, whose keys must be unique."""
    joined_df = df.join(
        lookup_df.select(*join_keys, F.lit(True).alias(flag_col)),
        list(join_keys),
        "left",
    )
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))


def aggregate_skewed_join(
    joined_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a join by columns that include the join keys, while still letting Spark split skewed partitions.

    Grouping by a single struct keeps the aggregation from reusing the join's partitioning. The extra
    shuffle moves only the partial aggregates.
    """
    return (
        joined_df.groupBy(F.struct(*keys).alias("_key"))
        .agg(*agg_exprs)
        .select("_key.*", "*")
        .drop("_key")
    )


def compute_salt(*columns: ColumnOrName) -> Column:
    """Hash the columns into one of ``N_SALT_BUCKETS`` buckets. The salt is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(N_SALT_BUCKETS))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that has few rows per key.

    Each key's rows are distributed by ``salt``, and lookup rows are replicated only for the salts that
    occur with their key. ``skewed_df`` is read twice, so it should be materialized or cheap to compute.
    """
    salted_df = skewed_df.withColumn("_salt", salt)
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_broadcast_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is at most ``MAX_BROADCAST_KEYS``."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_KEYS else df
