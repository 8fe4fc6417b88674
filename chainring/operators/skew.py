"""Per-key operations on skewed data.

Shuffling by key once and reusing that partitioning to deduplicate, join and aggregate is the cheapest
plan for a normal ride. A skewed key, such as a device that never stopped recording or a club's shared
account, stalls that plan. Adaptive query execution (AQE) does not help: it never splits a window, and
it splits a join only if no downstream operator relies on its partitioning. Rows are therefore counted
by key first, and heavy (skewed) keys take a separate path, which is left out of the plan if there are none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import all_of
from chainring.functions.numeric import or_zero
from chainring.operators.joins import with_broadcast_hint, compute_salt, salted_join
from chainring.workspace import checkpoint

# A key with more rows than this is heavy. The default is a little over a day at one sample per second.
MAX_KEY_ROWS_SETTING = "spark.chainring.maxRowsPerKey"
DEFAULT_MAX_KEY_ROWS = 100_000
# Target number of rows per task when sorting samples.
TASK_ROWS_SETTING = "spark.chainring.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

type Step = Callable[[DataFrame], DataFrame]


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single key to process in one task."""
    return int(spark.conf.get(MAX_KEY_ROWS_SETTING, str(DEFAULT_MAX_KEY_ROWS)))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count needed to sort ``n_rows`` rows, or None if the session default is enough.

    AQE sizes partitions by compressed bytes, which is a poor estimate of the cost of sorting samples.
    """
    required_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    default_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return required_partitions if required_partitions > default_partitions else None


@dataclass(frozen=True)
class SkewedKeys:
    """A materialized table of all heavy keys, with no size limit, plus the key count and their total row count."""

    keys: DataFrame
    n_keys: int
    n_rows: int

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the heavy keys, broadcasting them if there are few enough."""
        return df.join(
            with_broadcast_hint(self.keys, self.n_keys), self.keys.columns, how
        ).select(*df.columns)


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into ``light`` keys, which each fit in one task, and ``heavy`` (skewed) keys, if any."""

    key: str
    light: DataFrame
    heavy: DataFrame | None = None
    heavy_keys: SkewedKeys | None = None
    n_light_rows: int = 0
    n_tasks: int | None = None

    @property
    def rows(self) -> DataFrame:
        """The union of the light and heavy rows."""
        return self.per_key(lambda df: df)

    def per_key(self, transform_fn: Step) -> DataFrame:
        """Apply a per-key transformation, such as an aggregation by key, to both parts and union the results.

        Unlike ``transform_fn(self.rows)``, this preserves the partitioning of the light keys.
        """
        return (
            transform_fn(self.light)
            if self.heavy is None
            else transform_fn(self.light).unionByName(transform_fn(self.heavy))
        )

    def transform(self, light_fn: Step, heavy_fn: Step | None = None) -> Self:
        """Transform both parts. ``heavy_fn`` is an optional equivalent of ``light_fn`` that splits a key across tasks."""
        heavy_df = None if self.heavy is None else (heavy_fn or light_fn)(self.heavy)
        return replace(self, light=light_fn(self.light), heavy=heavy_df)

    def in_small_tasks(self) -> Self:
        """Repartition the light keys so that partition count, rather than partition size, scales with the data.

        Downstream windows, aggregations and inner or outer joins by key reuse this shuffle. Catalyst
        pushes a semi or anti join below it, which helps only if the other side is broadcast.
        """
        resized = replace(
            self,
            n_tasks=estimate_num_partitions(self.light.sparkSession, self.n_light_rows),
        )
        return replace(resized, light=resized.in_same_tasks(self.light))

    def in_same_tasks(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the light keys so that joining them does not override their partition count."""
        return df.repartition(self.n_tasks, self.key) if self.n_tasks else df

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns that depend only on the current row."""
        return self.transform(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> Self:
        """Drop columns from both parts."""
        return self.transform(lambda df: df.drop(*columns))

    def join(self, lookup_df: DataFrame, how: str = "inner") -> Self:
        """Join on the key to ``lookup_df``, which must have at most one narrow row per key.

        If there are few heavy keys, their lookup rows are broadcast to avoid shuffling the heavy rows.
        """

        def join_heavy(heavy_df: DataFrame) -> DataFrame:
            return heavy_df.join(
                with_broadcast_hint(
                    self.heavy_keys.join(lookup_df, "left_semi"), self.heavy_keys.n_keys
                ),
                self.key,
                how,
            )

        return self.transform(
            lambda light_df: light_df.join(
                self.in_same_tasks(lookup_df), self.key, how
            ),
            join_heavy,
        )

    def distinct(self, id_cols: Sequence[str]) -> Self:
        """Deduplicate rows on the key and the non-null ``id_cols``.

        Light keys are sorted and consecutive duplicates are dropped. This takes half the time of a
        hash aggregate, and downstream windows with the same ordering reuse the sort. Heavy keys are
        aggregated, which collapses large numbers of duplicates before the shuffle.
        """
        window = Window.partitionBy(self.key).orderBy(*id_cols)
        is_duplicate = all_of(
            F.lag(name).over(window).eqNullSafe(F.col(name)) for name in id_cols
        )
        return self.transform(
            lambda light_df: light_df.withColumn("_is_copy", is_duplicate)
            .filter(~F.col("_is_copy"))
            .drop("_is_copy"),
            lambda heavy_df: heavy_df.dropDuplicates([self.key, *id_cols]),
        )


def split_skewed_keys(
    df: DataFrame, key: str, census: DataFrame | None = None
) -> SkewSplit:
    """Split ``df`` into light and heavy keys. The key must be non-null.

    Heavy keys are detected by counting rows per key in ``census``, which defaults to ``df``. Pass the
    unfiltered source table of ``df`` so that the count reads only the key column.
    """
    return split_skewed_keys_by_counts(
        df, (df if census is None else census).groupBy(key).count()
    )


def split_skewed_keys_by_counts(df: DataFrame, counts_df: DataFrame) -> SkewSplit:
    """Split ``df`` like ``split_skewed_keys``, given a table of each key and its ``count``."""
    key, _ = counts_df.columns
    counts_df = checkpoint(counts_df)
    is_heavy = F.col("count") > get_max_rows_per_key(df.sparkSession)
    row_totals = (
        or_zero(F.sum(F.when(condition, F.col("count"))))
        for condition in (is_heavy, ~is_heavy)
    )
    n_heavy_keys, n_heavy_rows, n_light_rows = counts_df.agg(
        F.count_if(is_heavy), *row_totals
    ).first()
    if not n_heavy_keys:
        return SkewSplit(key, df, n_light_rows=n_light_rows)
    heavy_keys = SkewedKeys(
        counts_df.filter(is_heavy).select(key), n_heavy_keys, n_heavy_rows
    )
    return SkewSplit(
        key,
        heavy_keys.join(df, "left_anti"),
        heavy_keys.join(df, "left_semi"),
        heavy_keys,
        n_light_rows,
    )


def join_spread(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with a few rows of any width per key, salting rows whose first join key is heavy."""
    skew_split = split_skewed_keys(df, join_keys[0], census)
    return skew_split.transform(
        lambda light_df: light_df.join(lookup_df, list(join_keys), how),
        lambda heavy_df: salted_join(
            heavy_df, lookup_df, join_keys, compute_salt(*heavy_df.columns), how
        ),
    ).rows
