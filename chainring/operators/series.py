"""Window functions over ordered series of any length.

A window partitioned by key sends an entire series to one task, so only light keys are computed that
way, with all windows sharing one shuffle and one sort. A heavy (skewed) key's series is numbered by
a range sort and split into equal-sized chunks. Bounded lookback windows use copies of the previous
chunk's trailing rows. Unbounded windows are computed per chunk and combined with a summary table
that has one row per chunk. Both paths produce the same values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chainring.functions.columns import alias_columns, sum_of
from chainring.functions.numeric import floor_div, or_zero
from chainring.operators.ranking import number_rows
from chainring.operators.scans import Scan
from chainring.operators.skew import SkewSplit, Step, get_max_rows_per_key

# Chunks are smaller than a task's capacity by this factor, so hash partitioning distributes them evenly.
_PIECES_PER_TASK = 8
# Spark recomputes a sliding frame for every row. Longer frames are computed from two running sums instead.
_MAX_SLIDING_SECONDS = 30
_MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True, kw_only=True)
class Series(SkewSplit):
    """One ordered series per key. The ``place`` column holds each row's zero-based position in its series."""

    order: tuple[str, ...]

    @classmethod
    def of(cls, skew_split: SkewSplit, order_by: Sequence[str]) -> Series:
        """Build a series ordered by the non-null ``order_by`` columns, deduplicating on them within each key."""
        series = cls(**vars(skew_split.distinct(order_by)), order=tuple(order_by))
        position = F.row_number().over(series._in_order).cast("long") - 1
        return series.transform(
            lambda light_df: light_df.withColumn("place", position),
            lambda heavy_df: series._cut_into_pieces(heavy_df, order_by),
        )

    def per_key(self, transform_fn: Step) -> DataFrame:
        """Apply a transformation as in ``SkewSplit.per_key``, dropping the internal chunk id first."""
        return super().per_key(lambda df: transform_fn(df.drop("_piece")))

    def with_changes(self, **columns: str) -> Series:
        """Add each column's difference from the previous row: null on the first row or if either value is null."""

        def build_diffs(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.col(column) - F.lag(column).over(window)
                for name, column in columns.items()
            }

        return self._look_back(build_diffs, reach=1)

    def with_earlier(self, **lookbacks: tuple[str, int]) -> Series:
        """For each ``(column, n)``, add an array of the non-null values in the preceding n rows, oldest first."""

        def collect_preceding(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.collect_list(column).over(window.rowsBetween(-n, -1))
                for name, (column, n) in lookbacks.items()
            }

        return self._look_back(
            collect_preceding, reach=max(n for _, n in lookbacks.values())
        )

    def with_row_means(self, **means: tuple[str, int]) -> Series:
        """For each ``(column, n)``, add a rolling mean over the n rows ending at the current row, ignoring nulls."""

        def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.avg(column).over(window.rowsBetween(1 - n, 0))
                for name, (column, n) in means.items()
            }

        return self._look_back(
            build_rolling_means, reach=max(n for _, n in means.values()) - 1
        )

    def with_time_means(self, time_col: str, **means: tuple[str, int]) -> Series:
        """For each ``(column, seconds)``, add a rolling mean over ``(t - seconds, t]``, where t is the row's time."""
        time_window = Window.partitionBy(self.key).orderBy("_micros")
        sliding_means = {
            name: F.avg(column).over(
                time_window.rangeBetween(1 - seconds * _MICROS_PER_SECOND, 0)
            )
            for name, (column, seconds) in means.items()
            if seconds <= _MAX_SLIDING_SECONDS
        }

        def add_means_by_row(light_df: DataFrame) -> DataFrame:
            light_df = light_df.withColumns(sliding_means)
            for name, (column, seconds) in means.items():
                if name not in sliding_means:
                    light_df = self._with_span_mean(
                        light_df,
                        name,
                        F.col(column),
                        F.isnotnull(column).cast("int"),
                        seconds,
                    )
            return light_df

        def add_means_by_timestamp(heavy_df: DataFrame) -> DataFrame:
            return heavy_df.join(
                self._means_by_instant(heavy_df, means), [self.key, "_piece", "_micros"]
            )

        return (
            self.with_columns(_micros=F.unix_micros(time_col))
            .transform(add_means_by_row, add_means_by_timestamp)
            .drop("_micros")
        )

    def with_scans(self, **scans: Scan) -> Series:
        """Add unbounded window columns, such as running sums and nearest non-null values."""
        window = self._in_order
        window_exprs = {name: scan.over(window) for name, scan in scans.items()}
        return self.transform(
            lambda light_df: light_df.withColumns(window_exprs),
            lambda heavy_df: self._scan_pieces(heavy_df, scans),
        )

    @property
    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(*self.order)

    @property
    def _within_piece(self) -> WindowSpec:
        return Window.partitionBy(self.key, "_piece").orderBy("place")

    @property
    def _piece_rows(self) -> int:
        """Rows per chunk. For very large inputs, grows as the square root of the heavy row count to limit chunk count."""
        default_size = math.ceil(
            get_max_rows_per_key(self.light.sparkSession) / _PIECES_PER_TASK
        )
        return max(default_size, math.isqrt(self.heavy_keys.n_rows))

    def _cut_into_pieces(
        self, heavy_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        numbered_df = number_rows(heavy_df, order_by, within=[self.key]).drop(
            "n_places"
        )
        return numbered_df.withColumn("_piece", floor_div("place", self._piece_rows))

    def _by_piece(self, heavy_df: DataFrame) -> DataFrame:
        """Repartition by chunk. The explicit partition count prevents AQE from coalescing the partitions."""
        n_partitions = math.ceil(
            self.heavy_keys.n_rows / self._piece_rows / _PIECES_PER_TASK
        )
        return heavy_df.repartition(
            max(n_partitions, heavy_df.sparkSession.sparkContext.defaultParallelism),
            self.key,
            "_piece",
        )

    def _look_back(
        self, columns: Callable[[WindowSpec], dict[str, Column]], reach: int
    ) -> Series:
        """Add window columns that depend on at most ``reach`` preceding rows."""

        def compute_by_chunk(heavy_df: DataFrame) -> DataFrame:
            overlapping_df = heavy_df.withColumn(
                "_piece", F.explode(get_overlapping_chunk_ids(self._piece_rows, reach))
            )
            is_original_row = F.col("_piece") == floor_div("place", self._piece_rows)
            return (
                self._by_piece(overlapping_df)
                .withColumns(columns(self._within_piece))
                .filter(is_original_row)
            )

        return self.transform(
            lambda light_df: light_df.withColumns(columns(self._in_order)),
            compute_by_chunk,
        )

    def _scan_pieces(self, heavy_df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        chunk_window = self._within_piece
        summary_window = Window.partitionBy(self.key).orderBy("_piece")
        local_exprs = {}
        summary_exprs = {}
        carry_exprs = {}
        final_exprs = {}
        for name, scan in scans.items():
            carry_col = f"_carried_{name}"
            local_exprs[name] = scan.over(chunk_window)
            summary_exprs[carry_col] = scan.summary()
            carry_exprs[carry_col] = scan.carried(carry_col, summary_window)
            final_exprs[name] = scan.completed(F.col(name), F.col(carry_col))
        carry_df = (
            heavy_df.groupBy(self.key, "_piece")
            .agg(*alias_columns(summary_exprs))
            .withColumns(carry_exprs)
        )
        scanned_df = self._by_piece(heavy_df).withColumns(local_exprs)
        return (
            scanned_df.join(carry_df, [self.key, "_piece"], "left")
            .withColumns(final_exprs)
            .drop(*carry_exprs)
        )

    def _means_by_instant(
        self, heavy_df: DataFrame, means: Mapping[str, tuple[str, int]]
    ) -> DataFrame:
        """Compute rolling means per timestamp, replicated to each chunk it spans (many, if a clock is stuck)."""
        sums = {
            name: F.struct(F.sum(column).alias("total"), F.count(column).alias("n"))
            for name, (column, _) in means.items()
        }
        chunk_ids = F.sequence(F.min("_piece"), F.max("_piece")).alias("_pieces")
        timestamps_df = heavy_df.groupBy(self.key, "_micros").agg(
            *alias_columns(sums), chunk_ids
        )
        for name, (_, seconds) in means.items():
            timestamps_df = self._with_span_mean(
                timestamps_df, name, F.col(name).total, F.col(name).n, seconds
            )
        return timestamps_df.withColumn("_piece", F.explode("_pieces")).drop("_pieces")

    def _with_span_mean(
        self, df: DataFrame, name: str, total: Column, count: Column, seconds: int
    ) -> DataFrame:
        """Add ``sum(total) / sum(count)`` over the trailing window of ``seconds`` that ends at each row.

        Time is bucketed by the window length, so a window is a prefix of the row's bucket plus a suffix of
        the previous one. Nothing is subtracted, so a huge outlier cannot cause precision loss outside its window.
        """
        window_micros = seconds * _MICROS_PER_SECOND
        bucket_offset = F.col("_slots_ahead")
        time_in_bucket = F.pmod("_micros", F.lit(window_micros))
        bucket_window = Window.partitionBy(self.key, "_slot")
        windows_by_offset = {
            0: bucket_window.orderBy(time_in_bucket),
            1: bucket_window.orderBy(-time_in_bucket).rangeBetween(
                Window.unboundedPreceding, -1
            ),
        }

        def sum_over_window(value: Column) -> Column:
            partial_sums = (
                F.sum(F.when(bucket_offset == offset, value)).over(window)
                for offset, window in windows_by_offset.items()
            )
            return sum_of(map(or_zero, partial_sums))

        replicated_df = df.withColumn(
            "_slots_ahead", F.explode(F.lit(list(windows_by_offset)))
        )
        replicated_df = replicated_df.withColumn(
            "_slot", floor_div("_micros", window_micros) + bucket_offset
        )
        mean_df = replicated_df.withColumn(
            name, F.try_divide(sum_over_window(total), sum_over_window(count))
        )
        return mean_df.filter(bucket_offset == 0).drop("_slots_ahead", "_slot")


def get_overlapping_chunk_ids(chunk_size: int, reach: int) -> Column:
    """Return the ids of the chunk containing ``place`` and of any chunks starting within ``reach`` rows after it."""
    position = F.col("place")
    return F.sequence(
        floor_div(position, chunk_size), floor_div(position + reach, chunk_size)
    )
