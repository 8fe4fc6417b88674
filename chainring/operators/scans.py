"""Unbounded window functions that can also be computed in chunks.

A long series is split into chunks, each scanned independently and aggregated to a summary. A scan
over the summaries gives each chunk a carry-in value, which is combined with its local results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from chainring.functions.numeric import or_zero


@dataclass(frozen=True)
class Scan(ABC):
    """A window function over one ``column`` with an unbounded frame."""

    column: str

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Compute each row's result within its partition of the ordered ``window``."""

    @abstractmethod
    def summary(self) -> Column:
        """Aggregate a chunk to the value that other chunks need. The ``place`` column is available."""

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        """Compute each chunk's carry-in value from the column of chunk summaries."""
        return type(self)(summary_col).over(window)

    def completed(self, local_result: Column, carry_in: Column) -> Column:
        """Combine a row's chunk-local result with the chunk's carry-in value."""
        return F.coalesce(local_result, carry_in)


class RunningSum(Scan):
    """The cumulative sum of a non-null column, including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self) -> Column:
        return F.sum(self.column)

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def completed(self, local_result: Column, carry_in: Column) -> Column:
        return or_zero(carry_in) + local_result


class PreviousNonNull(Scan):
    """The nearest non-null value before each row."""

    def over(self, window: WindowSpec) -> Column:
        return F.last(self.column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self) -> Column:
        return F.max_by(self.column, position_if_not_null(self.column))


class NextNonNull(Scan):
    """The nearest non-null value after each row."""

    def over(self, window: WindowSpec) -> Column:
        # Spark rescans an unbounded-following frame for every row. lead with IGNORE NULLS is linear, but SQL-only.
        return F.expr(f"lead(`{self.column}`) IGNORE NULLS").over(window)

    def summary(self) -> Column:
        return F.min_by(self.column, position_if_not_null(self.column))


class FirstNonNull(Scan):
    """The first non-null value of the whole series."""

    def over(self, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.first(self.column, ignorenulls=True).over(unbounded_window)

    def summary(self) -> Column:
        return F.min_by(self.column, position_if_not_null(self.column))

    def completed(self, local_result: Column, carry_in: Column) -> Column:
        return carry_in


class SeriesMax(Scan):
    """The maximum value of the whole series."""

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def summary(self) -> Column:
        return F.max(self.column)

    def completed(self, local_result: Column, carry_in: Column) -> Column:
        return carry_in


def position_if_not_null(column: str) -> Column:
    """Return the row's position (``place``) in its series, or null if ``column`` is null."""
    return F.when(F.isnotnull(column), F.col("place"))
