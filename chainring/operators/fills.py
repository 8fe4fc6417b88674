"""Null filling for ordered series. Each column is filled independently within each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from chainring.operators.scans import (
    PreviousNonNull,
    FirstNonNull,
    NextNonNull,
    position_if_not_null,
)
from chainring.operators.series import Series


def carry_over_gaps(series: Series, columns: Sequence[str]) -> Series:
    """Forward-fill nulls, and backfill leading nulls with the first non-null value."""
    scans, fill_exprs = {}, {}
    for name in columns:
        fallback_scans = {
            f"_before_{name}": PreviousNonNull(name),
            f"_first_{name}": FirstNonNull(name),
        }
        scans |= fallback_scans
        fill_exprs[name] = F.coalesce(name, *fallback_scans)
    return series.with_scans(**scans).with_columns(**fill_exprs).drop(*scans)


def interpolate_gaps(
    series: Series, columns: Sequence[str], fill_start: bool = True
) -> Series:
    """Fill nulls by linear interpolation on row position.

    Trailing nulls are forward-filled. Leading nulls are backfilled if ``fill_start`` is true.
    """
    non_null_positions = {
        f"_place_{name}": position_if_not_null(name) for name in columns
    }
    scans, fill_exprs = {}, {}
    for name, position_col in zip(columns, non_null_positions, strict=True):
        neighbour_scans = {
            f"_before_{name}": PreviousNonNull(name),
            f"_after_{name}": NextNonNull(name),
            f"_left_{name}": PreviousNonNull(position_col),
            f"_right_{name}": NextNonNull(position_col),
        }
        scans |= neighbour_scans
        prev_value, next_value, prev_pos, next_pos = map(F.col, neighbour_scans)
        interpolated = prev_value + (next_value - prev_value) * (
            F.col("place") - prev_pos
        ) / (next_pos - prev_pos)
        fill_exprs[name] = F.coalesce(
            name, interpolated, prev_value, next_value if fill_start else F.lit(None)
        )
    return (
        series.with_columns(**non_null_positions)
        .with_scans(**scans)
        .with_columns(**fill_exprs)
        .drop(*non_null_positions, *scans)
    )
