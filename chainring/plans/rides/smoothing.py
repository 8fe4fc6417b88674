"""Gap filling and smoothing for sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import count_true
from chainring.jobs import job
from chainring.operators.fills import carry_over_gaps, interpolate_gaps
from chainring.plans.rides.samples import SAMPLE_KEY, read_samples, build_ride_series
from chainring.sources.tables import READING_COLUMNS

# (column, window size) pairs, with the size in rows or seconds.
_SMOOTHING_WINDOWS = (("power", 5), ("grade", 5), ("grade", 30))


@job
def sample_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing readings, backfill leading nulls, and count the filled values per sample."""
    n_non_null = count_true(map(F.isnotnull, READING_COLUMNS))
    rides = build_ride_series(
        read_samples(spark, data_dir, READING_COLUMNS)
    ).with_columns(n_measured=n_non_null)
    n_filled = n_non_null - F.col("n_measured")
    return carry_over_gaps(rides, READING_COLUMNS).rows.select(
        *SAMPLE_KEY, *READING_COLUMNS, n_filled.alias("n_filled")
    )


@job
def sample_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing readings by linear interpolation, leaving leading nulls unfilled."""
    rides = build_ride_series(read_samples(spark, data_dir, READING_COLUMNS))
    return interpolate_gaps(rides, READING_COLUMNS, fill_start=False).rows.select(
        *SAMPLE_KEY, *READING_COLUMNS
    )


@job
def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of power and grade over row windows, plus time windows for devices not sampling at 1 Hz."""
    row_windows = {
        f"{name}_{size}_rows": (name, size) for name, size in _SMOOTHING_WINDOWS
    }
    time_windows = {
        f"{name}_{size}_seconds": (name, size) for name, size in _SMOOTHING_WINDOWS
    }
    rides = build_ride_series(read_samples(spark, data_dir, ["power", "grade"]))
    smoothed = rides.with_row_means(**row_windows).with_time_means("ts", **time_windows)
    return smoothed.rows.select(*SAMPLE_KEY, *row_windows, *time_windows)
