"""Numeric helpers for sensor and upload data, where values may be missing, infinite or stored as strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainring.functions.columns import ColumnOrName, as_column, is_true

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity."""
    return is_true(F.abs(value) < math.inf)


def is_infinite(value: ColumnOrName) -> Column:
    """Return true for positive or negative infinity, otherwise false."""
    return F.abs(value).eqNullSafe(math.inf)


def is_missing(value: ColumnOrName) -> Column:
    """Return true for null and NaN, otherwise false."""
    return F.isnull(value) | F.isnan(value)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that it does not compare greater than other values."""
    return F.nanvl(value, F.lit(None))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def positive_part(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0.0))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a non-null value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def whole(value: ColumnOrName, data_type: str = "int") -> Column:
    """Truncate the value toward zero, returning null if it overflows ``data_type``."""
    return as_column(value).try_cast(data_type)


def parse_double(text: ColumnOrName) -> Column:
    """Strictly parse a decimal string as a double. A plain cast would also accept ``NaN`` or ``1d``."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide an integer by a positive integer, rounding toward negative infinity. Exact at any magnitude."""
    value, divisor = as_column(value), F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide an integer by a positive integer, rounding up."""
    return floor_div(as_column(value) + (divisor - 1), divisor)


def exact_long_sum(column: Column) -> Column:
    """Sum up to 2 ** 31 longs exactly. Summing the high and low 32 bits separately is cheaper than summing decimals."""
    high_sum = F.sum(F.shiftright(column, 32))
    low_sum = F.sum(column.bitwiseAND(2**32 - 1))
    return (high_sum.cast("decimal(20, 0)") * 2**32 + low_sum).cast("decimal(38, 0)")
