"""Display helpers for durations, speeds and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainring.functions.columns import ColumnOrName, as_column
from chainring.functions.numeric import floor_div


def format_hms(seconds: ColumnOrName) -> Column:
    """Format integer seconds as ``01:02:05``. Hours are floored and may be negative or exceed 24."""
    formatted = F.format_string(
        "%02d:%02d:%02d", *_split_hours_minutes(seconds), F.pmod(seconds, F.lit(60))
    )
    return F.when(F.isnotnull(seconds), formatted)


def format_hours_minutes(seconds: ColumnOrName) -> Column:
    """Format integer seconds as ``1h 5m``."""
    return F.when(
        F.isnotnull(seconds), F.format_string("%dh %dm", *_split_hours_minutes(seconds))
    )


def format_kilometers(meters: ColumnOrName) -> Column:
    """Format a distance in meters as ``12.34 km``, ``12.5 km`` or ``3.0 km``."""
    km_text = (as_column(meters) / 1000).try_cast("decimal(20, 2)").cast("string")
    return F.concat(F.regexp_replace(km_text, "0$", ""), F.lit(" km"))


def speed_kmh(meters: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the average speed in km/h, or null if ``seconds`` is 0."""
    return F.try_divide(meters, seconds) * 3.6


def _split_hours_minutes(seconds: ColumnOrName) -> tuple[Column, Column]:
    return floor_div(seconds, 3600), floor_div(F.pmod(seconds, F.lit(3600)), 60)
