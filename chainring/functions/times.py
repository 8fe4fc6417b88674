"""Date and timestamp functions, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainring.functions.columns import ColumnOrName, as_column
from chainring.functions.numeric import floor_div

_SECONDS_PER_DAY = 86_400
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(floor_div(F.unix_seconds(timestamp), 3600), F.lit(24)).cast("int")


def floor_timestamp(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(timestamp), seconds) * seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` format, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_strict_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in exact ``yyyy-MM-ddTHH:mm:ss`` format as UTC, returning null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with optional seconds, fraction and offset (default UTC). Return null if invalid."""
    text = F.regexp_replace(text, r"^(.{10}[T ]\d\d:\d\d)(?![:.\d])", "$1:00")
    local_pattern = rf"^{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d+)?"
    zoned_text = F.when(
        text.rlike(rf"{local_pattern}{_TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{local_pattern}\z"), F.concat(text, F.lit("Z")))
    return zoned_text.try_cast("timestamp")
