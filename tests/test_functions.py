"""Edge-case tests for scalar column functions."""

import datetime as dt
import math

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from chainring.functions import display, numeric, terrain, times
from tests.building import INF, NAN, parse_utc, make_df
from tests.comparing import column


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a function that evaluates an expression over the given values of column ``x``."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression: Column, data_type: str, values: list) -> list:
        df = make_df(spark, f"i INT, x {data_type}", list(enumerate(values)))
        return column(df.select("i", expression.alias("result")), "result", "i")

    return evaluate_expression


def test_slope_at_threshold_falls_in_lower_band(evaluate):
    thresholds = [-15.0, -1.0, 4.0, 8.0, 12.0, 20.0]
    just_above = [math.nextafter(threshold, INF) for threshold in thresholds]
    bands = ["dh_extreme", "dh", "green", "yellow", "orange", "red", "black"]
    assert (
        evaluate(terrain.classify_slope("x"), "DOUBLE", thresholds + just_above)
        == bands[:-1] + bands[1:]
    )


def test_slope_is_clamped_and_zero_for_zero_distance(evaluate):
    assert evaluate(
        terrain.slope_percent(F.lit(5.0), "x"), "DOUBLE", [0.0, 50.0, 1.0, -1.0]
    ) == [0, 10, 100, -100]


def test_great_circle_distance_wraps_at_antimeridian(evaluate):
    meters_per_degree = math.pi * terrain.EARTH_RADIUS_METERS / 180
    equator_distance = terrain.great_circle_meters(
        F.lit(0.0), F.lit(179.5), F.lit(0.0), "x"
    )
    distances = evaluate(equator_distance, "DOUBLE", [179.5, -179.5, -0.5, None])
    assert distances == [
        0,
        pytest.approx(meters_per_degree),
        pytest.approx(180 * meters_per_degree),
        None,
    ]


def test_nan_and_infinity_become_null(evaluate):
    assert evaluate(
        numeric.finite_or_null("x"), "DOUBLE", [0.0, -1e308, NAN, INF, -INF, None]
    ) == [0, -1e308, *[None] * 4]


def test_integer_cast_truncates_toward_zero(evaluate):
    assert evaluate(numeric.whole("x"), "DOUBLE", [1.9, -1.9, 3e9, NAN]) == [
        1,
        -1,
        None,
        None,
    ]


def test_floor_and_ceil_division_are_exact_for_bigints(evaluate):
    numbers = [7, -7, 6, 2**62 + 1, None]
    assert evaluate(numeric.floor_div("x", 3), "BIGINT", numbers) == [
        2,
        -3,
        2,
        (2**62 + 1) // 3,
        None,
    ]
    assert evaluate(numeric.ceil_div("x", 3), "BIGINT", numbers) == [
        3,
        -2,
        2,
        (2**62 + 3) // 3,
        None,
    ]


def test_parse_double_accepts_only_decimal_strings(evaluate):
    inputs = [
        "12",
        "-0.5",
        ".5",
        "1e3",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        " 1",
        "1\n",
        "n/a",
        "",
    ]
    assert evaluate(numeric.parse_double("x"), "STRING", inputs) == [
        12,
        -0.5,
        0.5,
        1000,
        *[None] * 8,
    ]


def test_parse_strict_date_rejects_malformed_and_invalid_dates(evaluate):
    inputs = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-01",
        " 2025-01-01",
        "2025-01-01T00",
        "0000-01-01",
        None,
    ]
    assert evaluate(times.parse_strict_date("x"), "STRING", inputs) == [
        dt.date(2024, 2, 29),
        *[None] * 6,
    ]


def test_parse_strict_timestamp_rejects_malformed_and_invalid_times(evaluate):
    inputs = [
        "2025-09-28T02:50:00",
        "2025-01-01T24:00:00",
        "2025-01-01T23:59:60",
        "2025-01-01 10:00:00",
    ]
    assert evaluate(times.parse_strict_timestamp("x"), "STRING", inputs) == [
        parse_utc("2025-09-28T02:50:00"),
        *[None] * 3,
    ]


def test_parse_iso_timestamp_handles_fractional_seconds_and_offsets(evaluate):
    inputs = [
        "2025-01-01T10:00:00.25",
        "2025-01-01T10:00:00Z",
        "2025-01-01T10:00:00-02:30",
        "2025",
        "10:00:00",
    ]
    expected = [
        parse_utc("2025-01-01T10:00:00.25"),
        parse_utc("2025-01-01T10:00:00"),
        parse_utc("2025-01-01T12:30:00"),
        None,
        None,
    ]
    assert evaluate(times.parse_iso_timestamp("x"), "STRING", inputs) == expected
    without_seconds = [
        "2025-01-01T10:00Z",
        "2025-01-01T10:00",
        "2025-01-01T11:00+01:00",
    ]
    assert (
        evaluate(times.parse_iso_timestamp("x"), "STRING", without_seconds)
        == [parse_utc("2025-01-01T10:00:00")] * 3
    )


def test_date_hour_and_time_bucket_use_utc(evaluate):
    timestamps = [
        parse_utc("2025-01-01T23:59:59.999999"),
        parse_utc("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(times.utc_date("x"), "TIMESTAMP", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(times.utc_hour("x"), "TIMESTAMP", timestamps) == [23, 23]
    bucket_starts = [ts.replace(second=30, microsecond=0) for ts in timestamps]
    assert (
        evaluate(times.floor_timestamp("x", 30), "TIMESTAMP", timestamps)
        == bucket_starts
    )


def test_formats_durations(evaluate):
    seconds = [3725, -5, 0, 360_000, None]
    expected_hms = ["01:02:05", "-1:59:55", "00:00:00", "100:00:00", None]
    assert evaluate(display.format_hms("x"), "BIGINT", seconds) == expected_hms
    expected_hours_minutes = ["1h 2m", "-1h 59m", "0h 0m", "100h 0m", None]
    assert (
        evaluate(display.format_hours_minutes("x"), "BIGINT", seconds)
        == expected_hours_minutes
    )


def test_formats_distances(evaluate):
    expected = ["12.34 km", "12.5 km", "3.0 km", "0.0 km", "100.0 km"]
    assert (
        evaluate(
            display.format_kilometers("x"),
            "DOUBLE",
            [12_344.0, 12_499.0, 3000.0, 4.0, 99_996.0],
        )
        == expected
    )


def test_speed_is_null_at_zero_seconds(evaluate):
    assert evaluate(display.speed_kmh(F.lit(1000.0), "x"), "BIGINT", [100, 0]) == [
        36,
        None,
    ]
