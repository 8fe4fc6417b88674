"""Tests on small synthetic rides and routes with hand-calculated expected results."""

import datetime as dt
import math

import pytest

from chainring.functions.terrain import EARTH_RADIUS_METERS
from chainring.plans.power.continuous import power_features_continuous
from chainring.plans.rides.quality import power_quality_gate
from chainring.plans.rides.statistics import power_curves
from chainring.plans.rides.summary import activity_summary_repaired
from chainring.plans.routes.drift import compute_feature_drift
from chainring.plans.routes.geometry import gpx_points, route_reverse
from chainring.plans.routes.maps import route_markers
from chainring.plans.routes.timing import route_what_if
from chainring.sources.tables import SCHEMAS
from tests.building import (
    INF,
    NAN,
    parse_utc,
    make_df,
    gpx_point,
    gpx_text,
    make_linear_model,
    write_table,
)
from tests.comparing import index_by_key, column

# The metres in a thousandth of a degree of latitude.
METERS_PER_MILLIDEGREE = math.radians(0.001) * EARTH_RADIUS_METERS
ROUTE_GPX = gpx_text(
    *(
        gpx_point(0.001 * millidegrees, 0, elevation)
        for millidegrees, elevation in ((0, 100), (30, 120), (100, 110))
    )
)


@pytest.fixture
def tables(tmp_path):
    """Return an input table writer. By default, athlete 1 has wellness data, a route, a route request and two models."""
    fitness = {
        "athlete_id": 1,
        "ctl": 30.0,
        "atl": 40.0,
        "weight": 80.0,
        "sport_info": [{"eftp": 240.0}],
    }
    training_run = {"athlete_id": 1, "trained_at": parse_utc("2024-12-01")}
    defaults = {
        "wellness_days": [
            fitness
            | {"date_text": f"2025-06-0{day}", "fetched_at": parse_utc("2025-06-03")}
            for day in (1, 2)
        ],
        "route_files": [{"route_id": 1, "gpx": ROUTE_GPX}],
        "route_requests": [
            {"request_id": 1, "route_id": 1, "athlete_id": 1, "reversed": True}
        ],
        "saved_models": [
            make_linear_model(1, "Ridge"),
            make_linear_model(1, "Lasso", intercept=0.0),
        ],
        "model_metrics": [
            training_run | {"model": name, "r2_score_mean": r2}
            for name, r2 in (("Ridge", 0.9), ("Lasso", 0.5))
        ],
    }

    def write_tables(**overrides: list[dict]) -> str:
        for name in SCHEMAS:
            write_table(tmp_path, name, (defaults | overrides).get(name, []))
        return str(tmp_path)

    return write_tables


def ride(activity_id: int, offsets_seconds: list[int], **readings: list) -> list[dict]:
    """Build ride samples at the given offsets from 10:00 UTC. Unspecified readings default to 1."""
    defaults = dict.fromkeys(
        ("distance", "altitude", "grade", "power", "temperature"), 1.0
    )
    return [
        {"activity_id": activity_id, "athlete_id": 1, "seq": seq}
        | {"ts": parse_utc("2025-06-02T10:00") + dt.timedelta(seconds=offset)}
        | defaults
        | {name: values[seq] for name, values in readings.items()}
        for seq, offset in enumerate(offsets_seconds)
    ]


def test_summary_repairs_odometer_reset_and_dropout(spark, tables):
    samples = ride(
        1,
        [0, 10, 20, 30, 40],
        distance=[50, 150, None, 0, 300],
        altitude=[100, 110, None, 110, 110],
    )
    [row] = activity_summary_repaired(spark, tables(ride_samples=samples)).collect()
    assert (row.distance_meters, row.elevation_gain, row.orange_pct, row.green_pct) == (
        400,
        10,
        0.25,
        0.75,
    )


def test_continuous_features_span_rides_including_planned_workouts(spark, tables):
    samples = [
        *ride(
            1,
            [100, 101],
            distance=[0, 10],
            altitude=[5, 8],
            grade=[None, 2],
            power=[100, 200],
        ),
        *ride(2, [200], distance=[30], altitude=[10], grade=[8], power=[300]),
        *ride(
            3,
            [0, 1],
            distance=[0, 5],
            altitude=[11, 4],
            grade=[4, None],
            power=[None, None],
        ),
    ]
    workouts = [
        {
            "workout_id": 1,
            "athlete_id": 1,
            "paired_activity_id": 2,
            "fetched_at": parse_utc("2025-06-03"),
        }
    ]
    features = power_features_continuous(
        spark, tables(ride_samples=samples, planned_workouts=workouts)
    ).toArrow()
    expected = {
        "seconds_from_start": [0, 1, -100, -99],
        "distance_diff": [10, 10, -30, 5],
        "ascent_meters": [0, 3, 6, 6],
        "grade": [2, 2, 4, 4],
        "grade_diff": [0, 0, -4, 0],
        "grade_5s_avg": [2, 2, 4, 4],
        "power_5s_avg": [100, 150, 225, 240],
    }
    sorted_features = features.sort_by(
        [("activity_id", "ascending"), ("seq", "ascending")]
    )
    assert sorted_features.select(list(expected)).to_pydict() == expected


def test_power_curve_reports_best_average_per_duration(spark, tables):
    samples = ride(1, [0, 2, 5, 30], power=[900, 200, 400, 0]) + ride(
        2, [0, 5, 6], power=[0, 350, None]
    )
    activity = {
        "athlete_id": 1,
        "sport": "Ride",
        "start_date_local": "2025-06-02T10:00:00",
    }
    feed = [
        activity | {"activity_id": activity_id, "fetched_at": parse_utc("2025-06-03")}
        for activity_id in (1, 2)
    ]
    curve_df = power_curves(spark, tables(ride_samples=samples, activity_feed=feed))
    assert sorted(curve_df.collect()) == [(1, 5, 350, 2), (1, 30, 200, 1)]


def test_quality_gate_classifies_rides(spark, tables):
    samples = [
        *ride(1, [0, 1]),
        *ride(2, [0, 1], power=[NAN, 5], grade=[None, 1]),
        *ride(3, [0, 1], power=[None, None]),
        *ride(4, [0, 1], grade=[INF, 1]),
    ]
    assert sorted(
        power_quality_gate(spark, tables(ride_samples=samples)).collect()
    ) == [
        (1, 2, 0, 0, 0, [], "complete"),
        (2, 2, 2, 0, 1, [], "fillable"),
        (3, 2, 2, 0, 2, ["power"], "unfillable"),
        (4, 2, 0, 1, 0, [], "infinite"),
    ]


def test_route_reverse_recomputes_distance_and_slope(spark, tables):
    reversed_df = route_reverse(spark, tables()).cache()
    assert column(reversed_df, "step_distance", "point_no") == pytest.approx(
        [0, 70 * METERS_PER_MILLIDEGREE, 30 * METERS_PER_MILLIDEGREE]
    )
    assert column(reversed_df, "slope", "point_no") == pytest.approx(
        [0, 1000 / (70 * METERS_PER_MILLIDEGREE), -2000 / (30 * METERS_PER_MILLIDEGREE)]
    )


def test_gpx_tags_and_attributes_are_case_sensitive(spark, tables):
    mixed_case_gpx = gpx_text(
        '<TRKPT lat="1" lon="1"></TRKPT>', '<trkpt lat="2" lon="2"><Ele>7</Ele></trkpt>'
    )
    routes = [
        {"route_id": 1, "gpx": mixed_case_gpx},
        {"route_id": 2, "gpx": gpx_text('<trkpt LAT="1" lon="1"/>')},
    ]
    points_df = gpx_points(spark, tables(route_files=routes))
    assert points_df.select("route_id", "latitude", "altitude").collect() == [
        (1, 2, None)
    ]


def test_what_if_scenarios_vary_direction_and_power(spark, tables):
    scenarios = index_by_key(route_what_if(spark, tables()), "reversed", "watts_change")
    for (is_reversed, watts_change), row in scenarios.items():
        elevation_gain = 10 if is_reversed else 20
        watt_kg = (240 + watts_change) / 80
        expected_seconds = (
            1000
            + 0.2 * 100 * METERS_PER_MILLIDEGREE
            + 0.5 * elevation_gain
            + 0.1 * (40 - 30)
            - 20 * watt_kg
            + 20
            + 3
        )
        assert row["predicted_seconds"] == pytest.approx(expected_seconds)
        assert row["as_requested"] == (is_reversed and watts_change == 0)
    assert len(scenarios) == 6


def test_markers_use_best_model_and_requested_direction(spark, tables):
    markers_df = route_markers(spark, tables()).select(
        "marker_no", "model", "lat", "color", "label"
    )
    # The first half contains no complete step. Predictions at 7,784 m and 11,120 m are 969 s plus 0.2 s per metre.
    assert sorted(markers_df.collect()) == [
        (0, "Ridge", 0.1, "blue", "Start"),
        (1, "Ridge", 0.03, "red", "Prediction: 0h 42m"),
        (2, "Ridge", 0.0, "red", "Prediction: 0h 53m"),
    ]


def test_feature_drift(spark):
    train_df = make_df(spark, "features ARRAY<DOUBLE>", [([1.0, 5.0],), ([3.0, 5.0],)])
    inference_df = make_df(
        spark, "features ARRAY<DOUBLE>", [([3.0, 5.0],), ([7.0, 4.0],), ([8.0, 6.0],)]
    )
    assert sorted(compute_feature_drift(train_df, inference_df).collect()) == [
        ("distance_meters", 2, 6, 4, 3, 2),
        ("elevation_gain", 5, 5, None, 3, 2),
    ]
