"""Tests for route geometry against hand-computed values, and for time predictions from newly trained models."""

import math

import pytest

from chainring.functions.terrain import EARTH_RADIUS_METERS
from chainring.plans.routes.geometry import route_prefixes
from chainring.plans.routes.timing import route_time_prediction, train_and_time_routes
from chainring.sources.commits import read_published
from tests.building import gpx_point, gpx_text, write_table
from tests.comparing import index_by_key, run_named_query


def test_forward_and_reversed_prefixes_match_hand_computed_values(spark, tmp_path):
    step_meters = math.radians(0.001) * EARTH_RADIUS_METERS
    points = [
        gpx_point(0.001 * steps, 0, altitude)
        for steps, altitude in ((0, 100), (3, 120), (4, 100), (10, 100))
    ]
    write_table(tmp_path, "route_files", [{"route_id": 1, "gpx": gpx_text(*points)}])
    prefixes = index_by_key(route_prefixes(spark, str(tmp_path)), "reversed", "quart")

    def get_metrics(is_reversed: bool, quart: str, *extra_cols: str) -> list:
        return [
            prefixes[is_reversed, quart][name]
            for name in ("n_points", "lat", "elevation_gain", *extra_cols)
        ]

    assert get_metrics(False, "0-25%", "distance", "green_pct") == [
        1,
        0,
        0,
        pytest.approx(2.5 * step_meters),
        None,
    ]
    assert get_metrics(False, "0-75%", "yellow_pct", "dh_extreme_pct") == pytest.approx(
        [3, 0.004, 20, 0.75, 0.25]
    )
    assert get_metrics(True, "0-75%", "green_pct", "red_pct") == pytest.approx(
        [3, 0.003, 20, 6 / 7, 1 / 7]
    )
    assert get_metrics(True, "0-100%", "distance_meters", "dh_pct") == pytest.approx(
        [4, 0, 20, 10 * step_meters, 0.3]
    )


def test_unanswered_requests_are_recorded_with_reason(spark, odd_dir, out):
    route_time_prediction(spark, odd_dir, out)
    reasons_by_request = dict(
        read_published(spark, f"{out}/unanswered")
        .select("request_id", "reason")
        .collect()
    )
    responses = run_named_query("request_answers", odd_dir).to_pylist()
    assert reasons_by_request == {
        row["request_id"]: row["status"]
        for row in responses
        if row["status"] != "answered"
    }
    assert set(reasons_by_request.values()) == {"invalid", "no_route", "no_model"}


def test_pooled_predictions_cover_all_valid_requests_and_correlate_with_distance(
    spark, data_dir
):
    predictions = train_and_time_routes(spark, data_dir).toPandas()
    requests = run_named_query("request_features", data_dir).to_pandas()
    assert set(predictions.model) == {"RandomForest", "Lasso", "Ridge"}
    for _, group in predictions.groupby("model"):
        assert len(group.merge(requests)) == len(group) == len(requests)
        assert group.prediction_seconds.rank().corr(group.distance.rank()) > 0.7
