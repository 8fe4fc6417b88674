"""Tests for jobs that feed one stage's stored output into the next, checked against reference implementations."""

import json
import math
import shutil

import numpy as np
import pandas as pd
import pytest
from chainring.plans.routes.personal import personal_route_times
from tests.brute_force import compute_block_fold_errors, fit_penalized
from tests.building import parse_utc, write_table
from tests.comparing import assert_tables_equal, run_named_query


def test_route_predictions_use_new_model_only_for_retrained_athletes(
    spark, data_dir, out
):
    first_run = personal_route_times(spark, data_dir, out).toArrow()
    predictions = first_run.to_pandas().merge(
        run_named_query("request_features", data_dir).to_pandas()
    )
    rides = (
        run_named_query("duration_rows", data_dir)
        .to_pandas()
        .sort_values(["ride_date", "activity_id"])
    )
    training_sets = {
        athlete_id: group
        for athlete_id, group in rides.groupby("athlete_id")
        if len(group) >= 5
    }
    assert (
        predictions.is_retrained == predictions.athlete_id.isin(training_sets)
    ).all() and predictions.is_retrained.any()
    for athlete_id, actual in predictions[predictions.is_retrained].groupby(
        "athlete_id"
    ):
        x, y = (
            np.stack(training_sets[athlete_id].features),
            training_sets[athlete_id].duration_seconds.to_numpy(),
        )
        mse, alpha = min(
            (np.mean(compute_block_fold_errors(x, y, "Ridge", alpha, 0)), alpha)
            for alpha in (0.1, 1, 10)
        )
        expected_seconds = fit_penalized(x, y, "Ridge", alpha, 0)[0](
            np.stack(actual.features)
        )
        np.testing.assert_allclose(
            actual.predicted_seconds, expected_seconds, rtol=1e-6
        )
        np.testing.assert_allclose(actual.mse_mean, mse, rtol=1e-6)
        assert set(zip(actual.model, actual.trained_at)) == {
            ("Ridge", parse_utc("2025-07-01"))
        }

    requests = run_named_query("request_features", data_dir).to_pandas()
    assert (
        predictions.is_retrained.sum() == requests.athlete_id.isin(training_sets).sum()
    )
    baseline = (
        run_named_query("route_time_prediction", data_dir)
        .to_pandas()
        .merge(requests[~requests.athlete_id.isin(training_sets)])
    )
    not_retrained = predictions[~predictions.is_retrained].merge(
        baseline, "outer", ["request_id", "quart", "model"]
    )
    np.testing.assert_array_equal(
        np.trunc(not_retrained.predicted_seconds), not_retrained.prediction_seconds
    )
    assert_tables_equal(personal_route_times(spark, data_dir, out), first_run)
