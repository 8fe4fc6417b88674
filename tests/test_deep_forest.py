"""Tests comparing branch-by-branch forest training with brute-force search and whole-tree training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainring.models import pooled
from chainring.models.branches import LEAF, ROOT, grow_branch, paths
from chainring.models.deep_forest import fold_errors, grow_deep_forest
from chainring.models.forest import FOREST_GRID, ForestParams
from chainring.operators.moments import Moments
from chainring.operators.skew import MAX_KEY_ROWS_SETTING
from chainring.sources.tables import column_names


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic rides whose duration is the sum of the first two features."""
    features = F.array(
        *(F.xxhash64("id", F.lit(index)) / 2.0**63 for index in range(14))
    )
    keys = (
        F.col("id").alias(name) for name in ("activity_id", "ride_date", "athlete_id")
    )
    label = (features[0] + features[1]).alias("duration_seconds")
    return spark.range(300).select(
        *keys, features.alias("features"), label, (F.col("id") % 5).alias("fold")
    )


def collect_as_matrix(df) -> np.ndarray:
    return np.array([[*row.features, row.duration_seconds] for row in df.collect()])


def train_forest(df, params: ForestParams, folder):
    forest = grow_deep_forest(df, Moments.of(collect_as_matrix(df)), params)
    pooled.save_models(df.sparkSession, [forest], str(folder))
    [model] = pooled.load_models(df.sparkSession, str(folder))
    return model


def test_splits_are_optimal_and_only_pure_nodes_are_leaves():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (150, 4), np.uint8)
    labels = rng.normal(size=150)
    weights = rng.integers(1, 4, 150).astype(float)
    nodes = grow_branch(ROOT, bins, labels, weights, max_depth=60, min_split_rows=2)
    decision_paths = paths(nodes, bins)

    def compute_weighted_sse(*masks: np.ndarray) -> float:
        groups = [(labels[mask], weights[mask]) for mask in masks if mask.any()]
        return sum(
            group_weights @ (values - np.average(values, weights=group_weights)) ** 2
            for values, group_weights in groups
        )

    for index, node in enumerate(nodes):
        in_node = (decision_paths == index).any(axis=0)
        assert node["n_rows"] == in_node.sum() and (node["feature"] == LEAF) == (
            in_node.sum() == 1
        )
        assert node["seconds"] == pytest.approx(
            np.average(labels[in_node], weights=weights[in_node])
        )
        left_masks = [
            bins[:, node["feature"]] <= node["bin"],
            *(
                feature_bins <= threshold
                for feature_bins in bins.T
                for threshold in set(feature_bins[in_node])
            ),
        ]
        split_error, *candidate_errors = (
            compute_weighted_sse(in_node & left_mask, in_node & ~left_mask)
            for left_mask in left_masks
        )
        assert split_error == pytest.approx(min(candidate_errors))


@pytest.mark.parametrize("n_scored", [0, 1, 100])
def test_scoring_only_branch_is_smaller_with_same_decision_paths(n_scored):
    rng = np.random.default_rng(0)
    bins, scoring_bins = (
        rng.integers(0, 32, (size, 4), np.uint8) for size in (400, n_scored)
    )
    args = (
        ROOT,
        bins,
        rng.normal(size=400),
        rng.integers(1, 4, 400).astype(float),
        60,
        2,
    )
    full_branch = grow_branch(*args)
    pruned_branch = grow_branch(*args, scoring_bins)
    assert len(pruned_branch) < 0.8 * len(full_branch)
    assert (
        pruned_branch[paths(pruned_branch, scoring_bins)].tolist()
        == full_branch[paths(full_branch, scoring_bins)].tolist()
    )


def test_small_branches_and_multi_row_storage_preserve_predictions(
    spark, rows, tmp_path, configure, monkeypatch
):
    params = ForestParams(3, None, 25)
    features = collect_as_matrix(rows)[:, :-1]
    baseline = train_forest(rows, params, tmp_path / "whole")
    configure({MAX_KEY_ROWS_SETTING: 70})
    monkeypatch.setattr(pooled, "_ROW_NODES", 1)
    assert train_forest(rows, params, tmp_path / "parts").by_tree(
        features
    ) == pytest.approx(baseline.by_tree(features))
    assert spark.read.parquet(str(tmp_path / "parts" / "models")).count() == 3


def test_fold_error_matches_forest_trained_on_other_folds(rows, tmp_path):
    train_df = rows.filter("fold != 0")
    holdout = collect_as_matrix(rows.filter("fold = 0"))
    errors = fold_errors(rows, 0, Moments.of(collect_as_matrix(train_df)))
    params = ForestParams(50, 10, 5)
    predicted = train_forest(train_df, params, tmp_path).predict(holdout[:, :-1])
    assert list(errors) == FOREST_GRID
    assert errors[params] == pytest.approx(np.mean((predicted - holdout[:, -1]) ** 2))
