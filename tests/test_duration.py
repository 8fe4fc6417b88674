"""Tests for duration models: agreement with brute-force fits, holdout accuracy and save/load round trips."""

import json
import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from chainring.models.features import DURATION_FEATURES
from chainring.models.forest import (
    FOREST_GRID,
    MAX_NODES_CONF,
    MIN_SPLIT_ROWS,
    ForestParams,
    fit_spark_forest,
    grow_forest,
    cross_validate_forests,
    trees_per_group,
)
from chainring.models.linear import LINEAR_GRIDS, fit_linear
from chainring.models.personal import (
    score_with_athlete_models,
    unusable_models,
    filter_valid_models,
)
from chainring.models.pooled import load_models, save_models, score_with_models
from chainring.operators.moments import Moments
from chainring.plans.duration.exploration import feature_components
from chainring.plans.duration.linear import (
    athlete_duration_models,
    duration_linear_fits,
    linear_grid_search,
    open_personal_model_store,
)
from chainring.plans.duration.rows import (
    duration_row_split,
    duration_rows,
    build_model_rows_from_tables,
)
from chainring.plans.duration.saved import best_model_runs, saved_model_scores
from chainring.plans.duration.training import (
    duration_feature_importance,
    duration_holdout_errors,
    duration_training,
)
from chainring.plans.routes.timing import time_gpx_files
from chainring.sources.commits import resolve_latest_path, read_published
from tests.brute_force import compute_block_fold_errors, fit_penalized
from tests.building import (
    INF,
    NAN,
    make_forest_model,
    gpx_point,
    gpx_text,
    make_leaf,
    make_linear_model,
    split,
    make_table_df,
)
from tests.comparing import index_by_key, column, run_named_query


@pytest.fixture(scope="module")
def table(data_dir) -> pd.DataFrame:
    return (
        run_named_query("duration_rows", data_dir)
        .to_pandas()
        .sort_values(["ride_date", "activity_id", "athlete_id"])
    )


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return build_model_rows_from_tables(spark, data_dir)


@pytest.fixture(scope="module")
def moments(table) -> Moments:
    return Moments.of(np.column_stack(to_features_and_labels(table)))


@pytest.fixture(scope="module")
def forest(rows, moments):
    [only_group] = grow_forest(rows, moments, n_trees=4, group_size=4)
    return only_group


def to_features_and_labels(table: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(table.features), table.duration_seconds.to_numpy()


def test_logs_dropped_summary_rows(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "chainring"):
        n_valid = duration_rows(spark, odd_dir).count()
    assert f"Read {n_valid + 1} summary rows and dropped 1 incomplete" in caplog.text


def test_assigns_split_and_fold_to_every_row(spark, data_dir, table):
    assignments = duration_row_split(spark, data_dir).toPandas()
    assert len(assignments.merge(table)) == len(assignments) == len(table)
    assert (assignments.split == "test").sum() == np.ceil(len(table) / 5)
    assert assignments.fold.value_counts().sort_index().tolist() == list(
        map(len, np.array_split(range(len(table)), 5))
    )


def test_linear_fits_minimize_objective(spark, data_dir, table):
    features, labels = to_features_and_labels(table)
    fits = index_by_key(duration_linear_fits(spark, data_dir), "model")
    for model, l1_ratio in (("Ridge", 0), ("Lasso", 1), ("ElasticNet", 0.5)):
        predict, weights = fit_penalized(features, labels, model, 1.0, l1_ratio)
        rss = np.sum((predict(features) - labels) ** 2)
        l1 = np.abs(weights).sum()
        l2 = weights @ weights
        minimum = (
            rss + l2
            if model == "Ridge"
            else rss / (2 * len(labels)) + l1_ratio * l1 + (1 - l1_ratio) * l2 / 2
        )
        assert fits[model]["objective"] == pytest.approx(minimum, rel=1e-9)
        assert fits[model]["weights"] == pytest.approx(weights, abs=1e-4)
        assert (fits[model]["n_rows"], fits[model]["intercept"]) == (
            len(labels),
            pytest.approx(labels.mean()),
        )


@pytest.mark.parametrize("n_rows", [1, 2, 6, 14, 15, 200])
def test_weights_are_optimal_with_few_rows_and_collinear_features(n_rows):
    rng = np.random.default_rng(n_rows)
    for _ in range(20):
        independent = rng.normal(size=(n_rows, 5))
        features = np.column_stack(
            [
                independent,
                3 * independent[:, 0],
                np.full(n_rows, 0.1),
                rng.dirichlet(np.ones(7), n_rows),
            ]
        )
        labels = 3000 + 900 * independent[:, 0] + 300 * rng.normal(size=n_rows)
        for penalty in (penalty for grid in LINEAR_GRIDS for penalty in grid):
            model = fit_linear(Moments.of(np.column_stack([features, labels])), penalty)
            l1, l2 = penalty.per_row(n_rows)
            scaled = (features - model.means) / model.scales
            neg_gradient = (
                scaled.T @ (labels - model.predict(features)) / n_rows
                - l2 * model.weights
            )
            active = model.weights != 0
            assert not active[6]
            assert neg_gradient[active] == pytest.approx(
                l1 * np.sign(model.weights[active]), abs=1e-6
            )
            assert (np.abs(neg_gradient[~active]) <= l1 + 1e-6).all()


def test_grid_search_cross_validates_on_time_blocks(spark, data_dir, table):
    features, labels = to_features_and_labels(table)
    variances = np.array([fold.var() for fold in np.array_split(labels, 5)])
    grid = index_by_key(
        linear_grid_search(spark, data_dir), "model", "alpha", "l1_ratio"
    )
    assert len(grid) == 15
    for params, row in grid.items():
        errors = compute_block_fold_errors(features, labels, *params)
        expected = [
            np.mean(errors),
            np.std(errors),
            np.sqrt(errors).mean(),
            np.mean(1 - errors / variances),
        ]
        assert list(row.values())[3:7] == pytest.approx(expected, rel=1e-7)
        best_mse = min(
            candidate["mse_mean"]
            for candidate in grid.values()
            if candidate["model"] == row["model"]
        )
        assert row["is_best"] == (row["mse_mean"] == best_mse)


def test_personal_models_are_trained_per_athlete_and_saved(
    spark, data_dir, table, rows, out, many_tasks
):
    athlete_duration_models(spark, data_dir, out)
    fits = index_by_key(athlete_duration_models(spark, data_dir, out), "athlete_id")
    models_df = filter_valid_models(
        open_personal_model_store(spark, f"{out}/personal_models").read()
    )
    scored_rows = index_by_key(
        score_with_athlete_models(rows, models_df), "activity_id", "ride_date"
    )
    assert fits.keys() == set(table.athlete_id)
    for athlete_id, athlete_rows in table.groupby("athlete_id"):
        features, labels = to_features_and_labels(athlete_rows)
        cv_results = [
            (np.mean(compute_block_fold_errors(features, labels, "Ridge", a, 0)), a)
            for a in (0.1, 1, 10)
            if len(athlete_rows) > 4
        ]
        mse, alpha = min(cv_results, default=(None, 1))
        predict, weights = fit_penalized(features, labels, "Ridge", alpha, 0)
        row = fits[athlete_id]
        assert (row["n_rows"], row["alpha"], row["mse_mean"]) == (
            len(athlete_rows),
            alpha,
            pytest.approx(mse),
        )
        assert row["weights"] == pytest.approx(weights, abs=1e-6)
        predicted = [
            scored_rows[key]["predicted_seconds"]
            for key in zip(athlete_rows.activity_id, athlete_rows.ride_date)
        ]
        assert predicted == pytest.approx(predict(features))


def test_principal_components_are_eigenvectors_of_correlation_matrix(
    spark, data_dir, table
):
    components = (
        feature_components(spark, data_dir).toPandas().sort_values("component_no")
    )
    loadings = np.stack(components.loadings)
    variances = components.variance.to_numpy()
    assert loadings @ loadings.T == pytest.approx(np.eye(14))
    assert loadings.T @ np.diag(variances) @ loadings == pytest.approx(
        np.corrcoef(to_features_and_labels(table)[0].T)
    )
    assert components.variance.is_monotonic_decreasing
    assert components.cumulative.tolist() == pytest.approx(np.cumsum(variances) / 14)


def test_forest_predictions_match_source_spark_model(rows, moments, forest, table):
    features = to_features_and_labels(table)[0][:25]
    vectors = [Vectors.dense(row) for row in (features - forest.means) / forest.scales]
    for depth in (None, 3):
        spark_model = fit_spark_forest(rows, moments, n_trees=4, max_depth=depth)
        pruned = forest.cut_to(ForestParams(4, depth, 2))
        assert pruned.predict(features) == pytest.approx(
            [spark_model.predict(vector) for vector in vectors]
        )


def test_pruning_enforces_min_split_rows(forest):
    pruned = forest.cut_to(ForestParams(2, None, 10))
    assert len(pruned.to_trees()) == 2
    assert (
        pruned.n_rows[pruned.feature >= 0].min()
        >= 10
        > forest.n_rows[forest.feature >= 0].min()
    )


def test_forest_grid_is_scored_on_every_fold(rows, forest, table):
    errors = cross_validate_forests(
        rows.withColumn("fold", F.col("activity_id") % 2), {0: [forest], 1: [forest]}
    )
    assert list(errors) == FOREST_GRID and len(errors) == 27
    for params, fold_mses in errors.items():
        folds = [
            to_features_and_labels(table[table.activity_id % 2 == fold])
            for fold in (0, 1)
        ]
        assert fold_mses == pytest.approx(
            [np.mean((forest.cut_to(params).predict(x) - y) ** 2) for x, y in folds]
        )


def test_trees_are_fully_grown_on_large_input_and_scored_in_groups(spark, configure):
    # Synthetic rides with distinct labels, so a leaf is pure only if it holds a single ride.
    features = F.array(
        *(F.xxhash64("id", F.lit(index)) / 2.0**63 for index in range(14))
    )
    keys = (
        F.col("id").alias(name) for name in ("activity_id", "ride_date", "athlete_id")
    )
    label = (features[0] + features[1]).alias("duration_seconds")
    rides_df = spark.range(2000).select(*keys, features.alias("features"), label)
    x, y = to_features_and_labels(rides_df.toPandas())
    tree_groups = grow_forest(
        rides_df, Moments.of(np.column_stack([x, y])), n_trees=3, group_size=2
    )
    assert [len(group.roots) for group in tree_groups] == [2, 1]

    errors = cross_validate_forests(
        rides_df.withColumn("fold", F.lit(0)), {0: tree_groups}
    )
    avg_leaf_counts = []
    for params in (ForestParams(50, None, n) for n in MIN_SPLIT_ROWS):
        model = tree_groups.load(params)
        assert errors[params] == pytest.approx([np.mean((model.predict(x) - y) ** 2)])
        avg_leaf_counts.append((model.feature < 0).sum() / 3)
    assert avg_leaf_counts[0] > 1100 > avg_leaf_counts[1] > avg_leaf_counts[2] > 256

    configure({MAX_NODES_CONF: 3000})
    for exceed_node_limit in (
        lambda: tree_groups.load(ForestParams(3, None, 2)),
        lambda: trees_per_group(spark, 2000),
    ):
        with pytest.raises(ValueError, match="never shrunk"):
            exceed_node_limit()


def test_reloaded_models_preserve_predictions_in_python_and_sql(
    spark, rows, moments, forest, out
):
    table = rows.toArrow().to_pandas().sort_values(["ride_date", "activity_id"])
    models = [
        fit_linear(moments, LINEAR_GRIDS[0][0]),
        forest.cut_to(ForestParams(3, 10, 5)),
    ]
    save_models(spark, models, out)
    expected = np.concatenate(
        [model.predict(to_features_and_labels(table)[0]) for model in models]
    )
    sort_keys = ("model", "ride_date", "activity_id")
    assert (
        column(
            score_with_models(rows, load_models(spark, out)),
            "predicted_seconds",
            *sort_keys,
        )
        == expected.tolist()
    )
    athlete_models_df = filter_valid_models(
        spark.read.parquet(f"{out}/models").withColumn("athlete_id", F.lit(1))
    )
    sql_predictions_df = score_with_athlete_models(
        rows.withColumn("athlete_id", F.lit(1)), athlete_models_df
    )
    assert column(sql_predictions_df, "predicted_seconds", *sort_keys) == pytest.approx(
        expected
    )


def test_training_publishes_models_that_predict_gpx_duration(
    spark, data_dir, tmp_path, table, out
):
    metrics = index_by_key(duration_training(spark, data_dir, out), "model")
    assert metrics.keys() == {"RandomForest", "Lasso", "Ridge", "ElasticNet"}
    assert len({row["trained_at"] for row in metrics.values()}) == 1
    best_params = ForestParams(**json.loads(metrics["RandomForest"]["best_params"]))
    forest_df = spark.read.parquet(
        f"{resolve_latest_path(spark, f'{out}/duration_models')}/models"
    ).where("trees IS NOT NULL")
    n_trees, levels = (
        filter_valid_models(forest_df).select(F.size("trees"), "levels").first()
    )
    assert (
        best_params in FOREST_GRID
        and n_trees == best_params.n_trees
        and levels <= (best_params.max_depth or 30) + 1
    )
    for row in metrics.values():
        assert row["n_rows"] == len(table)
        assert 0.6 < row["r2_score_mean"] < 0.99
        assert row["rmse_mean"] ** 2 + row["rmse_std"] ** 2 == pytest.approx(
            row["mse_mean"]
        )

    (tmp_path / "climb.gpx").write_text(
        gpx_text(*(gpx_point(47 + n / 1000, 8, 500 + n) for n in range(182)))
    )
    rider_params = {"watts": 250, "kilos": 80, "atl": 50, "ctl": 50}
    predictions = index_by_key(
        time_gpx_files(spark, str(tmp_path), f"{out}/duration_models", **rider_params),
        "model",
        "quart",
    )
    assert len(predictions) == 3 * 4
    for model in ("RandomForest", "Lasso", "Ridge"):
        full_route = predictions[model, "0-100%"]
        assert (full_route["file_name"], full_route["altitude_gain"]) == (
            "climb.gpx",
            181,
        )
        assert 10 < full_route["avg_speed_kmh"] < 40
        assert full_route["r2_score"] == metrics[model]["r2_score_mean"]
    downhill_df = time_gpx_files(
        spark, str(tmp_path), f"{out}/duration_models", **rider_params, reverse=True
    )
    assert set(column(downhill_df, "altitude_gain")) == {0}
    with pytest.raises(ValueError, match="kilos must lie from 1 to 200"):
        time_gpx_files(
            spark,
            str(tmp_path),
            f"{out}/duration_models",
            **rider_params | {"kilos": 0},
        )


def test_holdout_errors_match_models_fitted_on_train_split(spark, data_dir, table):
    split_rows = table.merge(duration_row_split(spark, data_dir).toPandas())
    train_data, (features, labels) = (
        to_features_and_labels(split_rows[split_rows.split == name])
        for name in ("train", "test")
    )
    report = index_by_key(duration_holdout_errors(spark, data_dir), "model")
    for model, l1_ratio in (("Ridge", 0), ("Lasso", 1)):
        errors = fit_penalized(*train_data, model, 1.0, l1_ratio)[0](features) - labels
        expected = [len(labels), np.mean(errors**2), np.mean(np.abs(errors))]
        assert [
            report[model][name] for name in ("n_rows", "mse", "mae")
        ] == pytest.approx(expected)
    assert 0.6 < report["RandomForest"]["r2_score"] < 0.99


def test_feature_most_correlated_with_duration_has_highest_importance(
    spark, data_dir, table, out
):
    ranked = (
        duration_feature_importance(spark, data_dir, out)
        .toPandas()
        .sort_values("importance_rank")
    )
    most_correlated_index = np.abs(
        np.corrcoef(np.column_stack(to_features_and_labels(table)).T)[-1, :-1]
    ).argmax()
    assert ranked.feature.iloc[0] == DURATION_FEATURES[most_correlated_index]
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )
    assert (
        spark.read.csv(
            f"{resolve_latest_path(spark, f'{out}/importance')}/importances",
            header=True,
        ).count()
        == 14
    )


def test_reports_problem_for_each_invalid_model(spark):
    leaves = [make_leaf(1.0), make_leaf(2.0)]
    invalid_trees = [
        None,
        [],
        [None],
        [make_leaf(NAN)],
        [make_leaf(None)],
        [split(14, 0.0, 1, 2), *leaves],
        [split(0, INF, 1, 2), *leaves],
    ]
    invalid_trees += [[split(0, 0.0, 1, 3), *leaves], [split(0, 0.0, None, 2), *leaves]]
    cases = [
        (make_linear_model(0, "Ridge", means=None), "bad_means"),
        (make_linear_model(0, "Ridge", scales=[1.0] * 13 + [None]), "bad_scales"),
        (make_linear_model(0, "Other", weights=[1.0] * 15), "bad_weights"),
        (make_linear_model(0, "Lasso", intercept=None), "bad_intercept"),
        (make_forest_model(0, None), "no_trees"),
        *(
            (make_forest_model(0, [leaves, tree]), "broken_tree")
            for tree in invalid_trees
        ),
        (
            make_forest_model(
                0, [[split(0, 0.0, 1, 2), make_leaf(1.0), split(1, 0.0, 1, 0)]]
            ),
            "tree_with_loop",
        ),
    ]
    models_df = make_table_df(
        spark,
        "saved_models",
        [model | {"athlete_id": i} for i, (model, _) in enumerate(cases)],
    )
    assert column(unusable_models(models_df), "problem", "athlete_id") == [
        problem for _, problem in cases
    ]
    assert filter_valid_models(models_df).isEmpty()


def test_scoring_records_invalid_models(spark, odd_dir, out):
    saved_model_scores(spark, odd_dir, out)
    assert column(read_published(spark, f"{out}/unusable_models"), "athlete_id") == [
        2,
        3,
        4,
        4,
        6,
    ]


def test_best_model_runs_warns_and_returns_empty_without_metrics(
    spark, tmp_path, caplog
):
    assert best_model_runs(spark, str(tmp_path)).isEmpty()
    assert "no model metrics" in caplog.text
