"""Train the duration models on all athletes' rides."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.errors import error_measures
from chainring.jobs import job
from chainring.models.deep_forest import ForestTable, fold_errors, grow_deep_forest
from chainring.models.features import DURATION_FEATURES, DURATION_LABEL
from chainring.models.forest import (
    FOREST_GRID,
    ForestParams,
    fit_spark_forest,
    grow_forest,
    trees_per_group,
)
from chainring.models.linear import (
    LINEAR_GRIDS,
    fit_linear,
    summarize_fold_scores,
    cross_validate_linear,
    lasso,
    get_training_moments,
    ridge,
)
from chainring.models.pooled import DurationModel, save_models, score_with_models
from chainring.operators.frames import create_small_df
from chainring.operators.moments import (
    Moments,
    compute_moments_by_fold,
    compute_total_moments,
)
from chainring.operators.splits import (
    NUM_FOLDS,
    TEST,
    TRAIN,
    filter_by_split,
    assign_splits_and_folds,
)
from chainring.plans.duration.rows import (
    features_and_label_array,
    build_model_rows_from_tables,
    read_model_rows,
    write_summary,
)
from chainring.plans.rides.summary import SUMMARY_KEY
from chainring.session import run_concurrently
from chainring.sources.commits import CommitLog
from chainring.sources.text import publish_csv, read_csv, write_csv
from chainring.workspace import generate_output_path

METRICS_SCHEMA = """model STRING, n_rows BIGINT, best_params STRING, r2_score_mean DOUBLE, r2_score_std DOUBLE,
    mse_mean DOUBLE, mse_std DOUBLE, rmse_mean DOUBLE, rmse_std DOUBLE, trained_at TIMESTAMP"""
_IMPORTANCE_SCHEMA = (
    "feature STRING, feature_no INT, importance DOUBLE, importance_rank INT"
)


@dataclass(frozen=True)
class TunedModel:
    """A model refitted on all rows, with its best hyperparameters and their cross-validation scores."""

    model: DurationModel | ForestTable
    n_rows: int
    params: dict[str, Any]
    scores: dict[str, float | None]


def tune_models(df: DataFrame) -> list[TunedModel]:
    """Tune the random forest and the three linear models with shuffled five-fold cross-validation.

    Returns an empty list if there are fewer rows than folds. A single pass over the data covers all
    linear hyperparameters and folds. The per-fold forests are trained concurrently.
    """
    df = assign_splits_and_folds(df, SUMMARY_KEY)
    fold_moments = compute_moments_by_fold(df, features_and_label_array())
    if len(fold_moments) < NUM_FOLDS:
        return []
    moments = Moments.merge(fold_moments.values())

    fold_tasks = (
        partial(fold_errors, df, fold, train_moments)
        for fold, train_moments in get_training_moments(fold_moments).items()
    )
    fold_results = run_concurrently(df.sparkSession, *fold_tasks)
    best_params, mses = _select_best_setting(
        {params: [result[params] for result in fold_results] for params in FOREST_GRID}
    )
    forest = grow_deep_forest(df, moments, best_params)
    tuned_models = [
        TunedModel(
            forest,
            moments.n,
            best_params._asdict(),
            summarize_fold_scores(fold_moments, mses),
        )
    ]

    for grid in LINEAR_GRIDS:
        penalty, mses = _select_best_setting(cross_validate_linear(fold_moments, grid))
        tuned_models.append(
            TunedModel(
                fit_linear(moments, penalty),
                moments.n,
                penalty.params,
                summarize_fold_scores(fold_moments, mses),
            )
        )
    return tuned_models


def fit_timing_models(df: DataFrame) -> list[DurationModel]:
    """Fit random forest, lasso and ridge models with fixed hyperparameters. Empty input returns an empty list."""
    moments = compute_total_moments(df, features_and_label_array())
    if moments is None:
        return []
    # With a minimum of five rows per leaf, a node needs at least ten rows to split.
    params = ForestParams(n_trees=50, max_depth=10, min_split_rows=10)
    group_size = trees_per_group(df.sparkSession, moments.n, params.max_depth)
    forest = grow_forest(
        df,
        moments,
        params.n_trees,
        group_size,
        max_depth=params.max_depth,
        min_leaf_rows=5,
    )
    return [
        forest.load(params),
        fit_linear(moments, lasso(1.0)),
        fit_linear(moments, ridge(1.0)),
    ]


def save_run(
    spark: SparkSession,
    tuned_models: Sequence[TunedModel],
    trained_at: dt.datetime,
    run_dir: str,
) -> None:
    """Write a training run to a new directory: ``models`` with their scalers, and ``metrics`` as CSV."""
    records = [
        {
            "model": tuned.model.name,
            "n_rows": tuned.n_rows,
            "best_params": json.dumps(tuned.params),
            "trained_at": trained_at,
        }
        | tuned.scores
        for tuned in tuned_models
    ]
    save_models(spark, [tuned.model for tuned in tuned_models], run_dir)
    write_csv(create_small_df(spark, records, METRICS_SCHEMA), f"{run_dir}/metrics")


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a training run's metrics from CSV."""
    return read_csv(spark, path, METRICS_SCHEMA)


@job
def train_from_summary(
    spark: SparkSession, summary_path: str, metrics_path: str, models_path: str
) -> DataFrame:
    """Tune the duration models on a stored summary, publish them in place of the old ones and return the metrics.

    With fewer than five complete rows, nothing is published and the result is empty.
    """
    tuned_models = tune_models(read_model_rows(spark, summary_path))
    if not tuned_models:
        return create_small_df(spark, [], METRICS_SCHEMA)
    with CommitLog(spark, models_path).write() as commit_dir:
        save_run(spark, tuned_models, dt.datetime.now(dt.UTC), commit_dir)
    publish_csv(read_metrics(spark, f"{commit_dir}/metrics"), metrics_path)
    return read_metrics(spark, metrics_path)


@job
def duration_training(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarise all rides, then tune, cross-validate and save the four duration models."""
    out = out or generate_output_path(spark, "duration")
    summary_path = write_summary(spark, data_dir, out)
    return train_from_summary(
        spark, summary_path, f"{out}/duration_metrics", f"{out}/duration_models"
    )


@job
def duration_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the timing models on 80% of the rides and report MSE, MAE, MAPE and R squared on the holdout set."""
    df = assign_splits_and_folds(
        build_model_rows_from_tables(spark, data_dir), SUMMARY_KEY
    )
    predictions = score_with_models(
        filter_by_split(df, TEST), fit_timing_models(filter_by_split(df, TRAIN))
    )
    metric_exprs = error_measures(DURATION_LABEL, "predicted_seconds")
    return predictions.groupBy("model").agg(F.count("*").alias("n_rows"), *metric_exprs)


@job
def duration_feature_importance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank the features by impurity-based random forest importance, and save the forest and the ranking."""
    df = build_model_rows_from_tables(spark, data_dir)
    moments = compute_total_moments(df, features_and_label_array())
    forest = moments and fit_spark_forest(df, moments, n_trees=100, max_depth=10)
    importances = (
        forest.featureImportances.toArray().tolist()
        if forest
        else [0.0] * len(DURATION_FEATURES)
    )
    records = [
        {
            "feature": DURATION_FEATURES[i],
            "feature_no": i,
            "importance": importance,
            "importance_rank": rank,
        }
        for rank, (i, importance) in enumerate(
            sorted(enumerate(importances), key=lambda pair: -pair[1]), start=1
        )
    ]
    importances_df = create_small_df(spark, records, _IMPORTANCE_SCHEMA)
    if forest:
        with CommitLog(
            spark, f"{out or generate_output_path(spark, 'duration')}/importance"
        ).write() as commit_dir:
            forest.save(f"{commit_dir}/forest")
            write_csv(importances_df, f"{commit_dir}/importances")
    return importances_df


def _select_best_setting[Setting](
    mses_by_params: Mapping[Setting, list[float]],
) -> tuple[Setting, list[float]]:
    return min(mses_by_params.items(), key=lambda pair: fmean(pair[1]))
