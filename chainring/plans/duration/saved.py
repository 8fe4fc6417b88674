"""Saved per-athlete duration models and their training metrics log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.errors import error_measures
from chainring.functions.numeric import nan_to_null
from chainring.jobs import job
from chainring.models.features import DURATION_LABEL
from chainring.models.personal import (
    score_with_athlete_models,
    unusable_models,
    filter_valid_models,
)
from chainring.operators.frames import filter_max_per_key, create_small_df
from chainring.operators.joins import aggregate_skewed_join
from chainring.plans.duration.rows import build_model_rows
from chainring.plans.rides.summary import SUMMARY_KEY, summary_of_tables
from chainring.sources import files
from chainring.sources.commits import publish
from chainring.sources.tables import SCHEMAS, read_table, read_table_or_empty
from chainring.sources.text import publish_csv, read_csv
from chainring.workspace import checkpoint, generate_output_path

log = logging.getLogger(__name__)


def read_metrics_log(spark: SparkSession, path: str) -> DataFrame:
    """Read per-athlete training metrics from CSV. If there are none, log a warning and return an empty DataFrame."""
    schema = SCHEMAS["model_metrics"]
    metrics = (
        read_csv(spark, path, schema)
        if files.exists(spark, path)
        else create_small_df(spark, [], schema)
    )
    if metrics.isEmpty():
        log.warning(
            "There are no model metrics at %s. Train the duration models first.", path
        )
    # The CSV reader converts empty strings to null, but a run's model name is never null.
    return metrics.fillna({"model": ""})


def select_best_runs(metrics: DataFrame) -> DataFrame:
    """Return each athlete's runs with the highest R squared.

    ``is_shown`` flags the latest of these runs, breaking ties by model name.
    """
    runs = metrics.dropDuplicates(["athlete_id", "model", "trained_at"]).select(
        "athlete_id",
        "model",
        "trained_at",
        nan_to_null("r2_score_mean").alias("r2_score"),
        "mse_mean",
        "mae_mean",
    )
    latest_first = Window.partitionBy("athlete_id").orderBy(
        F.desc("trained_at"), "model"
    )
    return filter_max_per_key(runs, ["athlete_id"], "r2_score").withColumn(
        "is_shown", F.row_number().over(latest_first) == 1
    )


def score_rides(summary: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return predicted and actual seconds for each complete summary row and each of its athlete's valid models."""
    predictions = score_with_athlete_models(
        checkpoint(build_model_rows(summary)), filter_valid_models(saved_models)
    )
    return predictions.select(
        *SUMMARY_KEY, "model", "predicted_seconds", DURATION_LABEL
    )


@job
def best_model_runs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Land the training metrics as CSV and return each athlete's best duration model runs."""
    landing_path = f"{out or generate_output_path(spark, 'metrics')}/landing/metrics"
    publish_csv(read_table_or_empty(spark, data_dir, "model_metrics"), landing_path)
    return select_best_runs(read_metrics_log(spark, landing_path))


@job
def saved_model_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved models that cannot be evaluated, with the reason for each."""
    return unusable_models(read_table(spark, data_dir, "saved_models"))


@job
def saved_model_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score each athlete's rides with their saved models and publish a report of the invalid models."""
    publish(
        saved_model_problems(spark, data_dir),
        f"{out or generate_output_path(spark, 'scores')}/unusable_models",
    )
    return score_rides(
        summary_of_tables(spark, data_dir), read_table(spark, data_dir, "saved_models")
    )


@job
def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each athlete's saved models on their rides, reporting MSE, MAE, MAPE and R squared."""
    predictions = score_rides(
        summary_of_tables(spark, data_dir), read_table(spark, data_dir, "saved_models")
    )
    metric_exprs = error_measures(DURATION_LABEL, "predicted_seconds")
    return aggregate_skewed_join(
        predictions,
        ["athlete_id", "model"],
        F.count("*").alias("n_rows"),
        *metric_exprs,
    )
