"""Per-athlete duration model retraining and route predictions using the latest models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.operators.joins import broadcast_if_small
from chainring.operators.splits import NUM_FOLDS
from chainring.plans.athletes.wellness import current_fitness
from chainring.plans.duration.linear import (
    fit_personal_models,
    open_personal_model_store,
)
from chainring.plans.duration.rows import build_model_rows_from_tables
from chainring.plans.periods import DEFAULT_RUN_DAY, midnight_after, parse_run_day
from chainring.plans.routes.geometry import read_routes
from chainring.plans.routes.timing import predict_route_times
from chainring.session import run_concurrently
from chainring.sources.stored import KeyedTable, generate_unique_label
from chainring.sources.tables import SCHEMAS, read_table, read_table_or_empty
from chainring.workspace import checkpoint, generate_output_path


def open_metrics_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the training metrics table, which has one row per athlete, model and training run."""
    return KeyedTable(
        spark, path, SCHEMAS["model_metrics"], key=["athlete_id", "model", "trained_at"]
    )


def to_metrics_rows(fitted_models: DataFrame, trained_at: dt.datetime) -> DataFrame:
    """Convert personal models' cross-validation scores to metrics rows. The ``mae_*`` columns actually hold RMSE."""
    renamed = fitted_models.withColumnsRenamed(
        {"rmse_mean": "mae_mean", "rmse_std": "mae_std"}
    )
    return renamed.withColumn("trained_at", F.lit(trained_at))


@job
def personal_route_times(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_day: str = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Retrain per-athlete ridge models, upsert them and their metrics, and score all requests with the latest models.

    ``out/personal_models`` and ``out/personal_metrics`` are seeded from the saved tables. Athletes with
    at least one ride per cross-validation fold get a new ridge model that supersedes their older models,
    with ``trained_at`` set to the midnight after ``run_day``. Other athletes' predictions are unchanged.
    """
    trained_at = midnight_after(parse_run_day(run_day))
    out = out or generate_output_path(spark, "personal")
    model_store = open_personal_model_store(spark, f"{out}/personal_models")
    metrics_store = open_metrics_store(spark, f"{out}/personal_metrics")
    fitted_models, *_ = run_concurrently(
        spark,
        lambda: checkpoint(
            fit_personal_models(build_model_rows_from_tables(spark, data_dir)).filter(
                F.col("n_rows") >= NUM_FOLDS
            )
        ),
        lambda: model_store.insert_unknown(
            read_table_or_empty(spark, data_dir, "saved_models")
        ),
        lambda: metrics_store.insert_unknown(
            read_table_or_empty(spark, data_dir, "model_metrics").dropDuplicates(
                metrics_store.key
            )
        ),
    )
    run_label = generate_unique_label("run")
    model_store.upsert(fitted_models, run_label)
    metrics_store.upsert(to_metrics_rows(fitted_models, trained_at), run_label)

    requests = read_table(spark, data_dir, "route_requests")
    fitness = current_fitness(spark, data_dir)
    predictions = predict_route_times(
        read_routes(spark, data_dir),
        requests,
        fitness,
        model_store.read(),
        metrics_store.read(),
        out,
    )
    retrained = broadcast_if_small(fitted_models.select(*model_store.key, "n_rows"))
    return predictions.join(retrained, model_store.key, "left").select(
        "request_id",
        "quart",
        "model",
        "athlete_id",
        F.isnotnull("n_rows").alias("is_retrained"),
        "distance",
        "predicted_seconds",
        "r2_score",
        "mse_mean",
        "trained_at",
    )
