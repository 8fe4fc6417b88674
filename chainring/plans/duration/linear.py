"""Linear duration models, both pooled across athletes and per athlete."""

from __future__ import annotations

from dataclasses import asdict
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainring.jobs import job
from chainring.models.linear import (
    ALPHAS,
    LINEAR_GRIDS,
    elastic_net,
    fit_linear,
    summarize_fold_scores,
    cross_validate_linear,
    lasso,
    objective,
    ridge,
)
from chainring.models.pooled import model_to_record
from chainring.operators.frames import create_small_df
from chainring.operators.moments import (
    Moments,
    merge_by_key,
    compute_moments_by_fold,
    compute_partial_moments,
    compute_total_moments,
)
from chainring.operators.splits import NUM_FOLDS, assign_consecutive_folds
from chainring.plans.duration.rows import (
    features_and_label_array,
    build_model_rows_from_tables,
)
from chainring.sources.stored import KeyedTable, generate_unique_label
from chainring.sources.tables import SCHEMAS
from chainring.workspace import checkpoint, generate_output_path

# Within one athlete's rides, a feature may vary only by rounding error. Treat it as constant below this stddev.
_MIN_PERSONAL_DEVIATION = 1e-9


def fit_personal_models(df: DataFrame) -> DataFrame:
    """Tune and fit one ridge model per athlete, in the ``saved_models`` schema plus ``n_rows``, ``alpha`` and scores.

    Folds are contiguous time blocks. Each athlete's task receives only per-fold moments rather than
    the rides, so an athlete with very many rides adds little skew.
    """
    scores_ddl = ", ".join(
        f"{name}_mean DOUBLE, {name}_std DOUBLE" for name in ("r2_score", "mse", "rmse")
    )
    schema = StructType.fromDDL(
        f"{SCHEMAS['saved_models']}, n_rows BIGINT, alpha DOUBLE, {scores_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_athlete_model(partial_moments: pa.Table) -> pa.Table:
        record = _tune_ridge(merge_by_key(partial_moments, "fold")) | {
            "athlete_id": partial_moments["athlete_id"][0].as_py()
        }
        return pa.Table.from_pylist([record], arrow_schema)

    folds_df = assign_consecutive_folds(
        df, ["ride_date", "activity_id"], within=["athlete_id"]
    )
    partial_moments = compute_partial_moments(
        folds_df, ["athlete_id", "fold"], features_and_label_array()
    )
    return partial_moments.groupBy("athlete_id").applyInArrow(fit_athlete_model, schema)


def open_personal_model_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of per-athlete models, which uses the ``saved_models`` schema."""
    return KeyedTable(spark, path, SCHEMAS["saved_models"], key=["athlete_id", "model"])


@job
def duration_linear_fits(
    spark: SparkSession, data_dir: str, alpha: float = 1.0, l1_ratio: float = 0.5
) -> DataFrame:
    """Fit ridge, lasso and elastic net to convergence on all rides and return their standardised feature weights."""
    moments = compute_total_moments(
        build_model_rows_from_tables(spark, data_dir), features_and_label_array()
    )
    records = []
    for penalty in (
        (ridge(alpha), lasso(alpha), elastic_net(alpha, l1_ratio)) if moments else ()
    ):
        model = fit_linear(moments, penalty)
        records.append(
            model_to_record(model)
            | {"n_rows": moments.n, "objective": objective(model, moments, penalty)}
        )
    schema = "model STRING, n_rows BIGINT, objective DOUBLE, intercept DOUBLE, weights ARRAY<DOUBLE>"
    return create_small_df(spark, records, schema)


@job
def linear_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the linear models on five chronological folds and flag each model's best hyperparameters."""
    df = assign_consecutive_folds(
        build_model_rows_from_tables(spark, data_dir),
        ["ride_date", "activity_id", "athlete_id"],
    )
    fold_moments = compute_moments_by_fold(df, features_and_label_array())
    records = []
    for grid in LINEAR_GRIDS if len(fold_moments) == NUM_FOLDS else ():
        cv_results = [
            asdict(penalty) | summarize_fold_scores(fold_moments, mses)
            for penalty, mses in cross_validate_linear(fold_moments, grid).items()
        ]
        best_result = min(cv_results, key=lambda record: record["mse_mean"])
        records += [
            record | {"is_best": record is best_result} for record in cv_results
        ]
    schema = """model STRING, alpha DOUBLE, l1_ratio DOUBLE, mse_mean DOUBLE, mse_std DOUBLE, rmse_mean DOUBLE,
        r2_score_mean DOUBLE, is_best BOOLEAN"""
    return create_small_df(spark, records, schema)


@job
def athlete_duration_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Tune and fit a ridge model for each athlete and upsert it into the model store."""
    models_df = checkpoint(
        fit_personal_models(build_model_rows_from_tables(spark, data_dir))
    )
    store = open_personal_model_store(
        spark, f"{out or generate_output_path(spark, 'duration')}/personal_models"
    )
    store.upsert(models_df, generate_unique_label("run"))
    return models_df.select(
        "athlete_id", "n_rows", "alpha", "mse_mean", "intercept", "weights"
    )


def _tune_ridge(fold_moments: dict[int, Moments]) -> dict:
    """Return the best ridge model as a record. If any fold is empty, use alpha 1 and omit the scores."""
    penalty, scores = ridge(1.0), {}
    if len(fold_moments) == NUM_FOLDS:
        mses_by_penalty = cross_validate_linear(
            fold_moments, [ridge(alpha) for alpha in ALPHAS], _MIN_PERSONAL_DEVIATION
        )
        penalty = min(
            mses_by_penalty, key=lambda candidate: fmean(mses_by_penalty[candidate])
        )
        scores = summarize_fold_scores(fold_moments, mses_by_penalty[penalty])
    moments = Moments.merge(fold_moments.values())
    model = fit_linear(moments, penalty, _MIN_PERSONAL_DEVIATION)
    return (
        model_to_record(model) | {"n_rows": moments.n, "alpha": penalty.alpha} | scores
    )
