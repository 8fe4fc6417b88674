"""Ride duration predictions for requested routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.display import format_hms, format_kilometers, speed_kmh
from chainring.functions.numeric import nan_to_null, whole
from chainring.jobs import job
from chainring.models.features import FOREST_MODEL_NAME
from chainring.models.personal import score_with_athlete_models, filter_valid_models
from chainring.models.pooled import load_models, save_models, score_with_models
from chainring.operators.frames import latest, filter_max_per_key
from chainring.operators.joins import flag_matches
from chainring.operators.skew import Step
from chainring.plans.athletes.wellness import current_fitness
from chainring.plans.duration.rows import build_model_rows_from_tables
from chainring.plans.duration.training import fit_timing_models, read_metrics
from chainring.plans.routes.geometry import (
    DIRECTED_ROUTE_KEY,
    read_routes,
    filter_full_routes,
)
from chainring.plans.routes.requests import (
    DEFAULT_HOUR,
    DEFAULT_TEMPERATURE,
    prepare_requests,
    load_prepared_requests,
    build_nonzero_prefixes,
    with_features,
    with_route_features,
    with_scenario,
)
from chainring.session import run_concurrently
from chainring.sources.commits import CommitLog, resolve_latest_path, publish
from chainring.sources.gpx import read_gpx_folder
from chainring.sources.tables import read_table
from chainring.workspace import checkpoint, generate_output_path

# Models used to predict route durations.
TIMING_MODELS = (FOREST_MODEL_NAME, "Lasso", "Ridge")
WATTS_CHANGES = (-20, 0, 20)
ANSWERED = "answered"

_TIME_COLUMNS = (
    "quart",
    "model",
    "prediction_seconds",
    "prediction_parsed",
    "avg_speed_kmh",
    "lat",
    "lon",
    "distance",
    "altitude_gain",
    "r2_score",
    "trained_at",
)


def timing_models(
    saved_models: DataFrame, metrics: DataFrame, model_selector: Step | None = None
) -> DataFrame:
    """Return each athlete's valid timing models from the latest run with metrics for any of them.

    Rows include that run's ``r2_score``, ``mse_mean`` and ``trained_at``, and are filtered by ``model_selector``
    if given. Selection depends only on the athlete, so it runs before requests are joined. The trees are
    joined last to keep rows narrow during selection.
    """
    join_keys = ["athlete_id", "model"]
    is_timing_model = F.col("model").isin(*TIMING_MODELS)
    r2_score = nan_to_null("r2_score_mean").alias("r2_score")
    latest_metrics = latest(
        metrics.filter(is_timing_model).select(
            *join_keys, r2_score, "mse_mean", "trained_at"
        ),
        join_keys,
        "trained_at",
    )
    models = saved_models.filter(is_timing_model)
    candidates = filter_max_per_key(
        filter_valid_models(models)
        .select(*join_keys, "levels")
        .join(latest_metrics, join_keys),
        ["athlete_id"],
        "trained_at",
    )
    return (model_selector(candidates) if model_selector else candidates).join(
        models.hint("merge"), join_keys
    )


def top_scoring_models(models: DataFrame) -> DataFrame:
    """Return each athlete's ``timing_models`` with the highest ``r2_score``, keeping ties and excluding nulls."""
    return filter_max_per_key(models, ["athlete_id"], "r2_score")


def best_timing_model(models: DataFrame) -> DataFrame:
    """Return one timing model per athlete: highest ``r2_score``, nulls last, ties broken by model name."""
    rank = F.row_number().over(
        Window.partitionBy("athlete_id").orderBy(F.desc_nulls_last("r2_score"), "model")
    )
    return models.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def with_predicted_times(predictions: DataFrame) -> DataFrame:
    """Derive whole seconds, a formatted duration and average speed over ``distance`` from ``predicted_seconds``."""
    return predictions.withColumn(
        "prediction_seconds", whole("predicted_seconds", "bigint")
    ).withColumns(
        {
            "prediction_parsed": format_hms("prediction_seconds"),
            "avg_speed_kmh": speed_kmh("distance", "prediction_seconds"),
            "altitude_gain": F.col("elevation_gain"),
        }
    )


def predict_request_durations(
    scenarios: DataFrame, prefixes: DataFrame, models: DataFrame
) -> DataFrame:
    """Predict the duration for each combination of valid scenario, route prefix and athlete model."""
    return with_predicted_times(
        score_with_athlete_models(
            with_route_features(scenarios, prefixes), models, census=scenarios
        )
    )


def with_status(
    scenarios: DataFrame, prefixes: DataFrame, models: DataFrame
) -> DataFrame:
    """Add ``status``: the first of ``invalid``, ``no_route`` and ``no_model`` that applies, otherwise ``answered``."""
    athletes_with_models = checkpoint(models.select("athlete_id").distinct())
    flagged = flag_matches(
        scenarios, filter_full_routes(prefixes), DIRECTED_ROUTE_KEY, "has_route"
    )
    flagged = flag_matches(flagged, athletes_with_models, ["athlete_id"], "has_model")
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(~F.col("has_route"), "no_route")
        .when(~F.col("has_model"), "no_model")
        .otherwise(ANSWERED)
    )
    return flagged.select(*scenarios.columns, status.alias("status"))


def expand_scenarios(scenarios: DataFrame) -> DataFrame:
    """Expand each scenario to both directions and all ``WATTS_CHANGES``. ``as_requested`` flags the original."""
    watts_change = F.col("watts_change")
    is_turned = F.col("is_turned")
    variant_columns = {
        "as_requested": ~is_turned & (watts_change == 0),
        "reversed": F.col("reversed") != is_turned,
        "watt_kg": F.try_divide(F.col("watts").cast("bigint") + watts_change, "kilos"),
    }
    return (
        scenarios.withColumn("watts_change", F.explode(F.lit(list(WATTS_CHANGES))))
        .withColumn("is_turned", F.explode(F.lit([False, True])))
        .withColumns(variant_columns)
    )


def predict_route_times(
    route_files: DataFrame,
    requests: DataFrame,
    fitness: DataFrame,
    saved_models: DataFrame,
    metrics: DataFrame,
    out: str,
) -> DataFrame:
    """Predict durations with saved athlete models and write unanswered requests, with a reason, to ``out/unanswered``."""
    (scenarios, prefixes), models = run_concurrently(
        requests.sparkSession,
        lambda: prepare_requests(requests, route_files, fitness),
        lambda: checkpoint(timing_models(saved_models, metrics)),
    )
    unanswered = with_status(scenarios, prefixes, models).filter(
        F.col("status") != ANSWERED
    )
    reasons = unanswered.select(
        "request_id", "route_id", "athlete_id", F.col("status").alias("reason")
    )
    publish(reasons, f"{out}/unanswered")
    return predict_request_durations(scenarios, prefixes, models)


def predict_with_pooled_models(features_df: DataFrame, release_path: str) -> DataFrame:
    """Predict durations for route prefixes with ``features``, using saved timing models trained on all athletes."""
    models = [
        model
        for model in load_models(features_df.sparkSession, release_path)
        if model.name in TIMING_MODELS
    ]
    return with_predicted_times(score_with_models(features_df, models))


def load_timing_models(
    spark: SparkSession, data_dir: str, model_selector: Step
) -> DataFrame:
    """Read the saved models and metrics from ``data_dir`` and apply ``timing_models``."""
    saved_models, metrics = (
        read_table(spark, data_dir, name) for name in ("saved_models", "model_metrics")
    )
    return timing_models(saved_models, metrics, model_selector)


def predict_with_selected_models(
    spark: SparkSession, data_dir: str, gpx_folder: str | None, model_selector: Step
) -> DataFrame:
    """Predict durations for the requests in ``data_dir`` using the athlete models chosen by ``model_selector``."""
    (scenarios, prefixes), models = run_concurrently(
        spark,
        lambda: load_prepared_requests(spark, data_dir, gpx_folder),
        lambda: checkpoint(load_timing_models(spark, data_dir, model_selector)),
    )
    return predict_request_durations(scenarios, prefixes, models)


@job
def route_time_prediction(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    gpx_folder: str | None = None,
) -> DataFrame:
    """Predict the time to each quarter of every requested route with the athlete's models, including model scores."""
    return predict_route_times(
        read_routes(spark, data_dir, gpx_folder),
        read_table(spark, data_dir, "route_requests"),
        current_fitness(spark, data_dir),
        read_table(spark, data_dir, "saved_models"),
        read_table(spark, data_dir, "model_metrics"),
        out or generate_output_path(spark, "timing"),
    ).select("request_id", *_TIME_COLUMNS)


@job
def route_report(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> DataFrame:
    """Report time, speed, distance and elevation gain using each athlete's top-scoring model, keeping ties."""
    distance_label = format_kilometers("distance").alias("distance_label")
    return predict_with_selected_models(
        spark, data_dir, gpx_folder, top_scoring_models
    ).select(
        "request_id",
        "model",
        "quart",
        "r2_score",
        "prediction_parsed",
        "avg_speed_kmh",
        distance_label,
        "altitude_gain",
    )


@job
def route_what_if(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> DataFrame:
    """Compare each request's finish time in both directions and at +/-20 watts, using the ridge model."""
    scenarios, prefixes = load_prepared_requests(spark, data_dir, gpx_folder)
    features_df = with_route_features(
        expand_scenarios(scenarios), filter_full_routes(prefixes)
    )
    ridge_models = filter_valid_models(
        read_table(spark, data_dir, "saved_models").filter(F.col("model") == "Ridge")
    )
    predictions = score_with_athlete_models(features_df, ridge_models, census=scenarios)
    return predictions.select(
        "request_id",
        "reversed",
        "watts_change",
        "watt_kg",
        "predicted_seconds",
        "as_requested",
    )


@job
def train_and_time_routes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    gpx_folder: str | None = None,
) -> DataFrame:
    """Train duration models on all athletes' rides, save and reload them, and score every valid request."""
    models_path = f"{out or generate_output_path(spark, 'timing')}/timing_models"
    models, (scenarios, prefixes) = run_concurrently(
        spark,
        lambda: fit_timing_models(build_model_rows_from_tables(spark, data_dir)),
        lambda: load_prepared_requests(spark, data_dir, gpx_folder),
    )
    with CommitLog(spark, models_path).write() as commit_dir:
        save_models(spark, models, commit_dir)
    predictions = predict_with_pooled_models(
        with_route_features(scenarios, prefixes), commit_dir
    )
    return predictions.select(
        "request_id",
        "quart",
        "model",
        "distance",
        "prediction_seconds",
        "avg_speed_kmh",
    )


@job
def time_gpx_files(
    spark: SparkSession,
    gpx_folder: str,
    models_path: str,
    watts: int,
    kilos: int,
    atl: int,
    ctl: int,
    hour_of_day: int = DEFAULT_HOUR,
    avg_temperature: int = DEFAULT_TEMPERATURE,
    reverse: bool = False,
) -> DataFrame:
    """Predict one athlete's time to each GPX route quarter with the latest published models, including model scores."""
    route_files = read_gpx_folder(spark, gpx_folder)
    release_path = resolve_latest_path(spark, models_path)
    prefixes = build_nonzero_prefixes(route_files).filter(F.col("reversed") == reverse)
    scenarios = with_scenario(
        prefixes,
        hour_of_day=hour_of_day,
        avg_temperature=avg_temperature,
        watts=watts,
        kilos=kilos,
        atl=atl,
        ctl=ctl,
    )
    predictions = predict_with_pooled_models(with_features(scenarios), release_path)
    # Safe to broadcast: a training run has one metrics row per model.
    metrics = F.broadcast(
        read_metrics(spark, f"{release_path}/metrics").withColumnRenamed(
            "r2_score_mean", "r2_score"
        )
    )
    file_names = route_files.select("route_id", "file_name")
    return (
        predictions.join(metrics, "model")
        .join(file_names, "route_id")
        .select("file_name", *_TIME_COLUMNS)
    )
