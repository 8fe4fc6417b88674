"""Streaming finish-time predictions for route requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.plans.athletes.wellness import current_fitness
from chainring.plans.routes.geometry import read_routes, filter_full_routes
from chainring.plans.routes.requests import build_scenarios, build_nonzero_prefixes
from chainring.plans.routes.timing import (
    ANSWERED,
    best_timing_model,
    predict_request_durations,
    load_timing_models,
    with_status,
)
from chainring.session import run_concurrently
from chainring.sources.stored import AppendTable
from chainring.streaming.runner import read_table_stream, run_stream
from chainring.workspace import checkpoint, generate_output_path

_ANSWER_SCHEMA = "request_id BIGINT, status STRING, model STRING, prediction_seconds BIGINT, prediction_parsed STRING"


@job
def stream_route_times(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process each request once, predicting its finish time with the rider's best model or recording why it cannot.

    Routes, fitness and models are precomputed at job startup, so each batch only joins and scores.
    """
    out = out or generate_output_path(spark, "answers")
    fitness, routes, models = run_concurrently(
        spark,
        lambda: checkpoint(current_fitness(spark, data_dir)),
        lambda: checkpoint(
            filter_full_routes(build_nonzero_prefixes(read_routes(spark, data_dir)))
        ),
        lambda: checkpoint(load_timing_models(spark, data_dir, best_timing_model)),
    )
    answers = AppendTable(spark, f"{out}/answers", _ANSWER_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> None:
        scenarios = build_scenarios(answers.unseen(batch, ["request_id"]), fitness)
        validated = checkpoint(with_status(scenarios, routes, models))
        is_answered = F.col("status") == ANSWERED
        predictions = predict_request_durations(
            validated.filter(is_answered), routes, models
        )
        answers.append(
            predictions.unionByName(
                validated.filter(~is_answered), allowMissingColumns=True
            ),
            label,
        )

    run_stream(read_table_stream(spark, data_dir, "route_requests"), out, process_batch)
    return answers.read()
