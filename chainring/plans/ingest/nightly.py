"""Nightly ingest and duration model retraining. The job is idempotent, so any scheduler can safely rerun it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.operators.frames import create_small_df
from chainring.plans.duration.rows import build_model_rows
from chainring.plans.duration.training import (
    METRICS_SCHEMA,
    read_metrics,
    save_run,
    tune_models,
)
from chainring.plans.ingest.run import ride_ingest
from chainring.plans.periods import (
    DEFAULT_RUN_DAY,
    DEFAULT_START_DATE,
    Season,
    midnight_after,
)
from chainring.plans.rides.summary import read_summary
from chainring.sources import files
from chainring.sources.commits import CommitLog, resolve_latest_path
from chainring.workspace import generate_output_path


@job
def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start_date: str = DEFAULT_START_DATE,
    run_day: str = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Ingest up to the run day, retrain the duration models on the stored summary and return their metrics.

    Each completed stage is committed under the run date and skipped on reruns. Models and metrics are
    published atomically to ``out/duration_models``; with too few rows to train, the previous ones are kept.
    """
    season = Season.parse(start_date, run_day)
    out = out or generate_output_path(spark, "nightly")
    run_label = f"night-{season.run_day}"
    ingest_log = CommitLog(spark, f"{out}/finished_ingests")
    release_log = CommitLog(spark, f"{out}/duration_models")

    if not ingest_log.latest(run_label):
        ride_ingest(spark, data_dir, out, start_date, run_day)
        with ingest_log.write(run_label) as commit_dir:
            files.write_json(
                spark,
                f"{commit_dir}/outputs.json",
                {"summary": resolve_latest_path(spark, f"{out}/summary")},
            )
    summary = read_summary(
        spark,
        files.read_json(spark, f"{ingest_log.latest(run_label)}/outputs.json")[
            "summary"
        ],
    )

    if not release_log.latest(run_label):
        tuned_models = tune_models(build_model_rows(summary))
        if tuned_models:
            with release_log.write(run_label) as commit_dir:
                save_run(
                    spark, tuned_models, midnight_after(season.run_day), commit_dir
                )

    release_dir = release_log.latest(run_label)
    metrics = (
        read_metrics(spark, f"{release_dir}/metrics")
        if release_dir
        else create_small_df(spark, [], METRICS_SCHEMA)
    )
    n_summaries = F.lit(summary.count()).cast("bigint").alias("n_summaries")
    return metrics.select(
        "model", n_summaries, "n_rows", "r2_score_mean", "mse_mean", "trained_at"
    )
