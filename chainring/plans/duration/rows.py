"""Training data preparation for the duration models."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import all_of, array_of
from chainring.jobs import job
from chainring.models.features import DURATION_FEATURES, DURATION_LABEL
from chainring.operators.splits import assign_splits_and_folds
from chainring.plans.rides.summary import SUMMARY_KEY, read_summary, summary_of_tables
from chainring.sources.text import publish_csv
from chainring.workspace import checkpoint, generate_output_path

log = logging.getLogger(__name__)


def build_model_rows(summary: DataFrame) -> DataFrame:
    """Drop incomplete summary rows and select the key, unscaled ``features`` and label."""
    features = array_of(DURATION_FEATURES).alias("features")
    return summary.filter(_is_complete()).select(*SUMMARY_KEY, features, DURATION_LABEL)


def features_and_label_array() -> Column:
    """Return the ``features`` array with the label appended."""
    return F.array_append("features", F.col(DURATION_LABEL))


def read_model_rows(spark: SparkSession, summary_path: str) -> DataFrame:
    """Build model rows from a summary CSV, logging how many rows were read and dropped."""
    summary = read_summary(spark, summary_path)
    n_read, n_dropped = summary.agg(F.count("*"), F.count_if(~_is_complete())).first()
    log.info("Read %d summary rows and dropped %d incomplete ones.", n_read, n_dropped)
    return build_model_rows(summary)


def write_summary(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write a CSV summary of the rides in ``data_dir`` under ``out`` and return its path."""
    path = f"{out}/summary"
    publish_csv(summary_of_tables(spark, data_dir), path)
    return path


def build_model_rows_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model rows from the tables in ``data_dir`` and checkpoint them to avoid recomputation."""
    return checkpoint(build_model_rows(summary_of_tables(spark, data_dir)))


@job
def duration_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the summary as CSV and convert its complete rows to features and label."""
    return read_model_rows(
        spark,
        write_summary(spark, data_dir, out or generate_output_path(spark, "duration")),
    )


@job
def duration_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the model rows to a deterministic 80/20 train/test split and five cross-validation folds."""
    return assign_splits_and_folds(
        build_model_rows_from_tables(spark, data_dir).select(*SUMMARY_KEY), SUMMARY_KEY
    )


def _is_complete() -> Column:
    return all_of(map(F.isnotnull, (*SUMMARY_KEY, *DURATION_FEATURES, DURATION_LABEL)))
