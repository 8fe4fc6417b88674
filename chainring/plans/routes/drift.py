"""Feature drift between the duration models' training data and prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.models.features import DURATION_FEATURES
from chainring.plans.duration.rows import build_model_rows_from_tables
from chainring.plans.routes.requests import request_features
from chainring.session import run_concurrently

# Tolerance for the training range check, since shares reach 1 only up to floating-point error.
_TOLERANCE = 1e-9


def compute_feature_drift(
    training_rows: DataFrame, request_rows: DataFrame
) -> DataFrame:
    """Compute the training mean, request mean and drift metrics for each element of ``features``.

    ``shift`` is the difference of the means in training standard deviations, null for a constant feature.
    ``n_outside`` counts request values outside the training range, where a forest model cannot
    extrapolate. The broadcast side of the join has only one row per feature.
    """
    exploded_features = F.posexplode("features").alias("place", "value")
    training_values = training_rows.select(exploded_features)
    request_values = request_rows.select(exploded_features)
    training_stats = training_values.groupBy("place").agg(
        F.avg("value").alias("training_mean"),
        F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias(
            "deviation"
        ),
        (F.min("value") - _TOLERANCE).alias("low"),
        (F.max("value") + _TOLERANCE).alias("high"),
    )
    drift_stats = (
        request_values.join(F.broadcast(training_stats), "place")
        .groupBy("place", "training_mean", "deviation")
        .agg(
            F.avg("value").alias("request_mean"),
            F.count("*").alias("n_values"),
            F.count_if(~F.col("value").between(F.col("low"), F.col("high"))).alias(
                "n_outside"
            ),
        )
    )
    feature = F.get(F.lit(list(DURATION_FEATURES)), "place").alias("feature")
    shift = F.try_divide(
        F.col("request_mean") - F.col("training_mean"), "deviation"
    ).alias("shift")
    return drift_stats.select(
        feature, "training_mean", "request_mean", shift, "n_values", "n_outside"
    )


@job
def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between route requests and the duration models' training data."""
    training_rows, request_rows = run_concurrently(
        spark,
        lambda: build_model_rows_from_tables(spark, data_dir),
        lambda: request_features(spark, data_dir),
    )
    return compute_feature_drift(training_rows, request_rows)
