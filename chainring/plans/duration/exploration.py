"""Exploratory analysis of the duration training data: distributions, correlations, outliers and PCA."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.display import speed_kmh
from chainring.functions.numeric import or_zero
from chainring.jobs import job
from chainring.models.features import DURATION_FEATURES, DURATION_LABEL
from chainring.operators.frames import create_small_df
from chainring.operators.moments import compute_total_moments
from chainring.operators.ranking import exact_quantiles
from chainring.plans.duration.rows import (
    features_and_label_array,
    build_model_rows_from_tables,
)
from chainring.plans.rides.summary import SUMMARY_KEY, summary_of_tables
from chainring.workspace import checkpoint

HISTOGRAM_BINS = 10
OUTLIER_MEASURES = (
    "distance_meters",
    "elevation_gain",
    "duration_seconds",
    "speed_kmh",
)

_COLUMNS = (*DURATION_FEATURES, DURATION_LABEL)


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute the count, mean, population stddev, range, exact median and histogram of each feature and the label.

    The broadcast DataFrames have only one row per column.
    """
    long_df = df.select(
        *SUMMARY_KEY,
        F.posexplode(features_and_label_array()).alias("column_no", "value"),
    )
    medians = exact_quantiles(
        long_df, "column_no", "value", SUMMARY_KEY, {"median_value": 0.5}
    )
    ranges = long_df.groupBy("column_no").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    value, min_value, max_value = map(F.col, ("value", "min_value", "max_value"))
    bin_index = F.floor(
        or_zero(F.try_divide(value - min_value, max_value - min_value)) * HISTOGRAM_BINS
    )
    binned_df = long_df.join(F.broadcast(ranges), "column_no").withColumn(
        "bin", F.least(bin_index, F.lit(HISTOGRAM_BINS - 1))
    )
    stats_df = binned_df.groupBy("column_no", "min_value", "max_value").agg(
        F.count("*").alias("n_rows"),
        F.avg(value).alias("mean_value"),
        F.stddev_pop(value).alias("std_value"),
        F.array(*(F.count_if(F.col("bin") == i) for i in range(HISTOGRAM_BINS))).alias(
            "histogram"
        ),
    )
    column_name = F.get(F.lit(list(_COLUMNS)), "column_no").alias("column_name")
    return stats_df.join(F.broadcast(medians), "column_no").select(
        column_name,
        "n_rows",
        "mean_value",
        "std_value",
        "min_value",
        "median_value",
        "max_value",
        "histogram",
    )


def find_iqr_outliers(
    df: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per input row and measure whose value is more than 1.5 IQR outside the exact quartiles.

    The broadcast bounds have only one row per measure.
    """
    long_df = df.unpivot(list(key), list(measures), "measure", "observed")
    quartiles = exact_quantiles(
        long_df, "measure", "observed", key, {"lower": 0.25, "upper": 0.75}
    )
    q1, q3 = F.col("lower"), F.col("upper")
    margin = 1.5 * (q3 - q1)
    bounds = quartiles.select(
        "measure", (q1 - margin).alias("low_fence"), (q3 + margin).alias("high_fence")
    )
    is_within_bounds = F.col("observed").between(
        F.col("low_fence"), F.col("high_fence")
    )
    outliers = long_df.join(F.broadcast(bounds), "measure").filter(~is_within_bounds)
    return outliers.select(*key, "measure", "observed", "low_fence", "high_fence")


def correlate_columns(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label; null if either column is constant."""
    moments = compute_total_moments(df, features_and_label_array())
    records = []
    for (a, name_a), (b, name_b) in combinations(enumerate(_COLUMNS), 2):
        record = {
            "column_a": name_a,
            "column_b": name_b,
            "n_rows": moments.n if moments else 0,
        }
        if moments and moments.deviation[[a, b]].all():
            record["correlation"] = moments.correlation[a, b].clip(-1, 1)
        records.append(record)
    schema = "column_a STRING, column_b STRING, n_rows BIGINT, correlation DOUBLE"
    return create_small_df(df.sparkSession, records, schema)


def compute_principal_components(df: DataFrame) -> DataFrame:
    """Compute the principal components of the standardised features, in descending order of variance.

    The result is empty if all features are constant.
    """
    moments = compute_total_moments(df, "features")
    records = []
    if moments and moments.deviation.any():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        variances = eigenvalues[::-1].clip(min=0)
        cumulative_variances = variances.cumsum()
        records = [
            {
                "component_no": i + 1,
                "variance": variances[i],
                "explained": variances[i] / cumulative_variances[-1],
                "cumulative": cumulative_variances[i] / cumulative_variances[-1],
                "loadings": loadings * np.sign(loadings[np.abs(loadings).argmax()]),
            }
            for i, loadings in enumerate(eigenvectors.T[::-1])
        ]
    schema = "component_no INT, variance DOUBLE, explained DOUBLE, cumulative DOUBLE, loadings ARRAY<DOUBLE>"
    return create_small_df(df.sparkSession, records, schema)


@job
def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each duration feature and the label: mean, standard deviation, median, range and histogram."""
    return describe_columns(build_model_rows_from_tables(spark, data_dir))


@job
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the duration features with each other and the label to find redundant or uninformative ones."""
    return correlate_columns(build_model_rows_from_tables(spark, data_dir))


@job
def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the duration features and their explained variance."""
    return compute_principal_components(build_model_rows_from_tables(spark, data_dir))


@job
def ride_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distance, elevation gain, duration and speed outliers in the ride summary using the 1.5 IQR rule."""
    speed = speed_kmh("distance_meters", "duration_seconds")
    summary = summary_of_tables(spark, data_dir).withColumn("speed_kmh", speed)
    return find_iqr_outliers(
        checkpoint(summary.select(*SUMMARY_KEY, *OUTLIER_MEASURES)),
        SUMMARY_KEY,
        OUTLIER_MEASURES,
    )
