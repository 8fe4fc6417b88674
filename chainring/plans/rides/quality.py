"""Data quality reports on the completeness and validity of ride samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import alias_columns, count_true, sum_of
from chainring.functions.numeric import (
    is_finite,
    is_infinite,
    is_missing,
    or_zero,
    positive_part,
)
from chainring.functions.times import utc_date
from chainring.jobs import job
from chainring.models.features import POWER_READINGS
from chainring.operators.scans import PreviousNonNull, position_if_not_null
from chainring.operators.series import Series
from chainring.plans.athletes.wellness import (
    FITNESS_FEATURES,
    join_wellness,
    load_prepared_wellness,
)
from chainring.plans.rides.samples import (
    distinct_samples,
    read_samples,
    build_ride_series,
)
from chainring.sources.tables import RECORD_COLUMNS


def count_missing_values(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's null, NaN and infinite values after deduplication, and activities with no valid value."""
    dtypes = dict(samples.dtypes)
    ride_aggs, column_stats = {"n_rows": F.count("*")}, []
    for name in columns:
        numeric_col = F.col(name) if dtypes[name] == "double" else F.lit(0.0)
        checks = {
            "n_null": F.isnull(name),
            "n_nan": F.isnan(numeric_col),
            "n_infinite": is_infinite(numeric_col),
        }
        ride_aggs |= {
            f"{name}_{metric}": F.count_if(condition)
            for metric, condition in checks.items()
        }
        all_invalid = sum_of(f"{name}_{metric}" for metric in checks) == F.col("n_rows")
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                or_zero(F.sum("n_rows")).alias("n_rows"),
                *(
                    or_zero(F.sum(f"{name}_{metric}")).alias(metric)
                    for metric in checks
                ),
                F.count_if(all_invalid).alias("n_activities_without"),
            )
        )
    ride_stats = distinct_samples(samples).per_key(
        lambda df: df.groupBy("activity_id").agg(*alias_columns(ride_aggs))
    )
    return ride_stats.agg(F.array(*column_stats).alias("lines")).select(
        F.inline("lines")
    )


def validate_power_inputs(samples: DataFrame, wellness: DataFrame) -> DataFrame:
    """Count missing and infinite values in the power model's raw inputs for each ride, and assign a verdict.

    Wellness values are constant within a day, so samples are aggregated by day before the join.
    """
    n_missing_readings = count_true(map(is_missing, POWER_READINGS))
    daily_stats = distinct_samples(samples.filter(F.isnotnull("ts"))).per_key(
        lambda df: df.groupBy(
            "activity_id", "athlete_id", utc_date("ts").alias("ride_date")
        ).agg(
            F.count("*").alias("n"),
            F.sum(n_missing_readings).alias("missing"),
            F.sum(count_true(map(is_infinite, POWER_READINGS))).alias("infinite"),
            F.count_if(n_missing_readings > 0).alias("incomplete"),
            *(
                F.bool_or(is_finite(name)).alias(f"has_{name}")
                for name in POWER_READINGS
            ),
        )
    )
    daily_stats = join_wellness(daily_stats, wellness, FITNESS_FEATURES)
    daily_stats = daily_stats.withColumns(
        {f"has_{name}": is_finite(name) for name in FITNESS_FEATURES}
    )

    n_samples = F.col("n")
    n_missing_fitness = count_true(map(is_missing, FITNESS_FEATURES))
    n_infinite_fitness = count_true(map(is_infinite, FITNESS_FEATURES))
    empty_column_names = [
        F.when(~F.bool_or(f"has_{name}"), name)
        for name in sorted((*POWER_READINGS, *FITNESS_FEATURES))
    ]
    ride_stats = daily_stats.groupBy("activity_id").agg(
        F.sum(n_samples).alias("n_samples"),
        F.sum(F.col("missing") + n_samples * n_missing_fitness).alias("missing_cells"),
        F.sum(F.col("infinite") + n_samples * n_infinite_fitness).alias(
            "infinite_cells"
        ),
        F.sum(
            F.when(n_missing_fitness > 0, n_samples).otherwise(F.col("incomplete"))
        ).alias("incomplete_rows"),
        F.array_compact(F.array(*empty_column_names)).alias("empty_columns"),
    )
    verdict = (
        F.when(F.col("infinite_cells") > 0, "infinite")
        .when(F.size("empty_columns") > 0, "unfillable")
        .when(F.col("missing_cells") > 0, "fillable")
        .otherwise("complete")
    )
    return ride_stats.withColumn("verdict", verdict)


def audit_altitude_gaps(rides: Series) -> DataFrame:
    """Report each ride's altitude dropouts, and its elevation gain with gaps zero-filled and forward-filled."""
    lagged_rides = rides.with_columns(
        known_place=position_if_not_null("altitude")
    ).with_scans(
        last_altitude=PreviousNonNull("altitude"),
        last_place=PreviousNonNull("known_place"),
    )
    altitude, position, last_altitude, last_position = map(
        F.col, ("altitude", "place", "last_altitude", "last_place")
    )
    previous_or_zero = F.when(last_position == position - 1, last_altitude).when(
        position > 0, 0.0
    )
    gap_length = F.when(
        altitude.isNull(), position - F.coalesce(last_position, F.lit(-1))
    ).otherwise(0)
    return lagged_rides.per_key(
        lambda samples: samples.groupBy("activity_id").agg(
            F.count("*").alias("n_samples"),
            F.count_if(altitude.isNull()).alias("n_missing"),
            F.max(gap_length).alias("longest_gap"),
            F.sum(positive_part(or_zero(altitude) - previous_or_zero)).alias(
                "gain_zero_filled"
            ),
            F.sum(positive_part(altitude - last_altitude)).alias("gain_carried"),
        )
    )


@job
def sample_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and non-finite values in every sensor column."""
    return count_missing_values(read_samples(spark, data_dir), RECORD_COLUMNS)


@job
def power_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ride's data quality for power model training: complete, fillable, unfillable or infinite."""
    return validate_power_inputs(
        read_samples(spark, data_dir, POWER_READINGS),
        load_prepared_wellness(spark, data_dir),
    )


@job
def dropout_gain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of each ride's reported elevation gain comes from zero-filling altitude dropouts."""
    return audit_altitude_gaps(
        build_ride_series(read_samples(spark, data_dir, ["altitude"]))
    )
