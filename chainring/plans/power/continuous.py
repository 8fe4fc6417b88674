"""Power features over each athlete's full history, computed without sorting samples per athlete.

Each ride is processed independently. State crosses ride boundaries through a table with one row
per ride: the preceding readings, cumulative ascent, last non-null values and trailing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import alias_columns
from chainring.functions.numeric import or_zero, positive_part
from chainring.functions.times import seconds_between
from chainring.jobs import job
from chainring.models.features import POWER_READINGS
from chainring.operators.scans import (
    PreviousNonNull,
    FirstNonNull,
    SeriesMax,
    RunningSum,
)
from chainring.operators.series import Series
from chainring.operators.skew import SkewSplit, split_skewed_keys
from chainring.plans.athletes.wellness import (
    FITNESS_FEATURES,
    load_prepared_wellness,
    join_wellness_by_key,
)
from chainring.plans.ingest.feeds import get_paired_activity_ids
from chainring.plans.power.features import (
    DIFF_COLUMNS,
    FEATURE_ROW_COLUMNS,
    FILL_COLUMNS,
    ROLLING_MEANS,
    filter_usable_rows,
)
from chainring.plans.rides.samples import SAMPLE_ORDER, read_samples, timed_samples
from chainring.sources.tables import read_table
from chainring.workspace import checkpoint

_RIDE_KEY = ("activity_id", "athlete_id")
_SMOOTHED_COLUMNS = sorted({column for column, _ in ROLLING_MEANS.values()})
_TAIL_ROWS = max(size for _, size in ROLLING_MEANS.values()) - 1


def build_continuous_features(samples: SkewSplit, left_out: DataFrame) -> DataFrame:
    """Build features from samples joined with wellness, treating each athlete's rides as one series in ID order.

    ``samples`` is keyed by ``ride``, a struct of activity and athlete IDs, because one activity may contain samples
    from two athletes. Activities in ``left_out`` contribute to the series but are excluded from the output.
    """
    rides = (
        Series.of(samples, SAMPLE_ORDER)
        .with_changes(**DIFF_COLUMNS)
        .with_columns(
            readings=F.struct(*DIFF_COLUMNS.values()),
            distance_meters=F.col("distance"),
            climb=positive_part("altitude_diff"),
        )
        .with_scans(
            own_ascent=RunningSum("climb"),
            last_place=SeriesMax("place"),
            **{f"before_{name}": PreviousNonNull(name) for name in FILL_COLUMNS},
        )
        .with_columns(
            **{name: F.coalesce(name, f"before_{name}") for name in FILL_COLUMNS}
        )
    )
    carryover_df = _compute_carryover(
        checkpoint(rides.per_key(_summarize_ride_boundaries))
    )
    carryover_df = carryover_df.join(left_out, "activity_id", "left_anti").drop(
        "activity_id"
    )
    carryover = F.col("carry")
    is_first_row = F.col("place") == 0
    features = (
        rides.join(carryover_df)
        .with_columns(
            **{name: F.coalesce(name, carryover[name]) for name in FILL_COLUMNS},
            ascent_meters=carryover.ascent + F.col("own_ascent"),
            grade_diff=or_zero(
                F.when(is_first_row, carryover.grade_diff).otherwise(
                    F.col("grade_diff")
                )
            ),
            seconds_from_start=seconds_between(carryover.start, "ts"),
            **{
                f"lead_in_{name}": _aggregate_lookback(carryover.lead_in[column], size)
                for name, (column, size) in ROLLING_MEANS.items()
            },
        )
        .drop("carry")
        .with_row_means(**ROLLING_MEANS)
        .with_columns(
            **{
                name: _mean_with_lookback(name, size)
                for name, (_, size) in ROLLING_MEANS.items()
            }
        )
    )
    return features.rows.select(*FEATURE_ROW_COLUMNS).drop("place")


@job
def power_features_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features over each athlete's full history as a single series, for models trained that way."""
    paired_ids = get_paired_activity_ids(
        read_table(spark, data_dir, "planned_workouts")
    )
    samples = timed_samples(read_samples(spark, data_dir, POWER_READINGS)).withColumn(
        "ride", F.struct(*_RIDE_KEY)
    )
    enriched_samples = join_wellness_by_key(
        samples, load_prepared_wellness(spark, data_dir), FITNESS_FEATURES, key="ride"
    )
    return filter_usable_rows(
        build_continuous_features(enriched_samples, left_out=paired_ids)
    )


def _summarize_ride_boundaries(samples: DataFrame) -> DataFrame:
    """Aggregate each ride into one row with the boundary state that other rides depend on."""
    in_tail = F.col("last_place") - F.col("place") < _TAIL_ROWS
    return samples.groupBy("ride", *_RIDE_KEY).agg(
        F.min("ts").alias("first_ts"),
        F.min_by("readings", "place").alias("opening"),
        F.max_by("readings", "place").alias("closing"),
        F.sum("climb").alias("climb"),
        F.sort_array(
            F.collect_list(F.when(in_tail, F.struct("place", *_SMOOTHED_COLUMNS)))
        ).alias("tail"),
        *(FirstNonNull(name).summary().alias(f"first_{name}") for name in FILL_COLUMNS),
        *(
            PreviousNonNull(name).summary().alias(f"last_{name}")
            for name in FILL_COLUMNS
        ),
    )


def _compute_carryover(ride_boundaries: DataFrame) -> DataFrame:
    """Compute each ride's ``carry`` struct: fill values for leading nulls and state accumulated from earlier rides."""
    previous_ride = F.get("previous", 0)
    boundary_diffs = {
        name: F.col("opening")[reading] - previous_ride.closing[reading]
        for name, reading in DIFF_COLUMNS.items()
    }
    history = (
        Series.of(split_skewed_keys(ride_boundaries, "athlete_id"), ["activity_id"])
        .with_columns(ending=F.struct("closing", "climb"))
        .with_earlier(previous=("ending", 1))
        .with_columns(
            gained=or_zero(previous_ride.climb)
            + positive_part(boundary_diffs["altitude_diff"]),
            first_distance_diff=F.coalesce(
                boundary_diffs["distance_diff"], "first_distance_diff"
            ),
            last_distance_diff=F.coalesce(
                "last_distance_diff", boundary_diffs["distance_diff"]
            ),
        )
        .with_scans(
            ascent=RunningSum("gained"),
            start=FirstNonNull("first_ts"),
            **{
                f"before_{name}": PreviousNonNull(f"last_{name}")
                for name in FILL_COLUMNS
            },
            **{
                f"earliest_{name}": FirstNonNull(f"first_{name}")
                for name in FILL_COLUMNS
            },
        )
        .with_columns(
            **{
                name: F.coalesce(f"before_{name}", f"earliest_{name}")
                for name in FILL_COLUMNS
            }
        )
        .with_columns(
            distance_diff=F.coalesce(boundary_diffs["distance_diff"], "distance_diff"),
            grade_diff=boundary_diffs["grade_diff"],
            tail=F.transform(
                "tail",
                lambda row: F.struct(
                    *alias_columns(
                        {c: F.coalesce(row[c], c) for c in _SMOOTHED_COLUMNS}
                    )
                ),
            ),
        )
        .with_earlier(tails=("tail", _TAIL_ROWS))
        .with_columns(lead_in=F.slice(F.reverse(F.flatten("tails")), 1, _TAIL_ROWS))
    )
    carryover = F.struct(*FILL_COLUMNS, "grade_diff", "ascent", "start", "lead_in")
    return checkpoint(
        history.rows.select("ride", "activity_id", carryover.alias("carry"))
    )


def _aggregate_lookback(lookback_values: Column, window_size: int) -> Column:
    """Count and sum the values from earlier rides, given newest first, that fall within a row's rolling window."""
    values = F.slice(lookback_values, 1, (window_size - 1 - F.col("place")).cast("int"))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(
        F.col("place") < window_size - 1,
        F.struct(F.size(values).alias("n"), total.alias("total")),
    )


def _mean_with_lookback(name: str, window_size: int) -> Column:
    lookback = F.col(f"lead_in_{name}")
    n_ride_rows = F.least(F.col("place") + 1, F.lit(window_size))
    return F.coalesce(
        (F.col(name) * n_ride_rows + lookback.total) / (n_ride_rows + lookback.n), name
    )
