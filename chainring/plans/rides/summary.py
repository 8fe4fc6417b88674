"""Per-sample slopes and ride summaries aggregated to one row per ride and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import sum_of
from chainring.functions.numeric import or_zero, positive_part
from chainring.functions.terrain import (
    SLOPE_BANDS,
    SHARE_COLUMNS,
    band_shares,
    sum_by_band,
    classify_slope,
    slope_percent,
)
from chainring.functions.times import seconds_between, utc_hour
from chainring.jobs import job
from chainring.operators.fills import carry_over_gaps
from chainring.operators.scans import FirstNonNull, RunningSum
from chainring.operators.series import Series
from chainring.plans.athletes.wellness import (
    FITNESS_FEATURES,
    REQUIRED_WELLNESS_COLUMNS,
    join_wellness,
    prepare_wellness,
    load_prepared_wellness,
)
from chainring.plans.rides.samples import (
    REQUIRED_SAMPLE_COLUMNS,
    SAMPLE_KEY,
    select_readings,
    read_samples,
    build_ride_series,
)
from chainring.sources.commits import publish
from chainring.sources.tables import column_names, read_table
from chainring.sources.text import read_csv
from chainring.workspace import generate_output_path

SLOPE_READINGS = ("distance", "altitude")
SUMMARY_READINGS = (*SLOPE_READINGS, "temperature")

SUMMARY_KEY = ("athlete_id", "activity_id", "ride_date")
_EFFORT_SCHEMA = """athlete_id BIGINT, activity_id BIGINT, ride_date DATE, distance_meters DOUBLE, elevation_gain DOUBLE,
    duration_seconds DOUBLE, hour_of_day INT"""
_CONDITIONS_SCHEMA = ", ".join(
    f"{name} DOUBLE" for name in ("avg_temperature", *SHARE_COLUMNS)
)
RIDE_DAY_SCHEMA = f"{_EFFORT_SCHEMA}, {_CONDITIONS_SCHEMA}"
SUMMARY_SCHEMA = f"{_EFFORT_SCHEMA}, atl_start DOUBLE, ctl_start DOUBLE, watt_kg DOUBLE, {_CONDITIONS_SCHEMA}"


def with_slopes(rides: Series) -> Series:
    """Add each sample's ``distance_diff``, ``altitude_diff``, ``slope`` and ``slope_color``.

    Null distance and altitude are treated as 0, so a sensor dropout causes a spike. Existing duration
    models were trained with this behaviour. Fill the gaps first with ``carry_over_gaps`` to avoid spikes.
    """
    return (
        rides.with_columns(distance=or_zero("distance"), altitude=or_zero("altitude"))
        .with_changes(distance_diff="distance", altitude_diff="altitude")
        .with_columns(
            distance_diff=or_zero("distance_diff"),
            altitude_diff=or_zero("altitude_diff"),
        )
        .with_columns(slope=slope_percent("altitude_diff", "distance_diff"))
        .with_columns(slope_color=classify_slope("slope"))
    )


def summarize_rides(rides: Series, wellness: DataFrame) -> DataFrame:
    """Aggregate to one row per athlete, activity and UTC date, dropping rows missing temperature or fitness values.

    For multi-day rides, duration is measured from the ride's start and band shares cover the whole
    ride. Shares weight each sample by its cumulative distance reading, as existing duration models
    expect. Wellness data is joined after aggregation, so the samples are shuffled only once.
    """
    return with_fitness(aggregate_ride_days(rides), wellness)


def aggregate_ride_days(
    rides: Series, share_weight: str = "distance", reached: str = "distance"
) -> DataFrame:
    """Compute the sample-derived summary metrics per ride and date.

    Distance is the maximum of the column named by ``reached``. Band shares are weighted by ``share_weight``.
    """
    ride_days = with_slopes(rides).per_key(
        lambda samples: samples.groupBy("activity_id", "athlete_id", "ride_date").agg(
            F.max(reached).alias("distance_meters"),
            F.sum(positive_part("altitude_diff")).alias("elevation_gain"),
            F.avg("temperature").alias("avg_temperature"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *sum_by_band(share_weight),
        )
    )
    ride_window = Window.partitionBy("activity_id")
    ride_days = ride_days.withColumns(
        {
            "duration_seconds": seconds_between(
                F.min("first_ts").over(ride_window), "last_ts"
            ),
            "hour_of_day": utc_hour("first_ts"),
            **{band: F.sum(band).over(ride_window) for band in SLOPE_BANDS},
        }
    )
    return ride_days.select("*", *band_shares(sum_of(SLOPE_BANDS))).select(
        *column_names(RIDE_DAY_SCHEMA)
    )


def with_fitness(ride_days: DataFrame, wellness: DataFrame) -> DataFrame:
    """Join daily fitness features to ``aggregate_ride_days`` output, dropping rows missing temperature or fitness."""
    joined = join_wellness(ride_days, wellness, FITNESS_FEATURES)
    return joined.dropna(subset=["avg_temperature", *FITNESS_FEATURES]).select(
        *column_names(SUMMARY_SCHEMA)
    )


def sum_distance_by_band(rides: Series) -> DataFrame:
    """Count samples and sum forward distance in metres per slope band, returning seven rows per ride.

    Steps adjacent to a null distance reading add no distance.
    """
    count_exprs = [
        F.count_if(F.col("slope_color") == band).alias(f"n_{band}")
        for band in SLOPE_BANDS
    ]
    distance_exprs = sum_by_band(positive_part("measured_step"))
    rides_with_slopes = with_slopes(rides.with_changes(measured_step="distance"))
    totals = rides_with_slopes.per_key(
        lambda samples: samples.groupBy("activity_id").agg(
            *count_exprs, *distance_exprs
        )
    )
    band_structs = [
        F.struct(
            F.lit(band).alias("slope_color"),
            F.lit(band_no).alias("band_no"),
            F.col(f"n_{band}").alias("n_samples"),
            F.col(band).alias("meters"),
            F.try_divide(band, "total").alias("share"),
        )
        for band_no, band in enumerate(SLOPE_BANDS)
    ]
    return totals.withColumn("total", sum_of(SLOPE_BANDS)).select(
        "activity_id", F.inline(F.array(*band_structs))
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a ride summary from CSV."""
    return read_csv(spark, path, SUMMARY_SCHEMA)


def summary_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all rides in ``data_dir`` without writing the result."""
    rides = build_ride_series(read_samples(spark, data_dir, SUMMARY_READINGS))
    return summarize_rides(rides, load_prepared_wellness(spark, data_dir))


@job
def activity_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per ride and day with distance, elevation gain, duration, fitness, temperature and band shares."""
    samples = read_table(spark, data_dir, "ride_samples", REQUIRED_SAMPLE_COLUMNS)
    wellness = prepare_wellness(
        read_table(spark, data_dir, "wellness_days", REQUIRED_WELLNESS_COLUMNS)
    )
    summary = summarize_rides(
        build_ride_series(select_readings(samples, SUMMARY_READINGS)), wellness
    )
    return publish(
        summary, f"{out or generate_output_path(spark, 'summary')}/activity_summary"
    )


@job
def activity_summary_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rides consistently with routes: dropouts add no elevation gain, and shares use step distance.

    Distance is the running sum of positive distance deltas, so an odometer reset loses no distance.
    """
    rides = (
        carry_over_gaps(
            build_ride_series(read_samples(spark, data_dir, SUMMARY_READINGS)),
            SLOPE_READINGS,
        )
        .with_changes(step="distance")
        .with_columns(step=positive_part("step"))
        .with_scans(ridden=RunningSum("step"))
    )
    ride_days = aggregate_ride_days(rides, share_weight="step", reached="ridden")
    return with_fitness(ride_days, load_prepared_wellness(spark, data_dir))


@job
def sample_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's distance and altitude deltas, slope, slope band and seconds since the ride started."""
    rides = with_slopes(
        build_ride_series(read_samples(spark, data_dir, SLOPE_READINGS)).with_scans(
            start=FirstNonNull("ts")
        )
    )
    elapsed = seconds_between("start", "ts").alias("elapsed_time")
    return rides.rows.select(
        *SAMPLE_KEY, "distance_diff", "altitude_diff", "slope", "slope_color", elapsed
    )


@job
def band_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in metres per ride and slope band."""
    return sum_distance_by_band(
        build_ride_series(read_samples(spark, data_dir, SLOPE_READINGS))
    )
