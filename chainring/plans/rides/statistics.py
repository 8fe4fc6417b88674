"""Aggregate statistics across rides: power curves, sensor quantiles and active rider counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.times import seconds_between, utc_date
from chainring.jobs import job
from chainring.operators.scans import FirstNonNull
from chainring.operators.series import Series
from chainring.plans.ingest.feeds import list_activities
from chainring.plans.periods import DEFAULT_RUN_DAY, DEFAULT_START_DATE, Season
from chainring.plans.rides.samples import (
    SAMPLE_ORDER,
    read_samples,
    build_ride_series,
    clean_samples_by_activity,
    timed_samples,
)
from chainring.plans.rides.summary import SLOPE_READINGS, with_slopes
from chainring.sources.tables import read_table

# Sports, lookback period and effort durations used for power curves.
CURVE_SPORTS = ("Ride", "VirtualRide")
CURVE_DAYS = 90
EFFORT_SECONDS = (5, 30, 60, 300, 1200)

QUANTILE_MEASURES = ("power", "heart_rate", "cadence")
QUANTILE_PERCENTS = (5, 25, 50, 75, 95)
# Quantile sketches have a rank error of at most 1 / 2000; HyperLogLog counts have a relative error of about 0.8%.
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 14


def compute_best_efforts(rides: Series) -> DataFrame:
    """Compute the maximum rolling mean power per ride and effort duration, omitting durations longer than the ride."""
    time_windows = {f"mean_{seconds}": ("power", seconds) for seconds in EFFORT_SECONDS}
    efforts = rides.with_scans(start=FirstNonNull("ts")).with_time_means(
        "ts", **time_windows
    )
    elapsed = seconds_between("start", "ts")
    best_effort_structs = [
        F.struct(
            F.lit(seconds).alias("duration_seconds"),
            F.max(F.when(elapsed >= seconds, F.col(f"mean_{seconds}"))).alias("power"),
        )
        for seconds in EFFORT_SECONDS
    ]
    by_ride = efforts.per_key(
        lambda samples: samples.groupBy("activity_id").agg(
            F.array(*best_effort_structs).alias("bests")
        )
    )
    return by_ride.select("activity_id", F.inline("bests")).filter(F.isnotnull("power"))


def estimate_band_quantiles(rides: Series) -> DataFrame:
    """Compute approximate quantiles and non-null counts, with one row per slope band, measure and percentile."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            F.percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in QUANTILE_MEASURES
    ]
    estimates_by_percent = F.map_from_arrays(
        F.lit(list(QUANTILE_PERCENTS)), "estimates"
    )
    band_stats = (
        with_slopes(rides)
        .rows.groupBy("slope_color")
        .agg(F.array(*measure_structs).alias("measures"))
    )
    return (
        band_stats.select("slope_color", F.inline("measures"))
        .select("*", F.explode(estimates_by_percent).alias("percent", "estimate"))
        .select("slope_color", "measure", "percent", "n_values", "estimate")
    )


def count_riders(samples: DataFrame) -> DataFrame:
    """Count samples (including duplicates) and estimate distinct athletes and rides per day, per month and overall."""
    ride_days = (
        timed_samples(samples).groupBy("ride_date", "athlete_id", "activity_id").count()
    )
    daily_sketches = ride_days.groupBy(
        F.col("ride_date").cast("string").alias("day")
    ).agg(
        F.sum("count").alias("n_delivered"),
        F.hll_sketch_agg("athlete_id", _SKETCH_BITS).alias("athletes"),
        F.hll_sketch_agg("activity_id", _SKETCH_BITS).alias("activities"),
    )
    month = F.regexp_replace("day", r"-\d\d$", "")
    periods = F.map_from_arrays(
        F.lit(["day", "month", "all"]), F.array("day", month, F.lit("all"))
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("athletes", "activities")
    ]
    period_sketches = daily_sketches.select(
        "*", F.explode(periods).alias("grain", "period")
    )
    return period_sketches.groupBy("period", "grain").agg(
        F.sum("n_delivered").alias("n_delivered"), *estimates
    )


@job
def power_curves(
    spark: SparkSession,
    data_dir: str,
    start_date: str = DEFAULT_START_DATE,
    run_day: str = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Compute each athlete's best mean power per effort duration over the last 90 days, with the ride it came from."""
    season = Season.parse(start_date, run_day)
    is_recent = utc_date("start_time").between(
        season.run_day - dt.timedelta(days=CURVE_DAYS - 1), season.run_day
    )
    activities = list_activities(read_table(spark, data_dir, "activity_feed"), season)
    eligible_activities = activities.filter(
        F.col("sport").isin(*CURVE_SPORTS) & is_recent
    ).select("activity_id", "athlete_id")
    rides = clean_samples_by_activity(read_samples(spark, data_dir, ["power"])).join(
        eligible_activities.select("activity_id")
    )
    efforts = compute_best_efforts(Series.of(rides, SAMPLE_ORDER))
    power_desc_key = F.struct(-F.col("power"), "activity_id")
    return (
        efforts.join(eligible_activities, "activity_id")
        .groupBy("athlete_id", "duration_seconds")
        .agg(
            F.max("power").alias("best_power"),
            F.min_by("activity_id", power_desc_key).alias("activity_id"),
        )
    )


@job
def sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of power, heart rate and cadence in each slope band, from mergeable sketches."""
    return estimate_band_quantiles(
        build_ride_series(
            read_samples(spark, data_dir, [*SLOPE_READINGS, *QUANTILE_MEASURES])
        )
    )


@job
def active_riders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct athletes and rides per day, per month and overall, by merging daily sketches."""
    return count_riders(read_samples(spark, data_dir, readings=[]))
