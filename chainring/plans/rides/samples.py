"""Sensor sample cleaning, per-ride time series, and the raw export joined with wellness data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.numeric import finite_or_null, or_zero
from chainring.functions.times import utc_date, utc_hour
from chainring.jobs import job
from chainring.operators.joins import MAX_BROADCAST_KEYS, with_broadcast_hint
from chainring.operators.series import Series
from chainring.operators.skew import (
    SkewSplit,
    split_skewed_keys,
    estimate_num_partitions,
)
from chainring.plans.athletes.wellness import (
    WELLNESS_VALUE_COLUMNS,
    count_daily_samples_with_wellness,
    load_prepared_wellness,
)
from chainring.session import run_concurrently
from chainring.sources.commits import publish
from chainring.sources.tables import (
    POSITION_COLUMNS,
    READING_COLUMNS,
    SCHEMAS,
    SENSOR_SCHEMA,
    column_names,
    read_table,
)
from chainring.sources.text import publish_csv, read_csv, read_csv_by_name
from chainring.workspace import checkpoint, generate_output_path

SAMPLE_KEY = ("activity_id", "seq")
# The device's sequence number breaks ties between equal timestamps.
SAMPLE_ORDER = ("ts", "seq")
_RAW_ORDER = ("activity_id", *SAMPLE_ORDER)
REQUIRED_SAMPLE_COLUMNS = (
    "activity_id",
    "athlete_id",
    "seq",
    "ts",
    "distance",
    "altitude",
)

RAW_SCHEMA = f"""activity_id BIGINT, seq BIGINT, athlete_id BIGINT, ts TIMESTAMP, ride_date DATE, hour_of_day INT,
    {SENSOR_SCHEMA}, {", ".join(f"{name} DOUBLE" for name in WELLNESS_VALUE_COLUMNS)}"""
# Exports that fit in a spreadsheet stay uncompressed. Larger ones are read programmatically, so they are compressed.
MAX_PLAIN_ROWS = 2**20
# Casting daily wellness values to strings roughly doubles their broadcast size.
MAX_TEXT_DAYS = MAX_BROADCAST_KEYS // 2


def select_readings(samples: DataFrame, readings: Sequence[str]) -> DataFrame:
    """Select the ID columns, the timestamp and the given reading columns.

    Very long rides are checkpointed, and Catalyst cannot push column pruning through a checkpoint.
    """
    return samples.select(*SAMPLE_KEY, "athlete_id", "ts", *readings)


def read_samples(
    spark: SparkSession,
    data_dir: str,
    readings: Sequence[str] = (*READING_COLUMNS, *POSITION_COLUMNS),
) -> DataFrame:
    """Read the uncleaned samples from ``data_dir`` with the given reading columns."""
    return select_readings(read_table(spark, data_dir, "ride_samples"), readings)


def nullify_non_finite_readings(samples: DataFrame) -> DataFrame:
    """Replace NaN and infinite readings with null."""
    return samples.withColumns(
        {
            name: finite_or_null(name)
            for name in READING_COLUMNS
            if name in samples.columns
        }
    )


def timed_samples(samples: DataFrame) -> DataFrame:
    """Drop null timestamps, nullify non-finite readings, and add ``ride_date`` and ``hour_of_day``. Keeps duplicates."""
    timestamped = nullify_non_finite_readings(samples.filter(F.isnotnull("ts")))
    return timestamped.withColumns(
        {"ride_date": utc_date("ts"), "hour_of_day": utc_hour("ts")}
    )


def untimed_samples(samples: DataFrame) -> DataFrame:
    """Return the deduplicated samples with a null timestamp, tagged with a quarantine ``reason``."""
    return (
        samples.filter(F.isnull("ts"))
        .dropDuplicates(list(SAMPLE_KEY))
        .withColumn("reason", F.lit("no_time"))
    )


def distinct_samples(samples: DataFrame) -> SkewSplit:
    """Return the deduplicated samples as a ``SkewSplit`` keyed by activity."""
    return split_skewed_keys(samples, "activity_id").distinct(["seq"])


def clean_samples_by_activity(samples: DataFrame) -> SkewSplit:
    """Return the output of ``timed_samples`` as a ``SkewSplit`` keyed by activity."""
    return split_skewed_keys(
        timed_samples(samples), "activity_id", census=samples
    ).in_small_tasks()


def build_ride_series(samples: DataFrame, among: DataFrame | None = None) -> Series:
    """Build a deduplicated time series per activity, optionally restricted to the activities in ``among``."""
    rides = clean_samples_by_activity(samples)
    return Series.of(
        rides if among is None else rides.join(among, "left_semi"), SAMPLE_ORDER
    )


def write_clean_samples(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Validate CSV sensor records, write the clean table, and quarantine records without a timestamp."""
    # CSV parsing costs more than all downstream steps, so checkpoint to parse only once.
    records = checkpoint(
        read_csv_by_name(
            spark, csv_path, SCHEMAS["ride_samples"], REQUIRED_SAMPLE_COLUMNS
        )
    )
    numbered = build_ride_series(records).rows.withColumnRenamed("place", "sample_no")
    clean = numbered.select(
        *SAMPLE_KEY,
        "athlete_id",
        "sample_no",
        "ts",
        "ride_date",
        "hour_of_day",
        *READING_COLUMNS,
        *POSITION_COLUMNS,
    )
    published, _ = run_concurrently(
        spark,
        lambda: publish(clean, f"{out}/clean_samples"),
        lambda: publish(untimed_samples(records), f"{out}/quarantine/samples"),
    )
    return published


def export_raw(samples: DataFrame, wellness: DataFrame, path: str) -> None:
    """Publish the deduplicated ``timed_samples``, joined with daily wellness data, as globally sorted CSV.

    Range partitioning for the sort co-locates duplicates, so deduplication needs no extra shuffle.
    If the wellness data is small enough to broadcast, it is joined after that shuffle and cast to
    strings once per day rather than once per sample.
    """
    join_keys = ["athlete_id", "ride_date"]
    daily_wellness = checkpoint(
        count_daily_samples_with_wellness(timed_samples(samples), wellness)
    )
    n_days, n_rows = daily_wellness.agg(F.count("*"), or_zero(F.sum("count"))).first()
    if n_days <= MAX_TEXT_DAYS:
        wellness_strings = daily_wellness.withColumns(
            {name: F.col(name).cast("string") for name in WELLNESS_VALUE_COLUMNS}
        )
        raw = timed_samples(_deduplicate_samples(samples, n_rows)).join(
            F.broadcast(wellness_strings), join_keys, "left"
        )
    else:
        raw = _deduplicate_samples(
            timed_samples(samples).join(
                with_broadcast_hint(daily_wellness, n_days), join_keys, "left"
            ),
            n_rows,
        )
    _publish_sorted(raw, n_rows, path)


def publish_raw(raw: DataFrame, path: str) -> None:
    """Publish the same output as ``export_raw`` from ``timed_samples`` already joined with wellness data."""
    n_rows = raw.count()
    _publish_sorted(_deduplicate_samples(raw, n_rows), n_rows, path)


def _deduplicate_samples(samples: DataFrame, n_rows: int) -> DataFrame:
    """Range-partition the samples by the raw table's sort key and drop duplicates."""
    n_partitions = estimate_num_partitions(samples.sparkSession, n_rows)
    partitioned = (
        samples.repartitionByRange(n_partitions, *_RAW_ORDER)
        if n_partitions
        else samples.repartitionByRange(*_RAW_ORDER)
    )
    return partitioned.dropDuplicates(list(_RAW_ORDER))


def _publish_sorted(raw: DataFrame, n_rows: int, path: str) -> None:
    sorted_samples = raw.select(*column_names(RAW_SCHEMA)).sortWithinPartitions(
        *_RAW_ORDER
    )
    publish_csv(sorted_samples, path, compressed=n_rows > MAX_PLAIN_ROWS)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw table written by ``export_raw``."""
    return read_csv(spark, path, RAW_SCHEMA)


@job
def clean_samples(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Land the sensor records as CSV, validate them and write the clean table, with samples numbered per ride."""
    out = out or generate_output_path(spark, "samples")
    publish_csv(
        read_table(spark, data_dir, "ride_samples", REQUIRED_SAMPLE_COLUMNS),
        f"{out}/landing/samples",
    )
    return write_clean_samples(spark, f"{out}/landing/samples", out)


@job
def raw_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the samples with daily wellness data, overwriting the previous export, and read the result back."""
    path = f"{out or generate_output_path(spark, 'export')}/raw"
    export_raw(
        read_samples(spark, data_dir), load_prepared_wellness(spark, data_dir), path
    )
    return read_raw(spark, path)
