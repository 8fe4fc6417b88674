"""Exactly-once ingestion of ride samples and FIT files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.numeric import or_zero
from chainring.jobs import job
from chainring.operators.joins import KeySet
from chainring.plans.rides.samples import (
    SAMPLE_KEY,
    clean_samples_by_activity,
    timed_samples,
)
from chainring.session import run_concurrently
from chainring.sources.fit import decode_files, file_records, rejected_files
from chainring.sources.stored import AppendTable
from chainring.sources.tables import RECORD_SCHEMA, SCHEMAS, SENSOR_SCHEMA
from chainring.streaming.runner import read_table_stream, run_stream
from chainring.workspace import checkpoint, generate_output_path

_RECEIPT_SCHEMA = """activity_id BIGINT, status STRING, n_records BIGINT, first_ts TIMESTAMP, last_ts TIMESTAMP,
    max_distance DOUBLE"""


@dataclass(frozen=True)
class LandedSamples:
    """The samples added by the current batch (``fresh``) and by previous batches, if any (``earlier``)."""

    fresh: DataFrame
    earlier: DataFrame | None

    def touched_days(self, key: str) -> DataFrame:
        """Return all stored samples for each ``key`` and date that received a new sample."""
        if self.earlier is None:
            return self.fresh
        return self.fresh.unionByName(
            filter_by_keys_and_dates(
                self.earlier, KeySet.of(self.fresh, key, "ride_date")
            )
        )


class SampleStore:
    """Deduplicated, timestamped samples, partitioned by date. ``values`` is the DDL of the extra columns to store."""

    def __init__(self, spark: SparkSession, path: str, values: Sequence[str] = ()):
        columns = [
            "activity_id BIGINT, seq BIGINT, athlete_id BIGINT, ts TIMESTAMP",
            *values,
            "ride_date DATE",
        ]
        self.table = AppendTable(
            spark, path, ", ".join(columns), partition_by="ride_date"
        )

    def add(self, batch: DataFrame, label: str) -> None:
        """Append samples not yet stored. Duplicates share a date, so only the batch's date partitions are scanned."""
        if self.table.has(label):
            return
        new_samples = clean_samples_by_activity(batch).distinct(["seq"]).rows
        if not self.table.is_new():
            existing = filter_by_keys_and_dates(
                self.table.read(),
                KeySet.of(timed_samples(batch), "activity_id", "ride_date"),
            )
            new_samples = new_samples.join(
                existing.select(*SAMPLE_KEY), list(SAMPLE_KEY), "left_anti"
            )
        self.table.append(new_samples, label)

    def land(self, batch: DataFrame, label: str) -> LandedSamples:
        """``add`` a batch and return the new and previous samples. A replayed batch returns the same samples."""
        is_first_batch = self.table.is_new()
        self.add(batch, label)
        stored = self.table.read(with_label=True)
        in_batch = F.col("label") == label
        new_samples = stored.filter(in_batch).drop("label")
        previous_samples = stored.filter(~in_batch).drop("label")
        return LandedSamples(new_samples, None if is_first_batch else previous_samples)


def count_landed_samples(stored: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count each ride's stored and quarantined samples, with the date count and time range of the stored ones."""
    all_samples = stored.unionByName(quarantined, allowMissingColumns=True)
    daily_stats = all_samples.groupBy("activity_id", "ride_date").agg(
        F.count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    is_stored = F.isnotnull("ride_date")
    return daily_stats.groupBy("activity_id").agg(
        or_zero(F.sum(F.when(is_stored, F.col("n")))).alias("n_stored"),
        or_zero(F.sum(F.when(~is_stored, F.col("n")))).alias("n_quarantined"),
        F.count_if(is_stored).alias("n_dates"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def build_file_receipts(decoded: DataFrame) -> DataFrame:
    """Return each decoded file's status (rejected, empty or stored), record count, time range and max distance."""
    n_records = F.size("records").cast("bigint")
    status = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(n_records == 0, "empty")
        .otherwise("stored")
    )
    return decoded.select(
        "activity_id",
        status.alias("status"),
        n_records.alias("n_records"),
        F.array_min("records.ts").alias("first_ts"),
        F.array_max("records.ts").alias("last_ts"),
        F.array_max("records.distance").alias("max_distance"),
    )


def filter_unprocessed_files(downloads: DataFrame, receipts: AppendTable) -> DataFrame:
    """Return one download per activity with no receipt. IDs are counted first so only duplicate files are shuffled."""
    unprocessed = checkpoint(
        receipts.unseen(downloads.groupBy("activity_id").count(), ["activity_id"])
    )
    unique_keys, duplicate_keys = (
        KeySet.of(unprocessed.filter(condition), "activity_id")
        for condition in ("count = 1", "count > 1")
    )
    return unique_keys.pick(downloads).unionByName(
        duplicate_keys.pick(downloads).dropDuplicates(["activity_id"])
    )


@job
def stream_sample_landing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest samples exactly once into date partitions, quarantine null timestamps, and return counts per ride."""
    out = out or generate_output_path(spark, "landing")
    samples = SampleStore(
        spark, f"{out}/samples", [SENSOR_SCHEMA, "landed_at TIMESTAMP"]
    )
    quarantine = AppendTable(
        spark, f"{out}/quarantine/samples", SCHEMAS["ride_samples"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        null_ts_samples = quarantine.unseen(batch.filter(F.isnull("ts")), SAMPLE_KEY)
        run_concurrently(
            spark,
            lambda: samples.add(batch, label),
            lambda: quarantine.append(null_ts_samples, label),
        )

    run_stream(read_table_stream(spark, data_dir, "ride_samples"), out, process_batch)
    return count_landed_samples(samples.table.read(), quarantine.read())


@job
def stream_fit_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode FIT files as they arrive, append their records to a table, and return a receipt for each file."""
    out = out or generate_output_path(spark, "downloads")
    records = AppendTable(
        spark, f"{out}/records", f"activity_id BIGINT, seq BIGINT, {RECORD_SCHEMA}"
    )
    quarantine = AppendTable(
        spark, f"{out}/quarantine/downloads", "activity_id BIGINT, reason STRING"
    )
    receipts = AppendTable(spark, f"{out}/receipts", _RECEIPT_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> None:
        decoded = checkpoint(decode_files(filter_unprocessed_files(batch, receipts)))
        records.append(file_records(decoded), label)
        quarantine.append(rejected_files(decoded), label)
        # Write receipts last so a file is marked as processed only after all its other output is stored.
        receipts.append(build_file_receipts(decoded), label)

    run_stream(read_table_stream(spark, data_dir, "fit_files"), out, process_batch)
    return receipts.read()


def filter_by_keys_and_dates(df: DataFrame, key_set: KeySet) -> DataFrame:
    """Filter rows to the given keys and dates. Dates are few, so they are passed as literals for partition pruning."""
    dates = [
        row[0]
        for row in key_set.keys.select(F.unix_date("ride_date")).distinct().collect()
    ]
    return key_set.pick(df.filter(F.unix_date("ride_date").isin(dates)))
