"""Incremental updates to the ride summary table, recomputing only the rides affected by new samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.operators.joins import KeySet
from chainring.plans.athletes.wellness import load_prepared_wellness
from chainring.plans.periods import DEFAULT_LOAD_BORDERS, LoadBatch, plan_load_batches
from chainring.plans.rides.samples import SAMPLE_KEY, select_readings, build_ride_series
from chainring.plans.rides.summary import (
    SUMMARY_READINGS,
    SUMMARY_SCHEMA,
    summarize_rides,
)
from chainring.sources.stored import KeyedTable
from chainring.sources.tables import read_table
from chainring.workspace import checkpoint, generate_output_path


def open_summary_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the ride summary table. ``last_load`` is the number of the batch that last updated each ride."""
    return KeyedTable(
        spark, path, f"{SUMMARY_SCHEMA}, last_load INT", key=["activity_id"]
    )


def upsert_ride_summaries(
    store: KeyedTable, batch: LoadBatch, wellness: DataFrame
) -> None:
    """Recompute and upsert summaries for the rides in ``batch``, using all their samples received so far.

    A late-arriving sample can change any metric of its ride, so the ride's stored rows are replaced
    in full. Batches that are already committed are skipped.
    """
    if store.has(batch.label):
        return
    affected_rides = KeySet.of(batch.own, "activity_id")
    samples = select_readings(
        batch.so_far.filter(affected_rides.in_range), SUMMARY_READINGS
    )
    summary = summarize_rides(
        build_ride_series(samples, among=affected_rides.keys), wellness
    )
    store.upsert(
        summary.withColumn("last_load", F.lit(batch.number)),
        batch.label,
        affected_rides.keys,
    )


@job
def summary_incremental(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    borders: Sequence[str] = DEFAULT_LOAD_BORDERS,
) -> DataFrame:
    """Build the ride summary table incrementally in arrival order, resuming after the last committed batch."""
    store = open_summary_store(
        spark, f"{out or generate_output_path(spark, 'summary')}/live_summary"
    )
    wellness = checkpoint(load_prepared_wellness(spark, data_dir))
    for batch in plan_load_batches(
        read_table(spark, data_dir, "ride_samples"), SAMPLE_KEY, "landed_at", borders
    ):
        upsert_ride_summaries(store, batch, wellness)
    return store.read()
