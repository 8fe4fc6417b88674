"""Daily wellness metrics: training loads, weight and threshold power."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.numeric import finite_or_null, whole
from chainring.functions.times import parse_strict_date
from chainring.jobs import job
from chainring.operators.frames import latest
from chainring.operators.joins import broadcast_if_small
from chainring.operators.scans import PreviousNonNull, FirstNonNull
from chainring.operators.skew import SkewSplit, split_skewed_keys_by_counts
from chainring.plans.periods import DEFAULT_LOAD_BORDERS, Season, plan_load_batches
from chainring.sources.commits import publish
from chainring.sources.stored import KeyedTable
from chainring.sources.tables import SCHEMAS, read_table
from chainring.sources.text import publish_json, read_json
from chainring.workspace import checkpoint, generate_output_path

WELLNESS_VALUE_COLUMNS = (
    "ctl",
    "atl",
    "ctl_start",
    "atl_start",
    "weight",
    "eftp",
    "watt_kg",
)
FITNESS_FEATURES = ("atl_start", "ctl_start", "watt_kg")
REQUIRED_WELLNESS_COLUMNS = (
    "athlete_id",
    "date_text",
    "ctl",
    "atl",
    "weight",
    "sport_info",
    "fetched_at",
)
VERSION_KEY = ("athlete_id", "date_text", "fetched_at")
DAY_KEY = ("athlete_id", "wellness_date")

_RIDE_DAY_KEY = ("athlete_id", "ride_date")


def get_latest_wellness_days(feed: DataFrame) -> DataFrame:
    """Return the latest record per athlete and valid date, taking threshold power from the first sport."""
    parsed_df = feed.select(
        "athlete_id",
        parse_strict_date("date_text").alias("wellness_date"),
        *(finite_or_null(name).alias(name) for name in ("ctl", "atl", "weight")),
        finite_or_null(F.get("sport_info.eftp", 0)).alias("eftp"),
        "fetched_at",
    )
    return latest(parsed_df.filter(F.isnotnull("wellness_date")), DAY_KEY, "fetched_at")


def undated_rows(feed: DataFrame) -> DataFrame:
    """Return the deduplicated feed rows with an invalid date, tagged with a quarantine ``reason``."""
    invalid_df = feed.filter(parse_strict_date("date_text").isNull()).dropDuplicates(
        list(VERSION_KEY)
    )
    return invalid_df.withColumn("reason", F.lit("invalid_date"))


def prepare_wellness(feed: DataFrame, season: Season | None = None) -> DataFrame:
    """Build the wellness features for the models, with one row per athlete and reported day.

    Weight and threshold power are measured rarely, so they are forward-filled, and leading nulls
    are back-filled. Training loads are end-of-day values, so a ride starts with the loads of the
    previous reported day. Deduplicating first limits each window partition to one row per day.
    """
    daily_df = get_latest_wellness_days(feed)
    if season:
        daily_df = daily_df.filter(season.includes(F.col("wellness_date")))
    window = Window.partitionBy("athlete_id").orderBy("wellness_date")
    start_loads = {f"{name}_start": F.lag(name).over(window) for name in ("ctl", "atl")}
    fill_exprs = {
        name: F.coalesce(
            name, PreviousNonNull(name).over(window), FirstNonNull(name).over(window)
        )
        for name in ("weight", "eftp")
    }
    filled_df = daily_df.withColumns(start_loads | fill_exprs)
    return filled_df.withColumn("watt_kg", F.try_divide("eftp", "weight")).select(
        *DAY_KEY, *WELLNESS_VALUE_COLUMNS
    )


def load_prepared_wellness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wellness feed from ``data_dir`` and apply ``prepare_wellness``."""
    return prepare_wellness(read_table(spark, data_dir, "wellness_days"))


def join_wellness(
    df: DataFrame, wellness: DataFrame, values: Sequence[str] = WELLNESS_VALUE_COLUMNS
) -> DataFrame:
    """Left join the prepared wellness data on ``athlete_id`` and ``ride_date``.

    The wellness table grows with the number of athletes, and Spark underestimates its size because
    the files compress well. Force a sort-merge join, which can spill and split a skewed partition.
    """
    daily_df = wellness.select(
        "athlete_id", F.col("wellness_date").alias("ride_date"), *values
    )
    return df.join(daily_df.hint("merge"), list(_RIDE_DAY_KEY), "left")


def look_up_wellness(
    samples: DataFrame,
    wellness: DataFrame,
    values: Sequence[str] = WELLNESS_VALUE_COLUMNS,
) -> DataFrame:
    """Join wellness to many samples per day, broadcasting the daily lookup if it is small to avoid a shuffle."""
    lookup_df = join_wellness(
        samples.select(*_RIDE_DAY_KEY).distinct(), wellness, values
    )
    return samples.join(broadcast_if_small(lookup_df), list(_RIDE_DAY_KEY), "left")


def count_daily_samples_with_wellness(
    samples: DataFrame, wellness: DataFrame
) -> DataFrame:
    """Return the sample ``count`` and wellness values for each ``athlete_id`` and ``ride_date``."""
    return join_wellness(samples.groupBy(*_RIDE_DAY_KEY).count(), wellness)


def join_wellness_by_key(
    samples: DataFrame,
    wellness: DataFrame,
    values: Sequence[str] = WELLNESS_VALUE_COLUMNS,
    key: str = "activity_id",
) -> SkewSplit:
    """Join wellness to samples that will be shuffled by ``key``, avoiding a second shuffle by day.

    Wellness is first joined to each key's distinct days, which are hundreds of times fewer than the
    samples, and then joined to the samples as one small map per key. A single aggregation of the
    samples identifies both the distinct days and the skewed keys.
    """
    daily_counts = checkpoint(samples.groupBy(key, *_RIDE_DAY_KEY).count())
    day_key = F.struct(*_RIDE_DAY_KEY)
    wellness_by_day = F.map_from_entries(
        F.collect_list(F.struct(day_key, F.struct(*values)))
    )

    def join_wellness_map(non_skewed_df: DataFrame) -> DataFrame:
        lookup_df = (
            join_wellness(daily_counts, wellness, values)
            .groupBy(key)
            .agg(wellness_by_day.alias("_wellness"))
        )
        joined_df = non_skewed_df.join(skew_split.in_same_tasks(lookup_df), key, "left")
        return joined_df.withColumn("_wellness", F.col("_wellness")[day_key]).select(
            *non_skewed_df.columns, "_wellness.*"
        )

    skew_split = split_skewed_keys_by_counts(
        samples, daily_counts.groupBy(key).agg(F.sum("count").alias("count"))
    ).in_small_tasks()
    return skew_split.transform(
        join_wellness_map,
        lambda skewed_df: look_up_wellness(skewed_df, wellness, values),
    )


def get_latest_fitness(daily_df: DataFrame) -> DataFrame:
    """Return each athlete's latest training loads and last non-null threshold power and weight.

    Expects the output of ``get_latest_wellness_days``.
    """

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), F.col("wellness_date")))

    return daily_df.groupBy("athlete_id").agg(
        F.max("wellness_date").alias("wellness_date"),
        whole(F.max_by("atl", "wellness_date")).alias("atl"),
        whole(F.max_by("ctl", "wellness_date")).alias("ctl"),
        whole(last_non_null("eftp")).alias("ftp"),
        whole(last_non_null("weight")).alias("weight_kg"),
    )


def open_wellness_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the stored wellness table, keyed by ``athlete_id`` and ``date_text``."""
    return KeyedTable(
        spark, path, SCHEMAS["wellness_days"], key=["athlete_id", "date_text"]
    )


def upsert_wellness_fetch(store: KeyedTable, json_path: str, label: str) -> None:
    """Upsert one landed JSON batch. Only newer versions replace stored rows, so batch order does not matter."""
    batch_df = read_json(store.spark, json_path, SCHEMAS["wellness_days"])
    store.upsert_newer(latest(batch_df, store.key, "fetched_at"), "fetched_at", label)


@job
def wellness_prepared(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build one gap-filled wellness row per athlete and day, and quarantine rows with an invalid date."""
    out = out or generate_output_path(spark, "wellness")
    feed = read_table(spark, data_dir, "wellness_days")
    publish(undated_rows(feed), f"{out}/quarantine/wellness")
    return prepare_wellness(feed)


@job
def current_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's latest training loads, threshold power and weight as integers."""
    return get_latest_fitness(
        get_latest_wellness_days(read_table(spark, data_dir, "wellness_days"))
    )


@job
def wellness_upsert(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    borders: Sequence[str] = DEFAULT_LOAD_BORDERS,
) -> DataFrame:
    """Backfill the stored wellness table in batches, keeping the latest version of each day.

    After the initial load, batches are upserted newest first so that recent data is available
    sooner. Each batch is written to the landing directory as JSON and upserted from there.
    """
    out = out or generate_output_path(spark, "wellness")
    store = open_wellness_store(spark, f"{out}/wellness")
    initial_batch, *incremental_batches = plan_load_batches(
        read_table(spark, data_dir, "wellness_days"), store.key, "fetched_at", borders
    )
    for batch in (initial_batch, *reversed(incremental_batches)):
        if not store.has(batch.label):
            landing_path = f"{out}/landing/wellness-{batch.number}"
            publish_json(batch.own, landing_path)
            upsert_wellness_fetch(store, landing_path, batch.label)
    return store.read()
