"""Streaming ride metrics, updated whenever a late sample arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import alias_columns, is_true
from chainring.functions.numeric import or_zero, positive_part
from chainring.functions.times import seconds_between, floor_timestamp, utc_date
from chainring.jobs import job
from chainring.operators.joins import KeySet, aggregate_skewed_join, broadcast_if_small
from chainring.plans.athletes.wellness import look_up_wellness, load_prepared_wellness
from chainring.plans.rides.samples import build_ride_series
from chainring.sources.stored import AppendTable, KeyedTable
from chainring.streaming.landing import SampleStore, filter_by_keys_and_dates
from chainring.streaming.runner import read_table_stream, run_stream
from chainring.workspace import checkpoint, generate_output_path

WINDOW_SECONDS = 30
SESSION_GAP_SECONDS = 1800

_RIDE_DAY_SCHEMA = """activity_id BIGINT, ride_date DATE, n_samples BIGINT, distance_meters DOUBLE, gain DOUBLE,
    first_altitude DOUBLE, last_altitude DOUBLE, first_ts TIMESTAMP, last_ts TIMESTAMP, power_sum DOUBLE,
    n_power BIGINT"""
_TOTALS_SCHEMA = """activity_id BIGINT, n_samples BIGINT, distance_meters DOUBLE, elevation_gain DOUBLE,
    duration_seconds DOUBLE, avg_power DOUBLE"""
_WINDOW_SCHEMA = """activity_id BIGINT, window_start TIMESTAMP, n_samples BIGINT, avg_power DOUBLE, max_power DOUBLE,
    avg_grade DOUBLE"""
_SPAN_SCHEMA = """athlete_id BIGINT, activity_id BIGINT, slot TIMESTAMP, first_ts TIMESTAMP, last_ts TIMESTAMP,
    n BIGINT, ride_date DATE"""
_SESSION_SCHEMA = """athlete_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, n_samples BIGINT,
    n_activities BIGINT"""
_EFFORT_SCHEMA = """athlete_id BIGINT, ride_date DATE, n_samples BIGINT, avg_power DOUBLE, eftp DOUBLE,
    n_above_eftp BIGINT, power_per_kg DOUBLE, weight DOUBLE, power_sum DOUBLE, n_power BIGINT"""
_ATHLETE_DAY_KEY = ["athlete_id", "ride_date"]


def summarize_ride_days(samples: DataFrame) -> DataFrame:
    """Compute partial aggregates for the ride totals per ride and date. Missing distance and altitude count as 0."""
    rides = build_ride_series(samples).with_columns(
        altitude=or_zero("altitude"), day_no=F.unix_date("ride_date")
    )
    rise_within_day = F.when(F.col("days_passed") == 0, F.col("rise"))
    return rides.with_changes(rise="altitude", days_passed="day_no").per_key(
        lambda df: df.groupBy("activity_id", "ride_date").agg(
            F.count("*").alias("n_samples"),
            F.max(or_zero("distance")).alias("distance_meters"),
            F.sum(positive_part(rise_within_day)).alias("gain"),
            F.min_by("altitude", "place").alias("first_altitude"),
            F.max_by("altitude", "place").alias("last_altitude"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("power").alias("power_sum"),
            F.count("power").alias("n_power"),
        )
    )


def aggregate_ride_totals(days: DataFrame) -> DataFrame:
    """Roll up daily aggregates into ride totals, including the elevation gain across day boundaries."""
    date_window = Window.partitionBy("activity_id").orderBy("ride_date")
    days = days.withColumn(
        "overnight", F.col("first_altitude") - F.lag("last_altitude").over(date_window)
    )
    return days.groupBy("activity_id").agg(
        F.sum("n_samples").alias("n_samples"),
        F.max("distance_meters").alias("distance_meters"),
        F.sum(F.col("gain") + positive_part("overnight")).alias("elevation_gain"),
        seconds_between(F.min("first_ts"), F.max("last_ts")).alias("duration_seconds"),
        F.try_divide(F.sum("power_sum"), F.sum("n_power")).alias("avg_power"),
    )


def power_windows(samples: DataFrame) -> DataFrame:
    """Aggregate each ride's power and grade over tumbling event-time windows."""
    return aggregate_skewed_join(
        samples.withColumn("window_start", floor_timestamp("ts", WINDOW_SECONDS)),
        ["activity_id", "ride_date", "window_start"],
        F.count("*").alias("n_samples"),
        F.avg("power").alias("avg_power"),
        F.max("power").alias("max_power"),
        F.avg("grade").alias("avg_grade"),
    )


def build_activity_spans(samples: DataFrame) -> DataFrame:
    """Aggregate samples per ride and time slot. Slots are one session gap long, so none contains two sessions."""
    return samples.groupBy(
        *_ATHLETE_DAY_KEY,
        "activity_id",
        floor_timestamp("ts", SESSION_GAP_SECONDS).alias("slot"),
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n"),
    )


def sessionize_spans(spans: DataFrame) -> DataFrame:
    """Group spans into sessions per athlete. The window covers at most 48 slots a day, however many rides overlap."""
    slot_window = Window.partitionBy("athlete_id").orderBy("slot")
    continues_session = is_true(
        seconds_between(F.lag("closes").over(slot_window), "opens")
        <= SESSION_GAP_SECONDS
    )
    slots = (
        spans.groupBy("athlete_id", "slot")
        .agg(F.min("first_ts").alias("opens"), F.max("last_ts").alias("closes"))
        .withColumn("new_start", F.when(~continues_session, F.col("opens")))
        .withColumn("session_start", F.max("new_start").over(slot_window))
    )
    session_spans = spans.join(slots, ["athlete_id", "slot"])
    return session_spans.groupBy("athlete_id", "session_start").agg(
        F.max("last_ts").alias("session_end"),
        F.sum("n").alias("n_samples"),
        F.count_distinct("activity_id").alias("n_activities"),
    )


def find_affected_sessions(sessions: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the sessions within the session gap of the time range of their athlete's new spans on any one date."""
    time_ranges = new_spans.groupBy(*_ATHLETE_DAY_KEY).agg(
        F.min("first_ts").alias("since"), F.max("last_ts").alias("until")
    )
    gap = F.greatest(
        seconds_between("session_end", "since"),
        seconds_between("until", "session_start"),
    )
    candidates = _explode_session_dates(sessions, SESSION_GAP_SECONDS).join(
        broadcast_if_small(time_ranges), _ATHLETE_DAY_KEY
    )
    return (
        candidates.filter(gap <= SESSION_GAP_SECONDS)
        .select(*sessions.columns)
        .distinct()
    )


def get_session_spans(spans: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the stored spans that belong to the given sessions, reading only their date partitions."""
    periods = (
        _explode_session_dates(sessions)
        .groupBy(*_ATHLETE_DAY_KEY)
        .agg(F.collect_list(F.struct("session_start", "session_end")).alias("periods"))
    )
    is_in_session = F.exists(
        "periods",
        lambda period: F.col("first_ts").between(
            period.session_start, period.session_end
        ),
    )
    candidates = filter_by_keys_and_dates(spans, KeySet.of(periods, *_ATHLETE_DAY_KEY))
    return (
        candidates.join(periods, _ATHLETE_DAY_KEY).filter(is_in_session).drop("periods")
    )


def daily_effort(
    samples: DataFrame, wellness: DataFrame, previous_totals: DataFrame
) -> DataFrame:
    """Compute average power, power per kg and the count of samples above that day's threshold per athlete and date.

    The samples are merged into the existing sums and counts for those days in ``previous_totals``.
    """
    group_cols = [*_ATHLETE_DAY_KEY, "eftp", "weight"]
    is_above_eftp = F.when(F.isnotnull("eftp"), is_true(F.col("power") > F.col("eftp")))
    agg_exprs = {
        "n_samples": F.count("*"),
        "power_sum": F.sum("power"),
        "n_power": F.count("power"),
        "n_above_eftp": F.sum(is_above_eftp.cast("int")),
    }
    new_totals = aggregate_skewed_join(
        look_up_wellness(samples, wellness, ["eftp", "weight"]),
        group_cols,
        *alias_columns(agg_exprs),
    )
    combined = new_totals.withColumn("is_fresh", F.lit(True)).unionByName(
        previous_totals, allowMissingColumns=True
    )
    daily_totals = combined.groupBy(*_ATHLETE_DAY_KEY).agg(
        *(F.max_by(name, "is_fresh").alias(name) for name in ("eftp", "weight")),
        *(F.sum(name).alias(name) for name in agg_exprs),
    )
    avg_power = F.try_divide("power_sum", "n_power")
    return daily_totals.withColumns(
        {"avg_power": avg_power, "power_per_kg": F.try_divide(avg_power, "weight")}
    )


@job
def stream_activity_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain each ride's distance, elevation gain, duration and average power, recomputing only affected days."""
    out = out or generate_output_path(spark, "totals")
    samples = SampleStore(
        spark, f"{out}/samples", ["distance DOUBLE", "altitude DOUBLE", "power DOUBLE"]
    )
    days = KeyedTable(
        spark, f"{out}/ride_days", _RIDE_DAY_SCHEMA, key=["activity_id", "ride_date"]
    )
    totals = KeyedTable(spark, f"{out}/totals", _TOTALS_SCHEMA, key=["activity_id"])

    def process_batch(batch: DataFrame, label: str) -> None:
        landed = samples.land(batch, label)
        days.upsert(summarize_ride_days(landed.touched_days("activity_id")), label)
        totals.upsert(
            aggregate_ride_totals(days.read(KeySet.of(landed.fresh, "activity_id"))),
            label,
        )

    run_stream(read_table_stream(spark, data_dir, "ride_samples"), out, process_batch)
    return totals.read()


@job
def stream_power_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain each ride's power and grade aggregates over 30-second tumbling event-time windows."""
    out = out or generate_output_path(spark, "windows")
    samples = SampleStore(spark, f"{out}/samples", ["power DOUBLE", "grade DOUBLE"])
    windows = KeyedTable(
        spark,
        f"{out}/windows",
        f"{_WINDOW_SCHEMA}, ride_date DATE",
        key=["activity_id", "ride_date"],
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        windows.upsert(
            power_windows(samples.land(batch, label).touched_days("activity_id")), label
        )

    run_stream(read_table_stream(spark, data_dir, "ride_samples"), out, process_batch)
    return windows.read().drop("ride_date")


@job
def stream_ride_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize each athlete's samples, splitting on gaps over 30 minutes. A late sample may merge two sessions.

    Each batch recomputes only the sessions its samples could affect, and reads only their date partitions.
    """
    out = out or generate_output_path(spark, "sessions")
    samples = SampleStore(spark, f"{out}/samples")
    spans = AppendTable(spark, f"{out}/spans", _SPAN_SCHEMA, partition_by="ride_date")
    sessions = KeyedTable(
        spark, f"{out}/sessions", _SESSION_SCHEMA, key=["athlete_id", "session_start"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        spans.append(build_activity_spans(samples.land(batch, label).fresh), label)
        stored_spans = spans.read(with_label=True)
        new_spans = stored_spans.filter(F.col("label") == label)
        if sessions.is_new():
            sessions.upsert(sessionize_spans(new_spans), label)
            return
        stale_sessions = checkpoint(
            find_affected_sessions(
                sessions.read(KeySet.of(new_spans, "athlete_id")), new_spans
            )
        )
        affected_spans = new_spans.unionByName(
            get_session_spans(
                stored_spans.filter(F.col("label") != label), stale_sessions
            )
        )
        sessions.upsert(sessionize_spans(affected_spans), label, touched=stale_sessions)

    run_stream(read_table_stream(spark, data_dir, "ride_samples"), out, process_batch)
    return sessions.read()


@job
def stream_wellness_join(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain each athlete's daily effort metrics, joined with that day's threshold power and weight.

    Each batch updates the stored sums incrementally, without rereading the day's earlier power values.
    """
    out = out or generate_output_path(spark, "effort")
    wellness = checkpoint(load_prepared_wellness(spark, data_dir))
    samples = SampleStore(spark, f"{out}/samples", ["power DOUBLE"])
    efforts = KeyedTable(
        spark, f"{out}/daily_effort", _EFFORT_SCHEMA, key=["athlete_id", "ride_date"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        new_samples = samples.land(batch, label).fresh
        previous_totals = efforts.read(
            None if efforts.is_new() else KeySet.of(new_samples, *_ATHLETE_DAY_KEY)
        )
        efforts.upsert(daily_effort(new_samples, wellness, previous_totals), label)

    run_stream(read_table_stream(spark, data_dir, "ride_samples"), out, process_batch)
    return efforts.read().drop("weight", "power_sum", "n_power")


def _explode_session_dates(sessions: DataFrame, margin_seconds: int = 0) -> DataFrame:
    """Explode each session into one row per ``ride_date`` it overlaps, including a margin at both ends."""
    margin = F.make_dt_interval(secs=F.lit(margin_seconds))
    dates = F.sequence(
        utc_date(F.col("session_start") - margin),
        utc_date(F.col("session_end") + margin),
    )
    return sessions.withColumn("ride_date", F.explode(dates))
