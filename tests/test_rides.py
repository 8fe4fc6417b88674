"""Tests for the stored output and approximate statistics of the ride and wellness jobs."""

import csv
from pathlib import Path

import numpy as np
import pytest

from chainring.plans.athletes.wellness import wellness_prepared, wellness_upsert
from chainring.plans.rides import incremental
from chainring.plans.rides.samples import clean_samples, raw_export, write_clean_samples
from chainring.plans.rides.statistics import active_riders_approx, sensor_quantiles
from chainring.plans.rides.summary import activity_summary
from chainring.sources.commits import resolve_latest_path, read_published
from tests.building import parse_utc, read_records, write_table
from tests.comparing import assert_tables_equal, index_by_key, column, run_named_query


def test_summary_of_ride_spanning_midnight_matches_hand_computed_values(
    spark, tmp_path
):
    points = [
        ("2025-03-01T23:58:00", 0.0, 100.0, 10.0),
        ("2025-03-01T23:59:00", 100.0, 110.0, 12.0),
        ("2025-03-02T00:01:00", 200.0, None, None),
        ("2025-03-02T00:02:00", 700.0, 105.0, 8.0),
    ]
    samples = [
        {
            "activity_id": 1,
            "athlete_id": 1,
            "seq": seq,
            "ts": parse_utc(ts),
            "distance": d,
            "altitude": a,
            "temperature": t,
        }
        for seq, (ts, d, a, t) in enumerate(points)
    ]
    base_record = {
        "athlete_id": 1,
        "weight": 80.0,
        "sport_info": [{"eftp": 240.0}],
        "fetched_at": parse_utc("2025-03-03"),
    }
    dates = ("2025-02-20", "2025-03-01", "2025-03-02")
    write_table(tmp_path, "ride_samples", samples)
    wellness_days = [
        base_record | {"date_text": date, "ctl": 30.0 + i, "atl": 40.0 + i}
        for i, date in enumerate(dates)
    ]
    write_table(tmp_path, "wellness_days", wellness_days)

    band_fractions = (0.2, 0, 0, 0, 0.1, 0, 0.7)
    assert [
        row[3:] for row in sorted(activity_summary(spark, str(tmp_path)).collect())
    ] == [
        (100, 10, 60, 23, 40, 30, 3, 11, *band_fractions),
        (700, 105, 240, 0, 41, 31, 3, 8, *band_fractions),
    ]


def test_union_of_clean_and_quarantined_samples_equals_deduplicated_input(
    spark, odd_dir, out
):
    clean_df = clean_samples(spark, odd_dir, out).select("activity_id", "seq", "ts")
    quarantined_df = read_published(spark, f"{out}/quarantine/samples").select(
        *clean_df.columns
    )
    assert_tables_equal(
        clean_df.union(quarantined_df),
        run_named_query("distinct_samples", odd_dir).select(clean_df.columns),
    )


def test_rejects_samples_missing_altitude_column(spark, tmp_path, out):
    (tmp_path / "ride.csv").write_text(
        "activity_id,athlete_id,seq,ts,distance\n1,1,0,2025-01-01T00:00:00Z,0\n"
    )
    with pytest.raises(ValueError, match="lacks required columns: altitude"):
        write_clean_samples(spark, str(tmp_path / "ride.csv"), out)


def test_raw_export_is_globally_sorted_and_replaces_previous_export(
    spark, tiny_dir, odd_dir, out, many_tasks
):
    raw_export(spark, tiny_dir, out)
    raw_export(spark, odd_dir, out)
    part_files = sorted(Path(resolve_latest_path(spark, f"{out}/raw")).glob("*.csv"))
    rows = [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    sort_keys = [(int(row["activity_id"]), row["ts"], int(row["seq"])) for row in rows]
    assert len(part_files) > 1
    assert sort_keys == sorted(sort_keys)
    assert len(sort_keys) == run_named_query("raw_export", odd_dir).num_rows


def test_wellness_with_invalid_date_is_quarantined_once(spark, odd_dir, out):
    wellness_prepared(spark, odd_dir, out)
    invalid_dates = [
        "",
        " 2025-04-21",
        "2025-02-30",
        "2025-04-21\n",
        "2025-04-21T00:00:00",
        "2025-4-21",
        "21/04/2025",
        "never",
    ]
    assert (
        column(read_published(spark, f"{out}/quarantine/wellness"), "date_text")
        == invalid_dates
    )


def test_wellness_upsert_is_idempotent_and_independent_of_load_boundaries(
    spark, odd_dir, out
):
    for _ in range(2):
        merged_df = wellness_upsert(
            spark, odd_dir, out, borders=["2025-01-01", "2025-04-30"]
        )
        assert_tables_equal(merged_df, run_named_query("wellness_upsert", odd_dir))


def test_incremental_summary_resumes_after_last_committed_load(
    spark, odd_dir, out, monkeypatch
):
    original_summarize = incremental.summarize_rides
    calls = []

    def fail_on_second_call(rides, wellness):
        calls.append(
            set(column(rides.rows.select("activity_id").distinct(), "activity_id"))
        )
        if len(calls) == 2:
            raise InterruptedError
        return original_summarize(rides, wellness)

    monkeypatch.setattr(incremental, "summarize_rides", fail_on_second_call)
    with pytest.raises(InterruptedError):
        incremental.summary_incremental(spark, odd_dir, out)
    assert set(
        column(
            incremental.open_summary_store(spark, f"{out}/live_summary").read(),
            "last_load",
        )
    ) == {1}
    assert_tables_equal(
        incremental.summary_incremental(spark, odd_dir, out),
        run_named_query("summary_incremental", odd_dir),
    )
    assert len(calls) == 4
    assert calls[-1] == {2, 5, 8, 11}


@pytest.mark.parametrize(
    ("job", "name", "arrived_at"),
    [
        (incremental.summary_incremental, "ride_samples", "landed_at"),
        (wellness_upsert, "wellness_days", "fetched_at"),
    ],
)
def test_rerun_ingests_newly_arrived_rows(
    spark, tiny_dir, tmp_path, out, job, name, arrived_at
):
    initial_tables = {
        table: read_records(tiny_dir, table)
        for table in ("ride_samples", "wellness_days")
    }
    initial_tables[name] = [
        row for row in initial_tables[name] if row[arrived_at] < parse_utc("2025-05-20")
    ]
    for table, records in initial_tables.items():
        write_table(tmp_path, table, records)
    expected = run_named_query(job.__name__, tiny_dir)
    assert job(spark, str(tmp_path), out).count() < expected.num_rows
    assert_tables_equal(job(spark, tiny_dir, out), expected)


@pytest.mark.parametrize(
    ("job", "name", "key"),
    [
        (incremental.summary_incremental, "ride_samples", "activity_id"),
        (wellness_upsert, "wellness_days", "athlete_id"),
    ],
)
def test_rerun_ingests_new_rows_when_row_count_is_unchanged(
    spark, tiny_dir, tmp_path, out, job, name, key
):
    tables = {
        table: read_records(tiny_dir, table)
        for table in ("ride_samples", "wellness_days")
    }
    tables[name] = [row | {key: -1 - row[key]} for row in tables[name]]
    for table, records in tables.items():
        write_table(tmp_path, table, records)
    initial_keys = set(column(job(spark, tiny_dir, out, borders=[]), key))
    assert set(
        column(job(spark, str(tmp_path), out, borders=[]), key)
    ) == initial_keys | {-1 - value for value in initial_keys}


def test_approx_quantile_rank_error_is_within_half_a_percent(
    spark, data_dir, many_tasks
):
    samples = (
        run_named_query("clean_samples", data_dir)
        .to_pandas()
        .merge(run_named_query("sample_slopes", data_dir).to_pandas())
    )
    estimates = index_by_key(
        sensor_quantiles(spark, data_dir), "slope_color", "measure", "percent"
    )
    assert len(estimates) == 7 * 3 * 5
    for (band, measure, percentile), row in estimates.items():
        values = np.sort(samples[measure][samples.slope_color == band].dropna())
        ranks = np.flatnonzero(values == row["estimate"]) + 1
        assert row["n_values"] == len(values)
        assert (
            np.abs(ranks - percentile / 100 * len(values)).min()
            <= 0.005 * len(values) + 1
        )


def test_approx_rider_counts_are_within_five_percent(spark, tmp_path):
    samples_df = spark.range(60_000).selectExpr(
        "id div 2 AS activity_id",
        "id % 9001 AS athlete_id",
        "IF(id % 50 = 0, NULL, timestamp_seconds(id * 97)) AS ts",
    )
    samples_df.write.parquet(str(tmp_path / "ride_samples.parquet"))
    valid_samples = samples_df.toArrow().to_pandas().dropna()
    estimates = index_by_key(active_riders_approx(spark, str(tmp_path)), "period")
    for grain, date_format in (("day", "%Y-%m-%d"), ("month", "%Y-%m"), ("all", "all")):
        for period, group in valid_samples.groupby(
            valid_samples.ts.dt.tz_convert("UTC").dt.strftime(date_format)
        ):
            distinct_counts = [
                pytest.approx(group[name].nunique(), rel=0.05)
                for name in ("athlete_id", "activity_id")
            ]
            assert list(estimates.pop(period).values()) == [
                period,
                grain,
                len(group),
                *distinct_counts,
            ]
    assert not estimates
