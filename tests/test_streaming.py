"""Streaming jobs match the batch result despite out-of-order rows, duplicates and restarts."""

import os
import shutil
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chainring.jobs import get_all_jobs
from chainring.sources import files, stored
from chainring.sources.commits import CommitLog
from chainring.sources.tables import table_path
from chainring.streaming import rides
from chainring.streaming.landing import stream_sample_landing
from chainring.streaming.rides import stream_ride_sessions, stream_wellness_join
from chainring.streaming.runner import FILES_PER_BATCH_SETTING
from tests.building import parse_utc, make_table_df, write_table
from tests.comparing import assert_tables_equal, column, run_named_query

# Job name -> (query for the expected result, last table written, tables read as streams).
STREAMS = {
    "stream_sample_landing": (
        "landed_samples_by_ride",
        "quarantine/samples",
        ["ride_samples"],
    ),
    "stream_activity_totals": ("ride_totals", "totals", ["ride_samples"]),
    "stream_power_windows": ("power_windows", "windows", ["ride_samples"]),
    "stream_ride_sessions": ("ride_sessions", "sessions", ["ride_samples"]),
    "stream_wellness_join": ("daily_effort", "daily_effort", ["ride_samples"]),
    "stream_current_fitness": ("current_fitness", "fitness", ["wellness_days"]),
    "stream_workout_pairing": (
        "workout_statuses",
        "statuses",
        ["planned_workouts", "activity_feed"],
    ),
    "stream_route_times": ("request_answers", "answers", ["route_requests"]),
}


def copy_with_split_tables(
    source_dir: str, target_dir: Path, table_names: list[str]
) -> str:
    """Copy a data directory, shuffling each named table into three files. The last duplicates rows from the first."""
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=shutil.ignore_patterns(*(f"{name}.parquet" for name in table_names)),
    )
    for name in table_names:
        table = pq.read_table(table_path(source_dir, name))
        indices = Random(5).sample(range(len(table)), len(table))
        table_dir = Path(table_path(str(target_dir), name))
        table_dir.mkdir()
        for file_index, row_indices in enumerate(
            [indices[0::3], indices[1::3], indices[2::3] + indices[0::6]]
        ):
            pq.write_table(table.take(row_indices), table_dir / f"{file_index}.parquet")
    return str(target_dir)


def fail_before_second_commit(monkeypatch, table_dir: str) -> None:
    """Make the job fail once, after writing the table's files for the second batch but before committing them."""
    original_write_bytes = files.write_bytes
    commit_counter = count(1)

    def write_or_fail(spark, path, content):
        if path.startswith(f"{table_dir}/_commits/") and next(commit_counter) == 2:
            raise InterruptedError("stopped on purpose")
        original_write_bytes(spark, path, content)

    monkeypatch.setattr(files, "write_bytes", write_or_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_single_micro_batch_matches_batch_result(spark, tiny_dir, name):
    assert_tables_equal(
        get_all_jobs()[name](spark, tiny_dir),
        run_named_query(STREAMS[name][0], tiny_dir),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_failure_with_out_of_order_batches(
    spark, odd_dir, tmp_path, out, configure, monkeypatch, name
):
    query_name, last_table, streamed_tables = STREAMS[name]
    input_dir = copy_with_split_tables(odd_dir, tmp_path / "tables", streamed_tables)
    configure({FILES_PER_BATCH_SETTING: 1})
    fail_before_second_commit(monkeypatch, f"{out}/{last_table}")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        get_all_jobs()[name](spark, input_dir, out)
    assert_tables_equal(
        get_all_jobs()[name](spark, input_dir, out),
        run_named_query(query_name, odd_dir),
    )
    labels = [
        commit.label for commit in CommitLog(spark, f"{out}/{last_table}").finished()
    ]
    assert labels == ["batch-0", "batch-1", "batch-2"]


def test_late_sample_merges_two_sessions(spark, tmp_path, out):
    def ingest_samples(*timestamps: str):
        samples = [
            {
                "activity_id": parse_utc(ts).hour,
                "athlete_id": 1,
                "seq": parse_utc(ts).minute,
                "ts": parse_utc(ts),
            }
            for ts in timestamps
        ]
        make_table_df(spark, "ride_samples", samples).write.mode("append").parquet(
            str(tmp_path / "ride_samples.parquet")
        )
        return (
            stream_ride_sessions(spark, str(tmp_path), out)
            .select("n_samples", "n_activities")
            .collect()
        )

    assert ingest_samples("2025-01-01T23:40:00", "2025-01-02T00:40:00") == [
        (1, 1),
        (1, 1),
    ]
    assert ingest_samples("2025-01-02T00:10:00") == [(3, 2)]
    assert sorted(ingest_samples("2025-01-02T01:10:01")) == [(1, 1), (3, 2)]
    assert spark.read.parquet(CommitLog(spark, f"{out}/sessions").latest()).count() == 1


@pytest.mark.parametrize("name", ["stream_ride_sessions", "stream_activity_totals"])
def test_arrival_order_with_compaction_matches_batch_result(
    spark, tiny_dir, tmp_path, out, monkeypatch, name
):
    monkeypatch.setattr(stored, "MERGE_AFTER", 2)
    samples = pq.read_table(table_path(tiny_dir, "ride_samples")).sort_by("landed_at")
    table_dir = Path(table_path(str(tmp_path), "ride_samples"))
    table_dir.mkdir()
    for offset in range(0, len(samples), batch_size := len(samples) // 4):
        pq.write_table(
            samples.slice(offset, batch_size), table_dir / f"{offset}.parquet"
        )
        result_df = get_all_jobs()[name](spark, str(tmp_path), out)
    assert_tables_equal(result_df, run_named_query(STREAMS[name][0], tiny_dir))


def test_micro_batch_prunes_date_partitions_and_adds_only_new_rows(
    spark, tmp_path, out, monkeypatch
):
    write_table(tmp_path, "wellness_days", [])
    original_lookup = rides.look_up_wellness
    batch_row_counts = []

    def lookup_spy(samples_df, *args):
        batch_row_counts.append(samples_df.count())
        return original_lookup(samples_df, *args)

    monkeypatch.setattr(rides, "look_up_wellness", lookup_spy)
    for seq, ts in enumerate(
        ["2025-01-05T10:00", "2025-01-09T10:00", "2025-01-09T10:20", "2025-01-09T10:40"]
    ):
        sample = {
            "activity_id": 1,
            "athlete_id": 1,
            "seq": seq,
            "ts": parse_utc(ts),
            "power": 100.0 * seq,
        }
        make_table_df(spark, "ride_samples", [sample]).write.mode("append").parquet(
            str(tmp_path / "ride_samples.parquet")
        )
        sessions_df = stream_ride_sessions(spark, str(tmp_path), f"{out}/sessions")
        efforts_df = stream_wellness_join(spark, str(tmp_path), f"{out}/efforts")
        # Corrupt the first date partition so that any batch that reads it fails.
        corrupted_files = [
            path.write_text("")
            for path in Path(out).glob("*/*/*/ride_date=2025-01-05/*.parquet")
        ]
        assert len(corrupted_files) == 3
    assert column(sessions_df, "n_samples") == column(efforts_df, "n_samples") == [1, 3]
    assert column(efforts_df, "avg_power") == [0, 200] and batch_row_counts == [1] * 4


def test_processes_backfill_file_regardless_of_age(spark, odd_dir, tmp_path, out):
    input_dir = copy_with_split_tables(odd_dir, tmp_path / "tables", ["ride_samples"])
    backfill_path = Path(table_path(input_dir, "ride_samples")) / "1.parquet"
    staged_path = backfill_path.rename(tmp_path / "held_back.parquet")
    stream_ride_sessions(spark, input_dir, out)
    os.utime(
        staged_path.rename(backfill_path), (parse_utc("2020-01-01").timestamp(),) * 2
    )
    assert_tables_equal(
        stream_ride_sessions(spark, input_dir, out),
        run_named_query("ride_sessions", odd_dir),
    )


def test_landed_samples_are_partitioned_by_date(spark, odd_dir, out):
    stream_sample_landing(spark, odd_dir, out)
    partitions = {
        f"ride_date={day}"
        for day in run_named_query("clean_samples", odd_dir)["ride_date"].to_pylist()
    }
    assert {
        partition_dir.name for partition_dir in Path(out).glob("samples/*/ride_date=*")
    } == partitions
