"""Tests for source merging, caching, and the ingest and nightly jobs."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from chainring.plans.ingest import nightly
from chainring.plans.ingest.feeds import listed_activities, planned_export
from chainring.plans.ingest.rejects import rejected_input
from chainring.plans.periods import Season
from chainring.sources.commits import CommitLog, resolve_latest_path, read_published
from chainring.sources.tables import read_table
from tests.building import write_table
from tests.comparing import index_by_key, column


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_rejected_input_is_reported_with_reason(spark, odd_dir):
    rejects = index_by_key(rejected_input(spark, odd_dir), "source", "id")
    assert {
        ("ride_samples", 7, "no_time", 5),
        ("fit_files", 9, "wrong_length", 1),
        ("activity_blobs", 24, "no_timestamp", 1),
        ("activity_feed", 12, "invalid_start", 1),
        ("planned_workouts", 6, "invalid_start", 1),
        ("wellness_days", 1, "invalid_date", 7),
        ("route_files", 7, "bad_coordinates", 1),
    } < {tuple(row.values()) for row in rejects.values()}
    assert not rejects.keys() & {
        ("ride_samples", 4),
        ("fit_files", 26),
        ("activity_feed", 11),
        ("route_files", 5),
    }


def test_planned_export_writes_na_for_unpaired_workouts(spark, odd_dir, out):
    planned_export(spark, odd_dir, out)
    csv_text = "".join(
        part.read_text()
        for part in Path(resolve_latest_path(spark, f"{out}/planned")).glob("*.csv")
    )
    assert "\n1,8,N/A,2025-04-10T00:00:00" in csv_text
    assert column(
        read_published(spark, f"{out}/quarantine/workouts"), "workout_id"
    ) == [5, 6]


@pytest.mark.parametrize("start_date", ["2025-01-01", "31/02/2025", "", "01/07/2025"])
def test_invalid_start_date_raises_before_writing_output(
    spark, odd_dir, out, start_date
):
    with pytest.raises(ValueError, match="start date"):
        listed_activities(spark, odd_dir, out, start_date)
    assert not Path(out).exists()


def test_run_day_today_resolves_to_current_utc_date():
    date_before = dt.datetime.now(dt.UTC).date()
    assert (
        date_before
        <= Season.parse("01/01/2020", "today").run_day
        <= dt.datetime.now(dt.UTC).date()
    )


def test_nightly_refresh_publishes_no_models_with_too_few_rides(spark, odd_dir, out):
    assert nightly.nightly_refresh(
        spark, odd_dir, out, start_date="01/06/2025"
    ).isEmpty()
    assert not CommitLog(spark, f"{out}/duration_models").finished()
