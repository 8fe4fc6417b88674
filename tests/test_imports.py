"""Tests for importing a single athlete's CSV files into the training input tables. The files are synthetic."""

import pytest

from chainring.plans.ingest.imports import import_planned, import_raw, import_summary
from tests.building import parse_utc
from tests.comparing import assert_tables_equal, index_by_key, column, run_named_query


def test_import_summary_adds_athlete_id(spark, tiny_dir, tmp_path, out):
    expected = run_named_query("activity_summary", tiny_dir).drop_columns("athlete_id")
    expected.to_pandas().rename(columns={"ride_date": "date"}).to_csv(
        tmp_path / "summary.csv", index=False
    )
    imported_df = import_summary(spark, str(tmp_path / "summary.csv"), 7, out)
    assert_tables_equal(imported_df.drop("athlete_id"), expected)
    assert set(column(imported_df, "athlete_id")) == {7}


def test_import_raw_preserves_file_order_for_equal_timestamps(spark, tmp_path, out):
    (tmp_path / "raw.csv").write_text(
        "activity_id,left_right_balance,position_lat,power,timestamp,watt_kg\n"
        "5,right,480000000.0,30.0,2025-03-01 09:00:01,3.0\n"
        "5,,,20.0,2025-03-01 09:00:00,3.0\n"
        "5,,,10.0,2025-03-01 09:00:00,3.0\n"
        "5,,,99.0,,\n"
    )
    raw_df = import_raw(spark, str(tmp_path / "raw.csv"), 7, out)
    assert column(raw_df, "power", "ts", "seq") == [20, 10, 30]
    expected = {
        "ts": parse_utc("2025-03-01T09:00:01"),
        "position_lat": 480_000_000,
        "watt_kg": 3,
        "grade": None,
    }
    assert index_by_key(raw_df, "power")[30].items() >= expected.items()


def test_import_planned_accepts_missing_or_decimal_paired_activity_ids(
    spark, tmp_path, out
):
    path = tmp_path / "planned.csv"
    path.write_text(
        "paired_activity_id,id,start_date_local\nN/A,1,2025-03-01T00:00:00\n9007199254740993.0,2,\n"
    )
    assert column(
        import_planned(spark, str(path), 7, out), "paired_activity_id", "workout_id"
    ) == [None, 2**53 + 1]
    with pytest.raises(ValueError, match="lacks required columns: activity_id, date"):
        import_summary(spark, str(path), 7, out)
