"""Tests for the pipeline from fetched files to a summary. All responses and recordings are synthetic."""

import json
from pathlib import Path

import pytest
from chainring.streaming.downloads import land_downloads
from tests.building import parse_utc, fit_data, fit_definition, fit_file
from tests.comparing import column

FIT_RECORD_FIELDS = {253: "I", 5: "I", 2: "H", 13: "b"}


def save(folder: Path, responses: dict[str, object]) -> None:
    for name, response in responses.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            response if isinstance(response, bytes) else json.dumps(response).encode()
        )


def build_fit_recording(start: str) -> bytes:
    """Build a two-minute FIT recording covering 1000 metres with 20 metres of elevation gain."""
    start_seconds = int((parse_utc(start) - parse_utc("1989-12-31")).total_seconds())
    records = [
        fit_data(
            0, FIT_RECORD_FIELDS, start_seconds + 60 * n, 50_000 * n, 3000 + 50 * n, 15
        )
        for n in range(3)
    ]
    return fit_file(fit_definition(0, FIT_RECORD_FIELDS), *records)


def day(date: str) -> dict:
    return {
        "id": date,
        "ctl": 30,
        "atl": 40.5,
        "weight": 80,
        "sportInfo": [{"type": "Ride", "eftp": 240}],
        "mood": 2,
    }


def test_rejects_folder_without_fetched_files(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError, match="no fetched files"):
        land_downloads(spark, str(tmp_path), out)
