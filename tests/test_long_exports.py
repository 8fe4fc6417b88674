"""Tests for raw exports with too many rows for a spreadsheet."""

import csv
import gzip
import re
from pathlib import Path

import pytest

from chainring.operators.skew import TASK_ROWS_SETTING
from chainring.plans.rides import samples
from chainring.sources.commits import resolve_latest_path
from tests.comparing import assert_tables_equal, run_named_query


@pytest.fixture(autouse=True)
def every_export_is_long(configure, monkeypatch):
    configure({TASK_ROWS_SETTING: 50})
    monkeypatch.setattr(samples, "MAX_PLAIN_ROWS", 1)


def test_large_export_is_globally_sorted_across_gzip_files(spark, odd_dir, out):
    expected = run_named_query("raw_export", odd_dir)
    assert_tables_equal(samples.raw_export(spark, odd_dir, out), expected)
    part_files = sorted(Path(resolve_latest_path(spark, f"{out}/raw")).glob("*.csv.gz"))
    csv_texts = (gzip.decompress(part.read_bytes()).decode() for part in part_files)
    rows = [row for text in csv_texts for row in csv.DictReader(text.splitlines())]
    sort_keys = [(int(row["activity_id"]), row["ts"], int(row["seq"])) for row in rows]
    assert (
        len(part_files) > 8
        and len(sort_keys) == len(expected)
        and sort_keys == sorted(sort_keys)
    )


def test_export_is_identical_whether_wellness_joins_before_or_after_sort(
    spark, odd_dir, out, monkeypatch, capsys
):
    original_publish_csv = samples.publish_csv

    def explain_and_publish(df, *args, **kwargs):
        df.explain()
        original_publish_csv(df, *args, **kwargs)

    def run_export() -> tuple[bool, list[bytes]]:
        samples.raw_export(spark, odd_dir, out)
        joins_after_sort = (
            re.search(r"Join|rangepartitioning", capsys.readouterr().out)[0] == "Join"
        )
        part_files = sorted(
            Path(resolve_latest_path(spark, f"{out}/raw")).glob("*.csv.gz")
        )
        return joins_after_sort, [
            line
            for part in part_files
            for line in gzip.decompress(part.read_bytes()).splitlines()[1:]
        ]

    monkeypatch.setattr(samples, "publish_csv", explain_and_publish)
    joins_after_sort, lines = run_export()
    assert joins_after_sort and lines
    monkeypatch.setattr(samples, "MAX_TEXT_DAYS", 0)
    assert run_export() == (False, lines)
