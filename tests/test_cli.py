"""Tests for running jobs from the command line."""

import inspect
from pathlib import Path

import pytest

from chainring import cli
from chainring.jobs import get_all_jobs
from chainring.sources.commits import read_published
from tests.comparing import column


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_readme_lists_every_job():
    readme = (Path(cli.__file__).parents[1] / "README.md").read_text()
    assert not [name for name in get_all_jobs() if f"`{name}`" not in readme]


def test_passes_options_to_job_and_saves_result(spark, odd_dir, out):
    cli.main(
        [
            "planned_export",
            odd_dir,
            "--start-date",
            "01/04/2025",
            "--out",
            out,
            "--save",
            f"{out}/result",
        ]
    )
    assert column(read_published(spark, f"{out}/result"), "workout_id") == [1, 2]


def test_prints_result_without_save_option(odd_dir, capsys):
    cli.main(["saved_model_problems", odd_dir])
    assert "tree_with_loop" in capsys.readouterr().out


def test_argument_types_are_inferred_from_job_signature():
    options = cli.build_parser().parse_args(
        "time_gpx_files routes models 250 80 50 45 --reverse".split()
    )
    assert (options.watts, options.ctl, options.hour_of_day, options.reverse) == (
        250,
        45,
        10,
        True,
    )
