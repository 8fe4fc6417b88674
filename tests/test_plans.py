"""Tests for physical plan structure, with automatic broadcast joins disabled."""

import re

import pytest

from chainring.jobs import get_all_jobs
from chainring.plans.power.features import training_features
from chainring.plans.rides.summary import summary_of_tables


@pytest.fixture
def plan_of(spark, tiny_dir, configure, capsys):
    """Return a function that captures the physical plan text for a job name or ``(spark, data_dir)`` callable."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def explain(job) -> str:
        get_all_jobs().get(job, job)(spark, tiny_dir).explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning expression of each shuffle in a physical plan."""
    return sorted(
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"[- ]Exchange (\w+(?:\(.*?, \d+\))?)", plan)
    )


def test_summary_shuffles_samples_once_and_prunes_columns(plan_of):
    plan = plan_of(summary_of_tables)
    assert [keys for keys in get_shuffle_keys(plan) if "activity_id" in keys] == [
        "hashpartitioning(activity_id, 8)"
    ]
    [read_schema] = re.findall(r"IsNotNull\(ts\).*ReadSchema: struct<(.*)>", plan)
    assert (
        re.findall(r"(\w+):", read_schema)
        == "activity_id athlete_id seq ts distance altitude temperature".split()
    )


@pytest.mark.parametrize(
    "name",
    [
        "sample_slopes",
        "band_distance",
        "sample_gap_fill",
        "sample_interpolation",
        "dropout_gain_audit",
    ],
)
def test_ride_windows_share_one_shuffle_and_one_sort(plan_of, name):
    plan = plan_of(name)
    assert get_shuffle_keys(plan) == ["hashpartitioning(activity_id, 8)"]
    assert plan.count("- Sort [") == 1


def test_power_features_join_wellness_without_reshuffling_samples(plan_of):
    plan_above_scan = plan_of(training_features).partition(
        "FileScan parquet [activity_id"
    )[0]
    assert "power#" in plan_above_scan.splitlines()[-3]
    assert get_shuffle_keys(plan_above_scan) == ["hashpartitioning(activity_id, 8)"]


def test_continuous_features_partition_sample_windows_by_ride(plan_of):
    plan = plan_of("power_features_continuous")
    window_specs = set(re.findall(r"windowspecdefinition\((\w+)#\d+L?, (\w+)#", plan))
    assert window_specs == {("ride", "ts"), ("athlete_id", "wellness_date")}
    assert len(re.findall(r"FileScan parquet .*power#", plan)) == 1


@pytest.mark.parametrize("name", ["route_geometry", "route_summary", "route_prefixes"])
def test_routes_are_shuffled_and_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert get_shuffle_keys(plan) == ["hashpartitioning(route_id, 8)"]
    assert plan.count("from_xml") == 1


@pytest.mark.parametrize("name", ["sport_classify", "saved_model_problems"])
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert not get_shuffle_keys(plan_of(name))


@pytest.mark.parametrize(
    "name", ["route_markers", "saved_model_backtest", "power_curves"]
)
def test_plan_has_no_python_udf_single_partition_broadcast_or_cross_join(plan_of, name):
    assert not re.search(
        "Python|Arrow|SinglePartition|Broadcast|Cartesian", plan_of(name)
    )
