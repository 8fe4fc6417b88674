"""Task count scales with the number of samples, without increasing task size or requiring more than one shuffle."""

import re

import pytest

from chainring.jobs import get_all_jobs
from chainring.operators.skew import TASK_ROWS_SETTING
from tests.comparing import assert_tables_equal, run_named_query


@pytest.fixture
def check(spark, odd_dir, configure, capsys):
    """Size tasks so the samples need 12 partitions, and return a function that checks a job's shuffle and result."""
    n_timestamped = (
        spark.read.parquet(f"{odd_dir}/ride_samples.parquet")
        .filter("ts IS NOT NULL")
        .count()
    )
    configure(
        {
            TASK_ROWS_SETTING: int(n_timestamped / 11.3),
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )

    def check_job(job_name: str, partition_key: str) -> None:
        result_df = get_all_jobs()[job_name](spark, odd_dir)
        result_df.explain()
        plan_above_scan = capsys.readouterr().out.partition(
            "FileScan parquet [activity_id"
        )[0]
        assert re.findall(
            rf"Exchange hashpartitioning\({partition_key}#\w+, (\d+)\)", plan_above_scan
        ) == ["12"]
        assert_tables_equal(result_df, run_named_query(job_name, odd_dir))

    return check_job


def test_power_curves_partition_count_scales_with_sample_count(check):
    check("power_curves", "activity_id")


def test_continuous_features_partition_count_scales_with_sample_count(check):
    check("power_features_continuous", "ride")
