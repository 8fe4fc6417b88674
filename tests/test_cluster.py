"""Tests for cluster execution: the shared folder, shuffle partition sizing and task retries."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from chainring import session
from chainring.operators.moments import compute_total_moments
from chainring.operators.scans import RunningSum
from chainring.operators.series import Series
from chainring.operators.skew import MAX_KEY_ROWS_SETTING, split_skewed_keys
from chainring.operators.splits import assign_splits_and_folds
from chainring.sources import files
from chainring.sources.commits import publish
from chainring.workspace import checkpoint, create_scratch_folder, get_shared_folder
from tests.comparing import assert_tables_equal

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def fail_first_task_attempt(df):
    """Return the rows unchanged, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_change_results(spark, configure, many_tasks, out):
    configure({MAX_KEY_ROWS_SETTING: 200})
    df = spark.range(1500, numPartitions=3).withColumn(
        "k", F.least(F.col("id") % 12, F.lit(8))
    )

    def add_running_sum_and_splits(source_df):
        summed = Series.of(split_skewed_keys(source_df, "k"), ["id"]).with_scans(
            total=RunningSum("id")
        )
        return assign_splits_and_folds(summed.rows, ["id"])

    assert_tables_equal(
        publish(
            fail_first_task_attempt(
                add_running_sum_and_splits(fail_first_task_attempt(df))
            ),
            out,
        ),
        add_running_sum_and_splits(df),
    )
    assert (
        compute_total_moments(fail_first_task_attempt(df), F.array(F.col("id") / 1)).n
        == 1500
    )


def test_checkpoint_writes_to_shared_folder(spark):
    shared_folder = files.qualify_path(spark, get_shared_folder(spark))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    existing_checkpoints = set(files.list_folder(spark, checkpoint_dir))
    checkpointed_df = checkpoint(spark.range(10))
    assert checkpoint_dir.startswith(shared_folder)
    assert set(files.list_folder(spark, checkpoint_dir)) - existing_checkpoints
    assert checkpointed_df.count() == 10


def test_only_new_folders_are_marked_for_cleanup(spark):
    folder = create_scratch_folder(spark, "test")
    assert folder.startswith(f"{get_shared_folder(spark)}/") and files.exists(
        spark, folder
    )
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, folder)


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_shuffle_partitions_scale_with_input_unless_already_set(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_PARTITION", 10)
    isolated_session = spark.newSession()

    def configure_partitions_for(n_bytes: int) -> str | None:
        (tmp_path / "table").write_bytes(bytes(n_bytes))
        session.configure_shuffle_partitions(isolated_session, str(tmp_path))
        return isolated_session.conf.get(INITIAL_PARTITIONS_SETTING, None)

    assert list(map(configure_partitions_for, (20, 5000, 9000))) == [None, "500", "500"]
