"""Tests for output directories, stored tables and text formats."""

import datetime as dt

import pytest

from chainring.operators.joins import KeySet
from chainring.sources import stored
from chainring.sources.commits import CommitLog, publish, read_published
from chainring.sources.stored import AppendTable, KeyedTable
from chainring.sources.tables import read_table
from chainring.workspace import generate_output_path, get_shared_folder
from tests.building import make_df
from tests.comparing import column

PAIR_SCHEMA = "k INT, x INT"


def failing(df):
    """Return ``df`` with a filter that raises an error when evaluated."""
    return df.filter(
        "IF(spark_partition_id() < 0, true, raise_error('stopped midway'))"
    )


def test_publish_replaces_previous_version_only_on_success(spark, out):
    publish(spark.range(3), out)
    publish(spark.range(2), out)
    with pytest.raises(Exception, match="stopped midway"):
        publish(failing(spark.range(5)), out)
    assert column(read_published(spark, out), "id") == [0, 1]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_commit_log_rejects_path_traversal_in_label(spark, out):
    with pytest.raises(ValueError, match="label"), CommitLog(spark, out).write(
        "../elsewhere"
    ):
        pass


def test_output_paths_are_unique_and_on_shared_storage(spark):
    first_path = generate_output_path(spark, "job")
    second_path = generate_output_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    )


def test_append_is_idempotent_per_label(spark, out):
    table = AppendTable(spark, out, PAIR_SCHEMA, partition_by="k")
    assert table.read().count() == 0
    for label, rows in (
        ("a", [(1, 1)]),
        ("empty", []),
        ("b_2", [(1, 2), (2, 3)]),
        ("a", [(9, 9)]),
    ):
        table.append(make_df(spark, PAIR_SCHEMA, rows), label)
    assert sorted(table.read(with_label=True).collect()) == [
        (1, 1, "a"),
        (1, 2, "b_2"),
        (2, 3, "b_2"),
    ]
    assert table.unseen(
        make_df(spark, PAIR_SCHEMA, [(1, 0), (3, 0), (3, 0)]), ["k"]
    ).collect() == [(3, 0)]


def test_appends_are_compacted_by_level_except_latest(spark, out, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_AFTER", 2)
    table = AppendTable(spark, out, PAIR_SCHEMA, partition_by="k")
    for x in (*range(7), 0):
        table.append(make_df(spark, PAIR_SCHEMA, [(x % 2, x)]), f"batch-{x}")
    expected_labels = [
        *["merged-2-replaces-2"] * 4,
        *["merged-1-replaces-2"] * 2,
        "batch-6",
    ]
    assert column(table.read(with_label=True), "label", "x") == expected_labels


@pytest.mark.parametrize("merge_after", [2, 3, 32])
def test_upsert_replaces_all_rows_for_matching_keys(
    spark, out, monkeypatch, merge_after
):
    monkeypatch.setattr(stored, "MERGE_AFTER", merge_after)
    table = KeyedTable(spark, out, PAIR_SCHEMA, ["k"])
    table.upsert(make_df(spark, PAIR_SCHEMA, [(1, 1), (1, 2), (2, 1), (3, 1)]), "first")
    table.upsert(make_df(spark, PAIR_SCHEMA, [(1, 3), (4, 1), (5, 1)]), "second")
    table.upsert(
        make_df(spark, PAIR_SCHEMA, [(4, 2), (4, 3)]),
        "third",
        touched=make_df(spark, "k INT", [(2,), (4,), (5,)]),
    )
    table.upsert(make_df(spark, PAIR_SCHEMA, [(1, 9)]), "first")
    with pytest.raises(Exception, match="stopped midway"):
        table.upsert(failing(make_df(spark, PAIR_SCHEMA, [(3, 9)])), "fourth")
    assert sorted(table.read().collect()) == [(1, 3), (3, 1), (4, 2), (4, 3)]
    for label in ("fifth", "sixth"):
        table.upsert(make_df(spark, PAIR_SCHEMA, [(6, 1)]), label)
    lookup_keys = KeySet.of(make_df(spark, "k INT", [(2,), (3,), (5,), (6,)]), "k")
    assert sorted(table.read(lookup_keys).collect()) == [(3, 1), (6, 1)]


def test_key_set_filters_rows_and_pushes_down_key_range(spark, out, capsys):
    df = publish(spark.range(100), out)
    keys = KeySet.of(make_df(spark, "id BIGINT", [(90,), (93,), (93,), (None,)]), "id")
    assert column(keys.pick(df), "id") == [90, 93]
    assert keys.omit(df).count() == 98
    assert KeySet.of(df.limit(0), "id").pick(df).isEmpty()
    keys.pick(df).explain()
    assert (
        "GreaterThanOrEqual(id,90), LessThanOrEqual(id,93)" in capsys.readouterr().out
    )


def test_upsert_newer_ignores_stale_versions(spark, out):
    table = KeyedTable(spark, out, PAIR_SCHEMA, ["k"])
    table.upsert_newer(make_df(spark, PAIR_SCHEMA, [(1, 5), (2, 5)]), "x", "first")
    table.upsert_newer(
        make_df(spark, PAIR_SCHEMA, [(1, 4), (2, 6), (3, 1)]), "x", "second"
    )
    assert sorted(table.read().collect()) == [(1, 5), (2, 6), (3, 1)]


def test_read_table_allows_only_optional_columns_to_be_missing(spark, tmp_path):
    spark.range(1).toDF("activity_id").write.parquet(
        str(tmp_path / "ride_samples.parquet")
    )
    assert (
        read_table(spark, str(tmp_path), "ride_samples", ["activity_id"]).first().power
        is None
    )
    with pytest.raises(ValueError, match="ride_samples lacks required columns: ts"):
        read_table(spark, str(tmp_path), "ride_samples", ["activity_id", "ts"])
