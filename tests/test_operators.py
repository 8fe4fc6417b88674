"""Tests for ranking, splitting, scaling, moment and window operators, checked against NumPy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainring.operators import reduction
from chainring.operators.frames import latest, require_columns, filter_max_per_key
from chainring.operators.moments import compute_moments_by_fold, compute_total_moments
from chainring.operators.ranking import exact_quantiles, number_rows
from chainring.operators.reduction import sum_over_partitions
from chainring.operators.splits import (
    GroupSplit,
    assign_consecutive_folds,
    assign_splits_and_folds,
)
from tests.building import make_df
from tests.comparing import index_by_key, column

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_latest_deduplicates_by_key_and_preserves_nulls(spark):
    df = make_df(
        spark,
        "k INT, version INT, x STRING",
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")],
    )
    assert sorted(latest(df, ["k"], "version").collect()) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


def test_filter_max_per_key_keeps_ties_and_drops_nulls(spark):
    df = make_df(
        spark,
        "k INT, i INT, x INT",
        [(1, 0, -1), (1, 1, -1), (1, 2, -2), (1, 3, None), (2, 4, None)],
    )
    assert column(filter_max_per_key(df, ["k"], "x"), "i") == [0, 1]


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="rides lacks required columns: ts, altitude"):
        require_columns(spark.range(1), ["id", "ts", "altitude"], "rides")


def test_rows_are_numbered_globally_and_within_groups(spark):
    df = spark.range(1000).selectExpr("id", "least(id % 7, 2) AS k")
    assert column(number_rows(df, [F.desc("id")]), "place", "id") == list(
        range(999, -1, -1)
    )
    numbered = number_rows(df, ["id"], within=["k"]).toPandas().sort_values("id")
    assert (numbered.place == numbered.groupby("k").cumcount()).all()
    assert (numbered.n_places == numbered.groupby("k").id.transform("size")).all()
    assert number_rows(df.where("id < 0"), ["id"]).count() == 0


def test_quantiles_are_exact_with_many_ties(spark):
    values_by_key = {
        1: [0.0] * 300 + np.random.default_rng(0).normal(size=400).tolist(),
        2: [5.0],
        3: [1.0, 2.0],
    }
    records = [
        (key, i, x)
        for key, xs in values_by_key.items()
        for i, x in enumerate([*xs, None])
    ]
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    actual = exact_quantiles(
        make_df(spark, "k INT, i INT, x DOUBLE", records),
        "k",
        "x",
        ["i"],
        probabilities,
    ).collect()
    assert {row.k: row[1:] for row in actual} == {
        key: pytest.approx(np.quantile(xs, list(probabilities.values())))
        for key, xs in values_by_key.items()
    }


def test_row_split_has_exact_sizes_and_is_independent_of_partitioning(spark):
    assignments = index_by_key(assign_splits_and_folds(spark.range(503), ["id"]), "id")
    assert Counter(row["split"] for row in assignments.values()) == {
        "test": 101,
        "train": 402,
    }
    assert Counter(row["fold"] for row in assignments.values()) == {
        0: 101,
        1: 101,
        2: 101,
        3: 100,
        4: 100,
    }
    assert np.mean(
        [key for key, row in assignments.items() if row["split"] == "test"]
    ) == pytest.approx(251, abs=50)
    assert (
        index_by_key(
            assign_splits_and_folds(spark.range(502, -1, -1).repartition(3), ["id"]),
            "id",
        )
        == assignments
    )


@pytest.mark.parametrize(
    ("n", "sizes"),
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (3, (1, 1, 1)), (101, (70, 10, 21))],
)
def test_group_split_has_exact_sizes(spark, n, sizes):
    split = GroupSplit.of(spark.range(n), "id")
    assert split.sizes == dict(zip(("train", "validation", "test"), sizes))
    assert Counter(column(split.assign(spark.range(n)), "split")) == Counter(
        split.sizes
    )


def test_consecutive_folds_assign_remainder_to_first_folds(spark):
    df = make_df(
        spark, "n INT, i INT", [(n, i) for n in (1, 4, 5, 13, 20) for i in range(n)]
    )
    expected = [
        fold
        for n in (1, 4, 5, 13, 20)
        for fold, indices in enumerate(np.array_split(range(n), 5))
        for _ in indices
    ]
    assert (
        column(assign_consecutive_folds(df, ["i"], within=["n"]), "fold", "n", "i")
        == expected
    )


def test_moments_are_numerically_stable_with_large_mean_and_tree_reduction(
    spark, monkeypatch
):
    monkeypatch.setattr(reduction, "FAN_IN", 2)
    matrix = np.random.default_rng(0).normal(size=(300, 3)) * [1, 2, 0] + [1e9, 0, 0.1]
    df = make_df(
        spark,
        "fold INT, x ARRAY<DOUBLE>",
        [(i % 2, row) for i, row in enumerate(matrix)],
    ).repartition(5)
    fold_moments = compute_moments_by_fold(df, "x")[1]
    assert fold_moments.n == 150
    assert fold_moments.deviation.tolist() == [
        *map(pytest.approx, matrix[1::2, :2].std(axis=0)),
        0,
    ]
    assert fold_moments.correlation[0, 1] == pytest.approx(
        np.corrcoef(matrix[1::2, :2].T)[0, 1], abs=1e-6
    )
    assert compute_total_moments(df.where("fold > 1"), "x") is None


def test_partition_vectors_are_summed_by_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 2)

    def count_and_sum(batches):
        ids = [value for batch in batches for value in batch["id"].to_pylist()]
        return np.array([len(ids), sum(ids)], float)

    assert sum_over_partitions(
        spark.range(0, 5, numPartitions=7), count_and_sum
    ).tolist() == [5, 10]
