"""Tests that Series operations return the same results whether or not skewed keys are split into chunks."""

from random import Random

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainring.functions.numeric import or_zero
from chainring.operators.fills import carry_over_gaps, interpolate_gaps
from chainring.operators.scans import FirstNonNull, RunningSum
from chainring.operators.series import Series
from chainring.operators.skew import MAX_KEY_ROWS_SETTING, split_skewed_keys
from tests.building import make_df
from tests.comparing import assert_tables_equal

SCHEMA = "k BIGINT, i BIGINT, second BIGINT, x DOUBLE"


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return rows with leading, middle and trailing null runs longer than a chunk, plus all-null and single-row keys."""
    rng = Random(3)

    def random_values(count: int) -> list:
        return [rng.choice([None, rng.uniform(-9, 9), 0.0]) for _ in range(count)]

    values = {
        1: [
            *[None] * 17,
            *random_values(30),
            *[None] * 25,
            *random_values(30),
            *[None] * 16,
        ],
        2: [None] * 20,
        3: [1.5],
        4: random_values(6),
    }
    return [
        (key, i, i // 3 * 7, x) for key, xs in values.items() for i, x in enumerate(xs)
    ]


@pytest.fixture(params=[19, 1000], ids=["in_pieces", "whole"])
def series(request, spark, configure, many_tasks, records) -> Series:
    configure({MAX_KEY_ROWS_SETTING: request.param})
    with_duplicates = records + records[::5]
    skew_split = split_skewed_keys(
        make_df(spark, SCHEMA, Random(1).sample(with_duplicates, len(with_duplicates))),
        "k",
    )
    assert (skew_split.heavy is not None) == (request.param == 19)
    return Series.of(skew_split, ["i"])


@pytest.fixture
def table(records) -> pd.DataFrame:
    return pd.DataFrame(records, columns=["k", "i", "second", "x"])


def assert_series_columns(series: Series, table: pd.DataFrame, **expected) -> None:
    assert_tables_equal(
        series.rows.select("k", "i", *expected),
        pa.Table.from_pandas(table[["k", "i"]].assign(**expected)),
    )


def test_row_numbers_diffs_and_rolling_means_match_pandas(series, table):
    grouped = table.groupby("k").x
    assert_series_columns(
        series.with_changes(change="x").with_row_means(of_3=("x", 3), of_20=("x", 20)),
        table,
        place=table.i,
        change=grouped.diff(),
        of_3=grouped.rolling(3, min_periods=1).mean().values,
        of_20=grouped.rolling(20, min_periods=1).mean().values,
    )


def test_scans_propagate_across_chunk_boundaries(series, table):
    assert_series_columns(
        series.with_columns(y=or_zero("x")).with_scans(
            total=RunningSum("y"), opening=FirstNonNull("x")
        ),
        table,
        total=table.x.fillna(0).groupby(table.k).cumsum(),
        opening=table.groupby("k").x.transform("first"),
    )


def test_forward_and_backward_fill_match_pandas(series, table):
    assert_series_columns(
        carry_over_gaps(series, ["x"]),
        table,
        x=table.groupby("k").x.transform(lambda x: x.ffill().bfill()),
    )


@pytest.mark.parametrize("direction", ["forward", "both"])
def test_interpolation_matches_pandas(series, table, direction):
    expected = table.groupby("k").x.transform(
        lambda x: x.interpolate(limit_direction=direction)
    )
    assert_series_columns(
        interpolate_gaps(series, ["x"], fill_start=direction == "both"),
        table,
        x=expected,
    )


@pytest.mark.parametrize("spike", [None, 1e20])
def test_time_window_means_include_tied_timestamps_and_exclude_lower_bound(
    series, table, spike
):
    if spike:
        table.loc[table.i == 2, "x"] = spike
        series = series.with_columns(
            x=F.when(F.col("i") == 2, spike).otherwise(F.col("x"))
        )

    def compute_means(window_seconds: int) -> list[float]:
        return [
            table.x[
                (table.k == row.k)
                & (table.second > row.second - window_seconds)
                & (table.second <= row.second)
            ].mean()
            for row in table.itertuples()
        ]

    time_series = series.with_columns(ts=F.timestamp_seconds("second"))
    assert_series_columns(
        time_series.with_time_means("ts", brief=("x", 14), lasting=("x", 70)),
        table,
        brief=compute_means(14),
        lasting=compute_means(70),
    )
