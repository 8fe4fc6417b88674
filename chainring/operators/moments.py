"""Count, means and scatter matrix of numeric rows, computed per task and merged by Spark.

These are sufficient statistics for linear models, correlations and PCA, so a single pass over the
data covers every hyperparameter setting and every fold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainring.functions.columns import ColumnOrName, as_column
from chainring.operators.reduction import (
    Batches,
    numpy_to_list_array,
    arrow_to_matrix,
    tree_reduce,
)
from chainring.workspace import ship_package

_PARTIALS_PER_BATCH = 1000


@dataclass(frozen=True)
class Moments:
    """Row count, column means, scatter matrix (centred cross products) and column ranges of numeric data."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix with at least one row."""
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            len(matrix),
            mean,
            centred.T @ centred,
            matrix.min(axis=0),
            matrix.max(axis=0),
        )

    @classmethod
    def merge(cls, partials: Iterable[Moments]) -> Moments:
        """Merge partial moments into the moments of the combined data."""
        return reduce(cls._joined_with, partials)

    @classmethod
    def from_vector(cls, n: int, vector: np.ndarray) -> Moments:
        """Deserialize the output of ``to_vector``, which has ``w * (w + 3)`` elements for w columns."""
        n_columns = (math.isqrt(9 + 4 * len(vector)) - 3) // 2
        mean, low, high, *scatter = vector.reshape(-1, n_columns)
        return cls(n, mean, np.array(scatter), low, high)

    def to_vector(self) -> np.ndarray:
        """Serialize every field except the count into a flat vector for a Spark array column."""
        return np.vstack([self.mean, self.low, self.high, self.scatter]).ravel()

    def _joined_with(self, other: Moments) -> Moments:
        # Chan, Golub and LeVeque's pairwise update is numerically stable when means far exceed standard deviations.
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + delta * (other.n / n), scatter, low, high)

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations; exactly 0 for constant columns."""
        return np.where(
            self.low < self.high, np.sqrt(np.diag(self.scatter) / self.n), 0.0
        )

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; entries involving a constant column are 0."""
        stddev = self.deviation
        inv_stddev = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)
        return self.scatter / self.n * np.outer(inv_stddev, inv_stddev)


type _Keyed = tuple[tuple[int, ...], Moments]


def compute_partial_moments(
    df: DataFrame, keys: Sequence[str], values_col: ColumnOrName
) -> DataFrame:
    """Compute ``n`` and ``moments`` of the array column ``values_col`` per task and integer key, without a shuffle.

    A task may emit several rows for a key unless that key's input rows are contiguous.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        partials = (
            partial
            for batch in filter(len, batches)
            for partial in _iter_moments_by_key(batch, keys)
        )
        yield from _to_record_batches(_merge_adjacent(partials), keys)

    ship_package(df.sparkSession)
    schema = ", ".join(
        [*(f"{key} BIGINT" for key in keys), "n BIGINT", "moments ARRAY<DOUBLE>"]
    )
    return df.select(*keys, as_column(values_col).alias("numbers")).mapInArrow(
        aggregate_partition, schema
    )


def merge_by_key(table: pa.Table, key: str) -> dict[int, Moments]:
    """Merge the output rows of ``compute_partial_moments`` by one of their key columns."""
    columns = (
        table[key].to_pylist(),
        table["n"].to_pylist(),
        table["moments"].to_numpy(),
    )
    partials = [
        (key_value, Moments.from_vector(n, vector))
        for key_value, n, vector in zip(*columns, strict=True)
    ]
    # Also sort by mean so that the summation order does not depend on the shuffle order.
    return dict(
        _merge_adjacent(
            sorted(partials, key=lambda partial: (partial[0], partial[1].mean.tolist()))
        )
    )


def compute_moments_by_fold(
    df: DataFrame, values_col: ColumnOrName
) -> dict[int, Moments]:
    """Compute the moments of the array ``values_col`` per ``fold``. Expects a materialized ``df`` with few folds."""

    def merge_partials(batches: Batches) -> Batches:
        if batch_list := list(batches):
            merged = merge_by_key(pa.Table.from_batches(batch_list), "fold")
            yield from _to_record_batches(
                (((fold,), moments) for fold, moments in merged.items()), ["fold"]
            )

    partials_df = compute_partial_moments(
        df.sortWithinPartitions("fold"), ["fold"], values_col
    )
    return merge_by_key(
        tree_reduce(partials_df, df.rdd.getNumPartitions(), merge_partials), "fold"
    )


def compute_total_moments(df: DataFrame, values_col: ColumnOrName) -> Moments | None:
    """Return the moments of the array ``values_col`` over a materialized ``df``, or None if it is empty."""
    return compute_moments_by_fold(df.withColumn("fold", F.lit(0)), values_col).get(0)


def _iter_moments_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[_Keyed]:
    batch = batch.sort_by([(key, "ascending") for key in keys])
    key_values = np.column_stack([batch[key].to_numpy() for key in keys])
    boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
    for start, matrix in zip(
        [0, *boundaries],
        np.split(arrow_to_matrix(batch["numbers"]), boundaries),
        strict=True,
    ):
        yield tuple(key_values[start]), Moments.of(matrix)


def _merge_adjacent[Label](
    partials: Iterable[tuple[Label, Moments]],
) -> Iterator[tuple[Label, Moments]]:
    for key_value, group in groupby(partials, key=itemgetter(0)):
        yield key_value, Moments.merge(moments for _, moments in group)


def _to_record_batches(partials: Iterable[_Keyed], keys: Sequence[str]) -> Batches:
    for batch in batched(partials, _PARTIALS_PER_BATCH):
        key_values = np.array([key_value for key_value, _ in batch], np.int64)
        counts = [moments.n for _, moments in batch]
        vectors = np.array([moments.to_vector() for _, moments in batch])
        yield pa.record_batch(
            [*key_values.T, counts, numpy_to_list_array(vectors)],
            names=[*keys, "n", "moments"],
        )
