"""Random forests for ride duration, trained with Spark ML.

A forest with fewer trees, a lower maximum depth or a higher minimum split size is a pruned version of the fully
grown one. So one forest is trained per fold, and all 27 grid points are evaluated from it.

Tree size is uncapped and grows with the data, and Spark ML holds the whole model in one process.
Forests are therefore trained in groups of trees, stored in Parquet, and scored one group at a time.
This suits trees of limited depth; ``deep_forest`` trains deep trees much faster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.numeric import or_zero
from chainring.models.features import DURATION_LABEL, FOREST_MODEL_NAME
from chainring.models.linear import get_scaler_params
from chainring.operators.moments import Moments
from chainring.operators.reduction import Batches, numpy_to_list_array, arrow_to_matrix
from chainring.operators.splits import NUM_FOLDS, SEED
from chainring.workspace import checkpoint, create_scratch_folder, ship_package

# Hyperparameter grid: number of trees, maximum depth (None for no limit), and minimum rows to split a node.
TREE_COUNTS = (50, 100, 200)
DEPTHS = (10, 20, None)
MIN_SPLIT_ROWS = (2, 5, 10)

# Maximum number of nodes trained, collected or broadcast at once. Exceeding it fails the job with an explicit error.
MAX_NODES_CONF = "spark.chainring.forest.maxNodes"
DEFAULT_MAX_NODES = 20_000_000

# Depth cap used when no limit is set, matching Spark ML's maximum.
MAX_DEPTH = 30

# Every partition shuffles statistics for every node being split, so small partitions cost more than they gain.
_ROWS_PER_PARTITION = 200_000
_MIN_PARTITIONS = 4
_CHUNK_ROWS = 2048
_LEAF = -1


class ForestParams(NamedTuple):
    """The hyperparameters of one grid point."""

    n_trees: int
    max_depth: int | None
    min_split_rows: int


FOREST_GRID = [
    ForestParams(*values) for values in product(TREE_COUNTS, DEPTHS, MIN_SPLIT_ROWS)
]


@dataclass(frozen=True)
class ForestModel:
    """A forest over standardised features, stored as flat per-node arrays. ``roots`` holds each tree's root index."""

    means: np.ndarray
    scales: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    seconds: np.ndarray
    n_rows: np.ndarray | None = None
    name: str = FOREST_MODEL_NAME

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the mean prediction across trees for each row of unscaled features."""
        return np.concatenate(
            [self.by_tree(chunk).mean(axis=1) for chunk in _split_into_chunks(features)]
        )

    def by_tree(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's prediction for each row."""
        scaled = (features - self.means) / self.scales
        nodes = np.tile(self.roots, len(scaled))
        active = np.flatnonzero(self.feature[nodes] != _LEAF)
        while len(active):
            current = nodes[active]
            goes_left = (
                scaled[active // len(self.roots), self.feature[current]]
                <= self.threshold[current]
            )
            nodes[active] = np.where(goes_left, self.low[current], self.high[current])
            active = active[self.feature[nodes[active]] != _LEAF]
        return self.seconds[nodes].reshape(len(scaled), -1)

    def cut_to(self, params: ForestParams) -> ForestModel:
        """Return a pruned forest equivalent to one trained with ``params``."""
        feature = np.full_like(self.feature, _LEAF)
        frontier = roots = self.roots[: params.n_trees]
        for _ in range(params.max_depth or MAX_DEPTH):
            frontier = frontier[
                (self.feature[frontier] != _LEAF)
                & (self.n_rows[frontier] >= params.min_split_rows)
            ]
            feature[frontier] = self.feature[frontier]
            frontier = np.concatenate([self.low[frontier], self.high[frontier]])
        return replace(self, roots=roots, feature=feature)

    def to_trees(self) -> pa.ListArray:
        """Serialise each tree as a list of its reachable nodes, root first, in the saved model format."""
        is_reachable = np.zeros(len(self.feature), bool)
        frontier = self.roots
        while len(frontier):
            is_reachable[frontier] = True
            frontier = frontier[self.feature[frontier] != _LEAF]
            frontier = np.concatenate([self.low[frontier], self.high[frontier]])
        reachable = np.flatnonzero(is_reachable)
        new_indices = np.cumsum(is_reachable) - 1
        offsets = np.append(new_indices[self.roots], len(reachable))
        root_offsets = np.repeat(offsets[:-1], np.diff(offsets))
        is_leaf = self.feature[reachable] == _LEAF
        fields = {
            "feature": pa.array(self.feature[reachable], pa.int32(), is_leaf),
            "threshold": pa.array(self.threshold[reachable], mask=is_leaf),
            "low": pa.array(
                new_indices[self.low[reachable]] - root_offsets, pa.int32(), is_leaf
            ),
            "high": pa.array(
                new_indices[self.high[reachable]] - root_offsets, pa.int32(), is_leaf
            ),
            "seconds": pa.array(self.seconds[reachable], mask=~is_leaf),
        }
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )

    @classmethod
    def from_trees(
        cls, means: np.ndarray, scales: np.ndarray, trees: pa.ListArray
    ) -> ForestModel:
        """Deserialise a forest from the output of ``to_trees``."""
        sizes = trees.value_lengths().to_numpy()
        roots = np.cumsum(sizes) - sizes
        nodes = trees.flatten()
        feature, threshold, low, high, seconds = (
            field.fill_null(_LEAF).to_numpy() for field in nodes.flatten()
        )
        root_offsets = np.repeat(roots, sizes)
        return cls(
            means,
            scales,
            roots,
            feature,
            threshold,
            root_offsets + low,
            root_offsets + high,
            seconds,
        )


@dataclass(frozen=True)
class StoredForest:
    """A fully grown forest stored in Parquet, with one ``folders`` entry per tree group."""

    spark: SparkSession
    means: np.ndarray
    scales: np.ndarray
    folders: Sequence[str]

    def __iter__(self) -> Iterator[ForestModel]:
        """Lazily read the tree groups one at a time."""
        return (
            _read_nodes(self.spark, f"{folder}/data", self.means, self.scales)
            for folder in self.folders
        )

    def load(self, params: ForestParams) -> ForestModel:
        """Load the forest pruned to ``params``. Raises ``ValueError`` if it exceeds the per-process node limit."""
        trees, n_nodes = [], 0
        for group in self:
            n_remaining = params.n_trees - sum(map(len, trees))
            if n_remaining <= 0:
                break
            trees.append(group.cut_to(params._replace(n_trees=n_remaining)).to_trees())
            n_nodes += len(trees[-1].values)
            require_node_capacity(self.spark, n_nodes, f"The forest {params}")
        return ForestModel.from_trees(self.means, self.scales, pa.concat_arrays(trees))


def require_node_capacity(spark: SparkSession, n_nodes: int, description: str) -> int:
    """Return how many times ``n_nodes`` fits within the node limit. Raises ``ValueError`` if it exceeds the limit."""
    limit = int(spark.conf.get(MAX_NODES_CONF, str(DEFAULT_MAX_NODES)))
    if n_nodes > limit:
        raise ValueError(
            f"{description} needs room for {n_nodes} nodes or more, but {MAX_NODES_CONF} is {limit}. "
            "Raise it together with the memory of Spark's processes; the model is never shrunk to fit."
        )
    return limit // max(n_nodes, 1)


def trees_per_group(
    spark: SparkSession, n_rows: int, max_depth: int | None = None
) -> int:
    """Return how many trees can be trained at once within the node limit.

    Assumes the worst case of one leaf per row, and reserves capacity for an equally large group per fold.
    """
    max_tree_nodes = 2 * min(n_rows, 2 ** (max_depth or MAX_DEPTH))
    return require_node_capacity(
        spark, max_tree_nodes * (NUM_FOLDS + 1), f"Growing trees on {n_rows} rows"
    )


def fit_spark_forest(
    df: DataFrame,
    moments: Moments,
    n_trees: int,
    max_depth: int | None = None,
    min_leaf_rows: int = 1,
    min_partitions: int = _MIN_PARTITIONS,
    seed: int = SEED,
) -> RandomForestRegressionModel:
    """Fit a forest on ``df``, standardised using its ``moments``. Every feature is considered at every split."""
    means, scales = (values.tolist() for values in get_scaler_params(moments))
    scaled = F.array(
        *((F.col("features")[i] - means[i]) / scales[i] for i in range(len(means)))
    )
    # Bootstrap sampling depends on partitioning and row order, so derive both from the data for reproducibility.
    train_df = df.repartition(
        max(min_partitions, math.ceil(moments.n / _ROWS_PER_PARTITION)), "activity_id"
    )
    train_df = train_df.sortWithinPartitions("activity_id", "ride_date", "athlete_id")
    regressor = RandomForestRegressor(
        labelCol=DURATION_LABEL,
        numTrees=n_trees,
        maxDepth=max_depth or MAX_DEPTH,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        seed=seed,
    )
    return regressor.fit(
        train_df.select(array_to_vector(scaled).alias("features"), DURATION_LABEL)
    )


def grow_forest(
    df: DataFrame, moments: Moments, n_trees: int, group_size: int, **options: int
) -> StoredForest:
    """Run ``fit_spark_forest`` per tree group and save each one, as Spark ML only exposes nodes in saved models."""
    folder = create_scratch_folder(df.sparkSession, "forest")
    offsets = range(0, n_trees, group_size)
    for offset in offsets:
        group = fit_spark_forest(
            df,
            moments,
            min(group_size, n_trees - offset),
            seed=SEED + offset,
            **options,
        )
        group.save(f"{folder}/{offset}")
    return StoredForest(
        df.sparkSession,
        *get_scaler_params(moments),
        [f"{folder}/{offset}" for offset in offsets],
    )


def cross_validate_forests(
    df: DataFrame, forests: Mapping[int, Iterable[ForestModel]]
) -> dict[ForestParams, list[float]]:
    """Return per-fold MSEs for each grid point, scoring each ``fold`` with the forest trained without it.

    All forests must have the same group sizes. Each row keeps running sums of the tree predictions, so only
    one group per fold is broadcast at a time.
    """
    scored_df = df.select(
        "fold",
        "features",
        DURATION_LABEL,
        F.array_repeat(F.lit(0.0), len(FOREST_GRID)).alias("sums"),
    )
    n_trees = 0
    for groups in zip(*forests.values(), strict=True):
        scored_df = _accumulate_tree_predictions(
            scored_df, dict(zip(forests, groups)), n_trees
        )
        n_trees += len(groups[0].roots)
    errors = (
        F.col("sums")[i] / min(params.n_trees, n_trees) - F.col(DURATION_LABEL)
        for i, params in enumerate(FOREST_GRID)
    )
    mses = dict(
        scored_df.groupBy("fold")
        .agg(F.array(*(F.avg(error * error) for error in errors)))
        .collect()
    )
    return {
        params: [mses[fold][i] for fold in forests]
        for i, params in enumerate(FOREST_GRID)
    }


def _accumulate_tree_predictions(
    scored_df: DataFrame, groups: Mapping[int, ForestModel], tree_offset: int
) -> DataFrame:
    """Add the predictions of each fold's tree group to its rows' ``sums``, for every grid point.

    ``tree_offset`` is the number of trees already accumulated.
    """
    ship_package(scored_df.sparkSession)
    groups_bc = scored_df.sparkSession.sparkContext.broadcast(groups)

    def add_predictions(batches: Batches) -> Batches:
        for batch in batches:
            for fold in pc.unique(batch["fold"]).to_pylist():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                sums = arrow_to_matrix(fold_batch["sums"]) + _sum_tree_predictions(
                    groups_bc.value[fold],
                    arrow_to_matrix(fold_batch["features"]),
                    tree_offset,
                )
                yield fold_batch.drop_columns("sums").append_column(
                    "sums", numpy_to_list_array(sums)
                )

    try:
        return checkpoint(scored_df.mapInArrow(add_predictions, scored_df.schema))
    finally:
        groups_bc.unpersist()


def _sum_tree_predictions(
    group: ForestModel, features: np.ndarray, tree_offset: int
) -> np.ndarray:
    sums = {}
    for max_depth, min_split_rows in product(DEPTHS, MIN_SPLIT_ROWS):
        pruned = group.cut_to(ForestParams(len(group.roots), max_depth, min_split_rows))
        predictions = np.concatenate(
            [pruned.by_tree(chunk) for chunk in _split_into_chunks(features)]
        )
        for n_trees in TREE_COUNTS:
            sums[n_trees, max_depth, min_split_rows] = predictions[
                :, : max(n_trees - tree_offset, 0)
            ].sum(axis=1)
    return np.column_stack([sums[params] for params in FOREST_GRID])


def _read_nodes(
    spark: SparkSession, path: str, means: np.ndarray, scales: np.ndarray
) -> ForestModel:
    nodes_df = spark.read.parquet(path).select(
        "treeID",
        "nodeData.id",
        "nodeData.split.featureIndex",
        or_zero(F.get("nodeData.split.leftCategoriesOrThreshold", 0)),
        *(
            f"nodeData.{name}"
            for name in ("leftChild", "rightChild", "prediction", "rawCount")
        ),
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, feature, threshold, low, high, seconds, n_rows = (
        column.to_numpy() for column in table.columns
    )
    roots = np.flatnonzero(node_id == 0)
    return ForestModel(
        means,
        scales,
        roots,
        feature,
        threshold,
        roots[tree_id] + low,
        roots[tree_id] + high,
        seconds,
        n_rows,
    )


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_CHUNK_ROWS, len(values), _CHUNK_ROWS))
