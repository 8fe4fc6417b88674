"""Distributed training of fully grown random forests.

Spark ML shuffles a histogram for every node and collects every node to the driver, which is slow once most nodes
hold only a few rows. Here only the top tree (``crowns``) is trained that way: the nodes too large for one task.
The rows in each top-tree leaf are shuffled into one group, which grows the rest of that branch locally
(Panda et al., "PLANET", 2009). Held-out rows are shuffled with them and scored in place, so no branch is collected.

The model is the same as Spark ML's: a Poisson bootstrap, 32 bins per feature, and splits that minimise squared error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chainring.functions.draws import splitmix64, uniform
from chainring.models.branches import (
    LEAF,
    N_BINS,
    NODE_DTYPE,
    ROOT,
    find_best_bins,
    get_child_indices,
    grow_branch,
    histogram,
    paths,
)
from chainring.models.features import (
    DURATION_FEATURES,
    DURATION_LABEL,
    FOREST_MODEL_NAME,
)
from chainring.models.forest import (
    DEPTHS,
    FOREST_GRID,
    MAX_DEPTH,
    MIN_SPLIT_ROWS,
    TREE_COUNTS,
    ForestModel,
    ForestParams,
)
from chainring.models.linear import get_scaler_params
from chainring.operators.moments import Moments
from chainring.operators.reduction import Batches, numpy_to_list_array, arrow_to_matrix
from chainring.operators.skew import get_max_rows_per_key
from chainring.operators.splits import SEED
from chainring.sources.tables import TREE_TYPE
from chainring.workspace import checkpoint, create_scratch_folder, ship_package

_N_FEATURES = len(DURATION_FEATURES)
# Packed row format for the shuffle to branches. A weight of 0 marks a held-out row.
_ROW_DTYPE = np.dtype(
    [("row", "<i8"), ("label", "<f8"), ("weight", "u1"), ("bins", "u1", _N_FEATURES)]
)
_PARTIAL_SCHEMA = "tree BIGINT, node BIGINT, part BINARY"
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_PRUNING_GRID = list(product(DEPTHS, MIN_SPLIT_ROWS))
_UNPRUNED_PARAMS = ForestParams(max(TREE_COUNTS), None, min(MIN_SPLIT_ROWS))

_SHARD_ROWS = 50_000
_MIN_SHARDS = 4
# Approximate total rows per task. A task grows its branches one at a time.
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ForestTable:
    """A forest over standardised features, stored as a table with ``tree`` and ``nodes`` columns."""

    means: np.ndarray
    scales: np.ndarray
    trees: DataFrame
    name: str = FOREST_MODEL_NAME


def grow_deep_forest(
    rows: DataFrame, moments: Moments, params: ForestParams
) -> ForestTable:
    """Train a forest with ``params`` on all ``rows``, standardised using their ``moments``."""
    spark, (means, scales) = rows.sparkSession, get_scaler_params(moments)
    shards, thresholds = _bin_features(
        rows.withColumn("is_held_out", F.lit(False)), moments
    )

    def assemble_tree(branch_table: pa.Table) -> pa.Table:
        tree_id = branch_table["tree"][0].as_py()
        nodes = _attach_branches(
            top_trees_bc.value[tree_id],
            _unpack_arrays(branch_table["nodes"], NODE_DTYPE),
        )
        feature = nodes["feature"].astype(np.int32)
        seconds = nodes["seconds"]
        arrays = (
            feature,
            thresholds[feature, nodes["bin"]],
            *get_child_indices(nodes).T,
            seconds,
        )
        return pa.table(
            {
                "tree": [tree_id],
                "nodes": ForestModel(means, scales, np.array([0]), *arrays).to_trees(),
            }
        )

    def fit_branch(pieces: pa.Table) -> pa.Table:
        tree_id, branch, _ = _grow_group_branch(pieces, params)
        return pa.table({"tree": [tree_id], "nodes": [branch.tobytes()]})

    path = f"{create_scratch_folder(spark, 'forest')}/trees"
    with _broadcast_top_trees(
        shards, _grow_top_trees(shards, moments, params)
    ) as top_trees_bc:
        branches_df = _group_by_branch(shards, top_trees_bc, moments.n).applyInArrow(
            fit_branch, "tree BIGINT, nodes BINARY"
        )
        by_tree = branches_df.repartition(
            _get_task_count(shards, moments.n * params.n_trees), "tree"
        ).groupBy("tree")
        trees_df = by_tree.applyInArrow(
            assemble_tree, f"tree BIGINT, nodes {TREE_TYPE}"
        )
        trees_df.write.parquet(path)
    return ForestTable(means, scales, spark.read.parquet(path))


def fold_errors(
    rows: DataFrame, fold: int, others: Moments
) -> dict[ForestParams, float]:
    """Return the validation MSE on ``fold`` for each grid point. ``others`` holds the training folds' moments.

    Only the largest forest is trained. Every other grid point is evaluated by pruning it.
    """
    shards, _ = _bin_features(
        rows.withColumn("is_held_out", F.col("fold") == fold), others
    )

    def score_branch(pieces: pa.Table) -> pa.Table:
        tree_id, branch, held_out = _grow_group_branch(
            pieces, _UNPRUNED_PARAMS, only_to_score=True
        )
        predictions = _predict_pruned(
            _attach_branches(top_trees_bc.value[tree_id], branch), held_out["bins"]
        )
        columns = {
            "row": held_out["row"].copy(),
            "label": held_out["label"].copy(),
            "tree": np.full(len(held_out), tree_id),
        }
        return pa.table(columns | {"seconds": numpy_to_list_array(predictions)})

    def error_expr(params: ForestParams) -> Column:
        prediction = F.col("seconds")[
            _PRUNING_GRID.index((params.max_depth, params.min_split_rows))
        ]
        return F.sum(
            F.when(F.col("tree") < params.n_trees, prediction)
        ) / params.n_trees - F.col("label")

    with _broadcast_top_trees(
        shards, _grow_top_trees(shards, others, _UNPRUNED_PARAMS)
    ) as top_trees_bc:
        schema = "row BIGINT, label DOUBLE, tree BIGINT, seconds ARRAY<DOUBLE>"
        scored_df = _group_by_branch(shards, top_trees_bc, others.n).applyInArrow(
            score_branch, schema
        )
        errors_df = scored_df.groupBy("row", "label").agg(
            F.array(*map(error_expr, FOREST_GRID)).alias("errors")
        )
        mses = errors_df.agg(
            *(F.avg(F.col("errors")[i] ** 2) for i in range(len(FOREST_GRID)))
        ).first()
    return dict(zip(FOREST_GRID, mses))


def _bin_features(rows: DataFrame, moments: Moments) -> tuple[DataFrame, np.ndarray]:
    """Bin the features by quantile. Return the checkpointed shards and each bin's standardised upper bound."""
    means, scales = get_scaler_params(moments)
    scaled = (
        (F.col("features")[i] - float(means[i])) / float(scales[i])
        for i in range(_N_FEATURES)
    )
    # Rounding up keeps the standardised values low-cardinality at any row count, so exact quantiles are affordable.
    probabilities = [i / N_BINS for i in range(1, N_BINS + 1)]
    quantiles = (
        F.percentile(F.ceil(value * 10_000) / 10_000, probabilities) for value in scaled
    )
    thresholds = np.array(rows.filter(~F.col("is_held_out")).agg(*quantiles).first())

    def assign_bins(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            values = ((arrow_to_matrix(batch["features"]) - means) / scales).T
            bins = np.column_stack(
                list(map(np.searchsorted, thresholds[:, :-1], values))
            ).astype(np.int8)
            yield batch.drop_columns("features").append_column(
                "bins", numpy_to_list_array(bins)
            )

    ship_package(rows.sparkSession)
    hashed_df = rows.withColumn(
        "draw", F.xxhash64(F.lit(SEED), "activity_id", "ride_date", "athlete_id")
    )
    n_shards = max(_MIN_SHARDS, math.ceil(moments.n / _SHARD_ROWS))
    shards = hashed_df.repartition(n_shards, "draw").sortWithinPartitions("draw")
    row_id = F.monotonically_increasing_id().alias("row")
    label = F.col(DURATION_LABEL).alias("label")
    schema = "row BIGINT, draw BIGINT, label DOUBLE, is_held_out BOOLEAN, bins ARRAY<TINYINT>"
    binned_df = shards.select(
        row_id, "draw", label, "is_held_out", "features"
    ).mapInArrow(assign_bins, schema)
    return checkpoint(binned_df), thresholds


def _grow_top_trees(
    shards: DataFrame, moments: Moments, params: ForestParams
) -> list[np.ndarray]:
    """Grow each tree until its leaves are small enough for one task, with one pass over the rows per level."""
    max_leaf_rows = max(
        get_max_rows_per_key(shards.sparkSession), params.min_split_rows - 1
    )
    max_depth = params.max_depth or MAX_DEPTH
    top_trees = [
        np.array([(ROOT, LEAF, 0, moments.mean[-1], moments.n)], NODE_DTYPE)
    ] * params.n_trees

    def needs_split(nodes: np.ndarray, level: int) -> np.ndarray:
        return (nodes["number"] >= 2**level) & (nodes["n_rows"] > max_leaf_rows)

    def compute_histograms(batches: Batches) -> Batches:
        active_trees = {
            tree_id: tree
            for tree_id, tree in enumerate(top_trees_bc.value)
            if needs_split(tree, level).any()
        }
        for tree_id, leaf, rows in _route_rows_to_branches(batches, active_trees):
            if needs_split(leaf, level):
                hist = histogram(
                    rows["bins"], rows["label"], rows["weight"].astype(np.float64)
                )
                yield pa.record_batch(
                    {
                        "tree": [tree_id],
                        "node": [leaf["number"]],
                        "part": [hist.tobytes()],
                    }
                )

    for level in range(max_depth):
        if not any(needs_split(tree, level).any() for tree in top_trees):
            break
        with _broadcast_top_trees(shards, top_trees) as top_trees_bc:
            hists_by_node = shards.mapInArrow(
                compute_histograms, _PARTIAL_SCHEMA
            ).groupBy("tree", "node")
            splits = hists_by_node.applyInArrow(
                _split_node, "tree BIGINT, nodes BINARY"
            ).collect()
        for tree_id, nodes in splits:
            top_trees[tree_id] = _attach_branches(
                top_trees[tree_id], np.frombuffer(nodes, NODE_DTYPE)
            )
    return top_trees


def _split_node(pieces: pa.Table) -> pa.Table:
    """Merge per-shard histograms and return the node with its two children, or no nodes if no gain is positive."""
    parent_id = pieces["node"][0].as_py()
    shard_hists = _unpack_arrays(pieces["part"].sort(), np.float64).reshape(
        -1, 3, _N_FEATURES, N_BINS
    )
    hist = shard_hists.sum(axis=0)
    gains, best_bins = find_best_bins(hist[1].T, hist[2].T)
    feature = gains.argmax()
    split_bin, nodes = best_bins[feature], []
    if gains[feature] > 0:
        bin_slices = {
            parent_id: slice(None),
            2 * parent_id: slice(split_bin + 1),
            2 * parent_id + 1: slice(split_bin + 1, None),
        }
        for node_id, bin_slice in bin_slices.items():
            n_rows, weight_sum, label_sum = hist[:, feature, bin_slice].sum(axis=1)
            nodes.append(
                (
                    node_id,
                    feature if node_id == parent_id else LEAF,
                    split_bin,
                    label_sum / weight_sum,
                    n_rows,
                )
            )
    return pa.table(
        {"tree": pieces["tree"][:1], "nodes": [np.array(nodes, NODE_DTYPE).tobytes()]}
    )


def _route_rows_to_branches(
    batches: Batches, crowns: dict[int, np.ndarray]
) -> Iterator[tuple[int, np.void, np.ndarray]]:
    """Route a shard's bootstrap and held-out rows through each top tree, yielding ``(tree_id, leaf, rows)``."""
    non_empty_batches = list(filter(len, batches))
    if not non_empty_batches:
        return
    shard = pa.concat_batches(non_empty_batches)
    rows = np.zeros(len(shard), _ROW_DTYPE)
    rows["row"], rows["label"], rows["bins"] = (
        shard["row"],
        shard["label"],
        arrow_to_matrix(shard["bins"]),
    )
    hashes = shard["draw"].to_numpy().view(np.uint64)
    is_held_out = np.array(shard["is_held_out"])
    for tree_id, top_tree in crowns.items():
        weights = np.searchsorted(
            _POISSON_CDF,
            uniform(splitmix64(hashes ^ splitmix64(np.array([tree_id], np.uint64)))),
        )
        rows["weight"] = weights * ~is_held_out
        selected_rows = rows.compress(is_held_out | (weights > 0))
        leaf_indices = paths(top_tree, selected_rows["bins"])[-1]
        leaf_sizes = np.bincount(leaf_indices)
        rows_by_leaf = np.split(
            selected_rows.take(np.argsort(leaf_indices, kind="stable")),
            np.cumsum(leaf_sizes),
        )
        yield from (
            (tree_id, top_tree[i], rows_by_leaf[i]) for i in np.flatnonzero(leaf_sizes)
        )


def _group_by_branch(shards: DataFrame, crowns: Broadcast, n_rows: int) -> GroupedData:
    """Group rows by tree and top-tree leaf, serialised as one binary value per shard and group."""

    def serialize_rows(batches: Batches) -> Batches:
        for tree_id, leaf, rows in _route_rows_to_branches(
            batches, dict(enumerate(crowns.value))
        ):
            yield pa.record_batch(
                {"tree": [tree_id], "node": [leaf["number"]], "part": [rows.tobytes()]}
            )

    n_tasks = _get_task_count(shards, n_rows * len(crowns.value))
    return (
        shards.mapInArrow(serialize_rows, _PARTIAL_SCHEMA)
        .repartition(n_tasks, "tree", "node")
        .groupBy("tree", "node")
    )


def _grow_group_branch(
    pieces: pa.Table, params: ForestParams, only_to_score: bool = False
) -> tuple[int, np.ndarray, np.ndarray]:
    """Grow one group's branch and return ``(tree_id, branch, held_out)``.

    A tree with an empty bootstrap sample keeps only its root node.
    """
    rows = _unpack_arrays(pieces["part"], _ROW_DTYPE)
    rows = rows.take(np.argsort(rows["row"], kind="stable"))
    in_bag = rows.compress(rows["weight"] > 0)
    held_out = rows.compress(rows["weight"] == 0)
    branch = np.zeros(0, NODE_DTYPE)
    if len(in_bag):
        columns = (
            in_bag["bins"].copy(),
            in_bag["label"].copy(),
            in_bag["weight"].astype(np.float64),
        )
        limits = params.max_depth or MAX_DEPTH, params.min_split_rows
        held_out_bins = held_out["bins"].copy() if only_to_score else None
        branch = grow_branch(
            pieces["node"][0].as_py(), *columns, *limits, held_out_bins
        )
    return pieces["tree"][0].as_py(), branch, held_out


def _predict_pruned(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return a tree's prediction for each row under each ``(max_depth, min_split_rows)`` in the pruning grid."""
    node_paths = paths(nodes, bins)
    row_indices = np.arange(len(bins))
    n_rows = nodes["n_rows"][node_paths[:-1]]
    stop_depths = {
        min_rows: (n_rows >= min_rows).sum(axis=0) for min_rows in MIN_SPLIT_ROWS
    }
    leaves = [
        node_paths[np.minimum(stop_depths[min_rows], depth or MAX_DEPTH), row_indices]
        for depth, min_rows in _PRUNING_GRID
    ]
    return nodes["seconds"][np.column_stack(leaves)]


def _attach_branches(top_tree: np.ndarray, branches: np.ndarray) -> np.ndarray:
    """Merge branches into a top tree, sorted by node number. Each branch root replaces the matching leaf."""
    nodes = np.concatenate([branches, top_tree])
    return nodes.take(np.unique(nodes["number"], return_index=True)[1])


def _unpack_arrays(buffers: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _get_task_count(shards: DataFrame, n_rows: int) -> int:
    return max(
        shards.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / _ROWS_PER_TASK),
    )


@contextmanager
def _broadcast_top_trees(
    shards: DataFrame, crowns: list[np.ndarray]
) -> Iterator[Broadcast]:
    top_trees_bc = shards.sparkSession.sparkContext.broadcast(crowns)
    try:
        yield top_trees_bc
    finally:
        top_trees_bc.unpersist()
