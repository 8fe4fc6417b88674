"""Regression tree routines that run within a task: find the splits for a set of nodes, or grow a whole subtree.

Features are passed as bin indices. The root is node 1, and the children of node k are 2k and 2k + 1,
so independently grown subtrees can be merged by node number.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

N_BINS = 32
ROOT, LEAF = 1, -1
# Rows with a bin index up to and including a node's ``bin`` go to its left child. ``n_rows`` is the unweighted count.
NODE_DTYPE = np.dtype(
    [
        ("number", "<i8"),
        ("feature", "i1"),
        ("bin", "u1"),
        ("seconds", "<f8"),
        ("n_rows", "<i8"),
    ]
)

# Nodes per chunk, chosen so that their histograms fit in the CPU cache.
_CHUNK_NODES = 48
# For nodes with at most this many rows, trying each row's bin as a threshold is cheaper than building a histogram.
_SMALL_NODE_ROWS = 6


def histogram(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the count of rows with nonzero weight, the weight sum and the weighted label sum per feature and bin."""
    stats = (np.sign(weights), weights, weights * labels)
    return np.array(
        [[np.bincount(column, stat, N_BINS) for column in bins.T] for stat in stats]
    )


def find_best_bins(
    weights: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split's gain (reduction in squared error) and bin, for histograms with bins on axis 0."""
    left_weight = weights.copy()
    left_sum = sums.copy()
    for previous, current in (*pairwise(left_weight), *pairwise(left_sum)):
        current += previous
    total_weight = left_weight[-1]
    total_sum = left_sum[-1]
    # If either side is empty, the numerator is 0. Weights are integers, so no other denominator is below 1.
    gains = left_sum * total_weight
    buffer = total_sum * left_weight
    gains -= buffer
    gains *= gains
    np.subtract(total_weight, left_weight, out=buffer)
    buffer *= left_weight
    gains /= buffer.clip(1, np.inf, out=buffer)
    best_gain = gains.max(axis=0)
    return best_gain / np.maximum(total_weight, 1), (gains == best_gain).argmax(axis=0)


def grow_branch(
    root: int,
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    min_split_rows: int,
    scoring_bins: np.ndarray | None = None,
) -> np.ndarray:
    """Grow the subtree at ``root`` level by level and return its nodes. Every feature is considered at every split.

    If ``scoring_bins`` is given, only the nodes that those rows reach are split. The rows get the
    same predictions as they would from the full subtree.
    """
    levels = []
    node_numbers = np.array([root])
    node_idx = np.zeros(len(labels), np.intp)
    scoring_node_idx = (
        None if scoring_bins is None else np.zeros(len(scoring_bins), np.intp)
    )
    while len(node_numbers):
        level = np.zeros(len(node_numbers), NODE_DTYPE)
        level["number"], level["feature"], level["n_rows"] = (
            node_numbers,
            LEAF,
            np.bincount(node_idx),
        )
        level["seconds"] = np.bincount(node_idx, weights * labels) / np.bincount(
            node_idx, weights
        )
        levels.append(level)

        offsets = np.cumsum(level["n_rows"]) - level["n_rows"]
        is_impure = np.maximum.reduceat(labels, offsets) > np.minimum.reduceat(
            labels, offsets
        )
        can_split = (
            is_impure
            & (level["n_rows"] >= min_split_rows)
            & (node_numbers < 2**max_depth)
        )
        if scoring_bins is not None:
            can_split &= np.bincount(scoring_node_idx, minlength=len(level)) > 0
        rows = np.flatnonzero(can_split[node_idx])
        residuals = (weights * (labels - level["seconds"][node_idx]))[rows]
        splits = _find_best_splits(
            level["n_rows"][can_split],
            bins.take(rows, axis=0),
            weights[rows],
            residuals,
        )
        level["feature"][can_split], level["bin"][can_split] = splits

        if scoring_bins is not None:
            rows, scoring_node_idx = _route_to_children(
                level, scoring_bins, scoring_node_idx
            )
            scoring_bins = scoring_bins.take(rows, axis=0)
        rows, node_idx = _route_to_children(level, bins, node_idx)
        sort_order = np.argsort(
            node_idx.astype(np.min_scalar_type(2 * len(level))), kind="stable"
        )
        rows, node_idx = rows[sort_order], node_idx[sort_order]
        bins, labels, weights = (
            values.take(rows, axis=0) for values in (bins, labels, weights)
        )
        node_numbers = (
            2 * node_numbers[level["feature"] != LEAF, None] + [0, 1]
        ).ravel()
    return np.concatenate(levels)


def paths(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return decision paths as indices into the sorted ``nodes``, by depth and row. Short paths repeat their leaf."""
    feature = nodes["feature"].copy()
    threshold = nodes["bin"].copy()
    next_nodes = np.where(
        feature[:, None] == LEAF,
        np.arange(len(nodes))[:, None],
        get_child_indices(nodes),
    )
    rows = np.arange(len(bins))
    steps = [np.zeros(len(bins), np.intp)]
    while (feature[node_idx := steps[-1]] != LEAF).any():
        steps.append(
            next_nodes.take(
                2 * node_idx + (bins[rows, feature[node_idx]] > threshold[node_idx])
            )
        )
    return np.array(steps)


def get_child_indices(nodes: np.ndarray) -> np.ndarray:
    """Return the indices of each internal node's two children in the sorted ``nodes``."""
    return np.searchsorted(nodes["number"], 2 * nodes["number"][:, None] + [0, 1]).clip(
        max=len(nodes) - 1
    )


def _route_to_children(
    level: np.ndarray, bins: np.ndarray, node_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows in this level's split nodes, and each row's node index in the next level."""
    is_split = level["feature"] != LEAF
    rows = np.flatnonzero(is_split.take(node_idx))
    node_idx = node_idx.take(rows)
    goes_right = bins.take(
        rows * bins.shape[1] + level["feature"].take(node_idx)
    ) > level["bin"].take(node_idx)
    return rows, (2 * np.cumsum(is_split) - 2).take(node_idx) + goes_right


def _find_best_splits(
    sizes: np.ndarray, bins: np.ndarray, weights: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Find the best feature and bin for consecutive nodes of these ``sizes``. With no gain, the feature is ``LEAF``."""
    splits = np.zeros((2, len(sizes)), np.intp)
    offsets = np.cumsum(sizes) - sizes
    size_buckets = np.minimum(sizes, _SMALL_NODE_ROWS + 1)
    for size_bucket in np.flatnonzero(np.bincount(size_buckets)):
        bucket_nodes = np.flatnonzero(size_buckets == size_bucket)
        chunk_size = (
            _CHUNK_NODES
            if size_bucket > _SMALL_NODE_ROWS
            else _CHUNK_NODES * N_BINS // size_bucket
        )
        for nodes in np.split(
            bucket_nodes, range(chunk_size, len(bucket_nodes), chunk_size)
        ):
            if size_bucket > _SMALL_NODE_ROWS:
                node_idx = np.repeat(np.arange(len(nodes)), sizes[nodes])
                rows = (
                    np.arange(len(node_idx))
                    + (offsets[nodes] - np.cumsum(sizes[nodes]) + sizes[nodes])[
                        node_idx
                    ]
                )
                gains, thresholds = _best_bins_by_histogram(
                    node_idx, bins.take(rows, axis=0), weights[rows], residuals[rows]
                )
            else:
                rows = offsets[nodes] + np.arange(size_bucket)[:, None]
                gains, thresholds = _best_bins_by_rows(
                    bins.take(rows, axis=0), weights[rows], residuals[rows]
                )
            best_idx = gains.argmax(axis=0), np.arange(len(nodes))
            splits[:, nodes] = (
                np.where(gains[best_idx] > 0, best_idx[0], LEAF),
                thresholds[best_idx],
            )
    return splits


def _best_bins_by_histogram(
    node_idx: np.ndarray, bins: np.ndarray, weights: np.ndarray, residuals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build histograms per feature and node and apply ``find_best_bins``. Rows must be sorted by ``node_idx``."""
    n_features = bins.shape[1]
    n_nodes = int(node_idx[-1]) + 1
    n_cells = N_BINS * n_features * n_nodes
    # Arithmetic on narrow integer dtypes is several times faster.
    cell_idx = bins.T.astype(np.min_scalar_type(n_cells), order="C")
    cell_idx *= n_features * n_nodes
    cell_idx += np.arange(n_features, dtype=cell_idx.dtype)[:, None] * n_nodes
    cell_idx += node_idx.astype(cell_idx.dtype)
    cell_idx = cell_idx.ravel().astype(np.intp)
    histograms = (
        np.bincount(cell_idx, np.tile(values, n_features), n_cells)
        for values in (weights, residuals)
    )
    return find_best_bins(
        *(hist.reshape(N_BINS, n_features, n_nodes) for hist in histograms)
    )


def _best_bins_by_rows(
    bins: np.ndarray, weights: np.ndarray, residuals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best gains and bins for small same-size nodes, indexed by row and node. Residuals sum to 0 per node."""
    bins = bins.swapaxes(1, 2).copy()
    left_weight, left_sum, goes_left, buffer = np.zeros((4, *bins.shape))
    for row_bins, weight, residual in zip(bins, weights, residuals):
        goes_left[:] = row_bins <= bins
        left_weight += np.multiply(goes_left, weight, out=buffer)
        left_sum += np.multiply(goes_left, residual, out=buffer)
    weight = weights.sum(axis=0)
    gains = (
        (left_weight < weight)
        * left_sum**2
        / np.maximum(left_weight * (weight - left_weight), 1)
    )
    best_gain = gains.max(axis=0)
    return best_gain * weight, (bins + (gains != best_gain) * np.uint8(N_BINS)).min(
        axis=0
    )
