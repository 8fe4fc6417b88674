"""Find all pairs of 64-bit keys within a Hamming distance using a binary trie self-join.

Pairs of nodes at the same depth are traversed together, tracking the Hamming distance between their
prefixes. A pair is pruned once that distance exceeds its error budget. Spark traverses the upper levels
with joins until a pair of subtries fits in one task, which traverses the rest locally.

The upper levels are dense, so using the full budget there would produce too many candidate pairs. However,
two matching keys differ by at most half the budget in one of their halves. Two tries are therefore used, one
of the original keys and one with their halves swapped, each limited to its share of the budget in the upper half.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainring.llm.scratch import stored
from chainring.operators.frames import union_all
from chainring.operators.joins import broadcast_if_small
from chainring.workspace import ship_package

KEY_BITS = 64
MAX_KEYS_PER_TASK = 200_000
# Number of trie levels traversed per Spark join.
_STRIDE = 4
_NODE_PAIR_COLUMNS = ("trie", "depth", "first", "second")


def find_close_pairs(
    keys: DataFrame, max_distance: int, max_keys_per_task: int = MAX_KEYS_PER_TASK
) -> DataFrame:
    """Return ``first``, ``second`` pairs of the distinct ``key`` values within Hamming distance ``max_distance``.

    A pair found by both tries is returned twice. No task holds more than ``max_keys_per_task`` keys,
    regardless of skew. ``keys`` is scanned once per stride, so it should be materialized.
    """
    if not 0 <= max_distance < KEY_BITS or max_keys_per_task < 2:
        raise ValueError("max_distance must be from 0 to 63, and task_keys at least 2.")
    ship_package(keys.sparkSession)
    key = F.col("key")
    swapped_key = F.shiftleft(key, 32).bitwiseOR(F.shiftrightunsigned(key, 32))
    paths = keys.select(
        key, F.posexplode(F.array(key, swapped_key)).alias("trie", "path")
    )

    def traverse_node_pair(
        group_key: tuple[pa.Scalar, ...], members: pa.Table
    ) -> pa.Table:
        members = members.set_column(
            0, "path", members["path"].cast(pa.uint64(), safe=False)
        ).sort_by("path")
        pair_indices = traverse_trie(
            members["path"].to_numpy(),
            group_key[1].as_py(),
            compute_error_budgets(max_distance)[group_key[0].as_py()],
        )
        return pa.table(
            [members["key"].take(indices) for indices in pair_indices],
            ["first", "second"],
        )

    members = union_all(
        _iter_small_pair_members(paths, max_distance, max_keys_per_task)
    ).select("path", "key", *_NODE_PAIR_COLUMNS)
    return members.groupBy(*_NODE_PAIR_COLUMNS).applyInArrow(
        traverse_node_pair, "first BIGINT, second BIGINT"
    )


def compute_error_budgets(max_distance: int) -> list[list[int]]:
    """Return the maximum Hamming distance allowed between prefixes, indexed by trie and then by depth from 0."""
    half_bits = KEY_BITS // 2
    return [
        [prefix_budget] * (half_bits + 1) + [max_distance] * half_bits
        for prefix_budget in (max_distance // 2, (max_distance - 1) // 2)
    ]


def traverse_trie(
    paths: np.ndarray, depth: int, budgets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching pairs in sorted ``paths``, within one node at ``depth`` or across two.

    A node is the index range of the paths that share its prefix. All active node pairs advance level by level.
    """
    prefixes = paths >> np.uint64(KEY_BITS - depth)
    first_end = np.searchsorted(prefixes, prefixes[0], "right")
    second_start = np.searchsorted(prefixes, prefixes[-1])
    pairs = np.array(
        [
            [0],
            [first_end],
            [second_start],
            [len(paths)],
            [int(prefixes[0] ^ prefixes[-1]).bit_count()],
        ]
    )
    for level in range(depth + 1, KEY_BITS + 1):
        first_children, second_children = _get_child_ranges(
            paths, *pairs[0:2], level
        ), _get_child_ranges(paths, *pairs[2:4], level)
        child_pairs = [
            (*first_children[i], *second_children[j], pairs[4] + (i != j))
            for i in (0, 1)
            for j in (0, 1)
        ]
        first_start, first_end, second_start, second_end, errors = pairs = (
            np.concatenate(child_pairs, axis=1)
        )
        both_nonempty = (first_start < first_end) & (second_start < second_end)
        has_ordered_pair = (first_start <= second_start) & (
            second_end - first_start > 1
        )
        pairs = pairs[:, both_nonempty & has_ordered_pair & (errors <= budgets[level])]
    pairs = pairs[:, pairs[0] < pairs[2]]
    return pairs[0], pairs[2]


def _get_child_ranges(
    paths: np.ndarray, starts: np.ndarray, ends: np.ndarray, level: int
) -> tuple[tuple, tuple]:
    """Return the index ranges of each node's 0 and 1 children at ``level``. A missing child has an empty range."""
    shift = np.uint64(KEY_BITS - level)
    split_points = np.searchsorted(
        paths, ((paths[starts] >> shift) | np.uint64(1)) << shift
    )
    return (starts, split_points), (split_points, ends)


def _iter_small_pair_members(
    paths: DataFrame, max_distance: int, max_keys_per_task: int
) -> Iterator[DataFrame]:
    """After each stride, yield the paths under every node pair that is now small enough for one task."""
    root = F.lit(0).cast("long")
    tries = paths.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("int").alias("trie")
    )
    pairs = tries.withColumns({"first": root, "second": root, "errors": F.lit(0)})
    for depth in range(_STRIDE, KEY_BITS + 1, _STRIDE):
        paths = paths.withColumn("node", F.shiftrightunsigned("path", KEY_BITS - depth))
        budget = F.lit(
            [budgets[depth] for budgets in compute_error_budgets(max_distance)]
        )[F.col("trie")]
        pairs = stored(
            _expand_node_pairs(pairs, paths.groupBy("trie", "node").count(), budget),
            "node-pairs",
        )
        fits_in_task = F.col("n_paths") <= max_keys_per_task
        ready_nodes = broadcast_if_small(
            _explode_pair_nodes(pairs.filter(fits_in_task))
        )
        yield paths.join(ready_nodes, ["trie", "node"]).withColumn(
            "depth", F.lit(depth)
        )
        pairs = pairs.filter(~fits_in_task)
        if pairs.isEmpty():
            return
        pending_nodes = broadcast_if_small(
            _explode_pair_nodes(pairs).select("trie", "node").distinct()
        )
        paths = stored(
            paths.join(pending_nodes, ["trie", "node"], "left_semi"), "paths"
        )


def _expand_node_pairs(pairs: DataFrame, nodes: DataFrame, budget: Column) -> DataFrame:
    """Expand ``pairs`` by one stride and return the child pairs within the error budget, with their path counts."""
    for side in ("first", "second"):
        parent = F.shiftrightunsigned("node", _STRIDE).alias(side)
        children = nodes.select(
            "trie", parent, F.struct("node", "count").alias(f"{side}_child")
        )
        pairs = pairs.join(children, ["trie", side])
    first = F.col("first_child")
    second = F.col("second_child")
    child_pairs = pairs.select(
        "trie",
        first.node.alias("first"),
        second.node.alias("second"),
        (
            F.col("errors")
            + F.bit_count(first.node.bitwiseXOR(second.node).bitwiseAND(2**_STRIDE - 1))
        ).alias("errors"),
        (
            first["count"]
            + F.when(first.node != second.node, second["count"]).otherwise(0)
        ).alias("n_paths"),
    )
    return child_pairs.filter(
        (F.col("errors") <= budget)
        & _unsigned_less_equal(F.col("first"), F.col("second"))
    )


def _unsigned_less_equal(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(-(2**63)) <= second.bitwiseXOR(-(2**63))


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per distinct node."""
    node = F.explode(F.array_distinct(F.array("first", "second")))
    return pairs.select("trie", "first", "second", node.alias("node"))
