"""Per-athlete duration models. Their number grows with the athlete count, so they are joined to the rows to score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainring.functions.columns import is_true, sum_of
from chainring.functions.numeric import is_finite
from chainring.models.features import DURATION_FEATURES, FOREST_MODEL_NAME
from chainring.operators.frames import with_expensive_column
from chainring.operators.skew import join_spread

_N_FEATURES = len(DURATION_FEATURES)


def validate_models(models_df: DataFrame) -> DataFrame:
    """Add ``problem`` (null for a valid model) and ``levels`` (a forest's maximum tree height)."""
    linear_problem = F.when(~_is_valid_vector("weights"), "bad_weights").when(
        ~is_finite("intercept"), "bad_intercept"
    )
    problem = (
        F.when(~_is_valid_vector("means"), "bad_means")
        .when(~_is_valid_vector("scales"), "bad_scales")
        .when(F.col("model") != FOREST_MODEL_NAME, linear_problem)
        .when(~is_true(F.size("trees") > 0), "no_trees")
        .when(~is_true(F.forall("trees", _is_valid_tree)), "broken_tree")
        .when(F.exists("heights", lambda height: height.isNull()), "tree_with_loop")
    )
    with_heights_df = with_expensive_column(
        models_df, "heights", F.transform("trees", _tree_height)
    )
    return with_heights_df.withColumns(
        {"problem": problem, "levels": F.array_max("heights")}
    ).drop("heights")


def filter_valid_models(models_df: DataFrame) -> DataFrame:
    """Return the models that pass validation, with their ``levels``."""
    return validate_models(models_df).filter(F.isnull("problem")).drop("problem")


def unusable_models(models_df: DataFrame) -> DataFrame:
    """Return ``athlete_id``, ``model`` and ``problem`` for the models that fail validation."""
    return (
        validate_models(models_df)
        .filter(F.isnotnull("problem"))
        .select("athlete_id", "model", "problem")
    )


def score_with_athlete_models(
    df: DataFrame, models_df: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Score each row once per model of its athlete, adding ``predicted_seconds``.

    ``models_df`` is the output of ``filter_valid_models``. Skewed athlete keys, detected from row counts in
    ``census`` (``df`` by default), are salted before tree traversal. Spark underestimates the size of forests
    from their highly compressed files, so a merge hint prevents a broadcast join.
    """
    weights = F.col("weights")
    linear_pred = sum_of(
        ["intercept", *(weights[i] * _scaled_feature(i) for i in range(_N_FEATURES))]
    )
    forest_pred = F.aggregate(
        "trees", F.lit(0.0), lambda acc, tree: acc + _find_leaf(tree)["seconds"]
    ) / F.size("trees")
    prediction = F.when(F.col("model") == FOREST_MODEL_NAME, forest_pred).otherwise(
        linear_pred
    )
    # A constant feature has a scale of 0. Replace it with 1 to avoid dividing by zero.
    models_df = models_df.withColumn(
        "scales",
        F.transform("scales", lambda scale: F.when(scale == 0, 1.0).otherwise(scale)),
    )
    joined_df = join_spread(df, models_df.hint("merge"), ["athlete_id"], census=census)
    scored_df = joined_df.withColumn("predicted_seconds", prediction)
    return scored_df.drop("means", "scales", "intercept", "weights", "trees", "levels")


def _scaled_feature(index: Column | int) -> Column:
    return (F.col("features")[index] - F.col("means")[index]) / F.col("scales")[index]


def _is_valid_vector(col_name: str) -> Column:
    return is_true((F.size(col_name) == _N_FEATURES) & F.forall(col_name, is_finite))


def _is_leaf(node: Column) -> Column:
    return node["feature"].isNull()


def _is_valid_tree(tree: Column) -> Column:
    """Check that a tree is non-empty and that all nodes have finite values and in-range indices."""
    max_index = F.size(tree) - 1

    def is_valid_node(node: Column) -> Column:
        has_valid_split = node["feature"].between(0, _N_FEATURES - 1) & is_finite(
            node["threshold"]
        )
        has_children = node["low"].between(0, max_index) & node["high"].between(
            0, max_index
        )
        return F.when(_is_leaf(node), is_finite(node["seconds"])).otherwise(
            has_valid_split & has_children
        )

    return (max_index >= 0) & F.forall(tree, is_valid_node)


def _tree_height(tree: Column) -> Column:
    """Count a tree's levels by breadth-first traversal.

    Returns null if the frontier is still non-empty after one step per node, which indicates a cycle.
    """

    def get_children(index: Column) -> Column:
        node = F.get(tree, index)
        return F.when(_is_leaf(node), F.array()).otherwise(
            F.array(node["low"], node["high"])
        )

    def make_state(frontier: Column, level: Column) -> Column:
        return F.struct(frontier.alias("open"), level.alias("level"))

    def descend(state: Column, _: Column) -> Column:
        next_frontier = F.array_distinct(
            F.flatten(F.transform(state["open"], get_children))
        )
        return F.when(F.size(state["open"]) == 0, state).otherwise(
            make_state(next_frontier, state["level"] + 1)
        )

    def get_final_height(state: Column) -> Column:
        return F.when(F.size(state["open"]) == 0, state["level"])

    return F.aggregate(
        tree, make_state(F.lit([0]), F.lit(0)), descend, get_final_height
    )


def _find_leaf(tree: Column) -> Column:
    """Traverse a tree using the row's ``features`` and return the leaf reached."""

    def descend(node: Column, _: Column) -> Column:
        goes_left = _scaled_feature(node["feature"]) <= node["threshold"]
        return F.when(_is_leaf(node), node).otherwise(
            tree[F.when(goes_left, node["low"]).otherwise(node["high"])]
        )

    return F.aggregate(F.sequence(F.lit(1), "levels"), tree[0], descend)
