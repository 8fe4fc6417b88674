"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainring.llm.scratch import stored
from chainring.operators.joins import compute_salt, salted_join


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the ``first``, ``second`` pairs to ``root``, the minimum of its component.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). Even long chains converge in few iterations.
    """
    endpoints = F.col("first"), F.col("second")
    edges = pairs.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    while True:
        edges = stored(
            edges.filter(F.col("node") != F.col("parent")).distinct(), "edges"
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    joined = salted_join(edges, grandparents, ["parent"], compute_salt("node"), "left")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parent = F.col("least")
    with_min_parent = edges.withColumn(
        "least", F.min("parent").over(Window.partitionBy("node"))
    )
    child = F.when(F.col("parent") == min_parent, F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min_parent.select(child.alias("node"), min_parent.alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("n_edges")
    )
    return degrees.filter((F.col("has_parent") == 1) & (F.col("n_edges") > 1)).isEmpty()
