"""Local and distributed algorithms for the connected components of a graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultloom.llm.workspace import MAX_LOOKUP_ROWS, Workspace, broadcast_if


def local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest vertex in each vertex's component, given a symmetric adjacency matrix with self-loops."""
    roots = adjacency.argmax(axis=1)
    while (
        roots.any()
        and (
            (new_roots := np.where(adjacency, roots[roots], len(roots)).min(axis=1))
            != roots
        ).any()
    ):
        roots = new_roots
    return roots


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``item`` in a two-column edge list to its ``root``, the smallest item in its component.

    Large-star and small-star steps alternate until the graph is a set of stars, in a number of rounds roughly
    logarithmic in its longest path (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Only the
    minimum of a vertex's neighbours is aggregated, so high-degree vertices do not cause task skew.
    """
    vertex_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*vertex_cols).alias("item"), F.least(*vertex_cols).alias("root")
    ).filter("item != root")
    while True:
        edges = workspace.stage(edges.distinct())
        min_neighbours, num_unconverged = workspace.stage_and_count(
            _min_neighbours(edges), F.col("unsettled")
        )
        if not num_unconverged:
            return min_neighbours.select("item", F.col("lowest").alias("root"))

        can_broadcast = min_neighbours.count() <= MAX_LOOKUP_ROWS
        root_lookup = broadcast_if(
            min_neighbours.withColumnRenamed("item", "root"), can_broadcast
        )
        edges = edges.join(root_lookup, "root").select(
            "item", F.col("lowest").alias("root")
        )
        min_neighbours = workspace.stage(
            edges.groupBy("item").agg(F.min("root").alias("lowest"))
        )
        rewired_edges = (
            edges.join(broadcast_if(min_neighbours, can_broadcast), "item")
            .filter("root != lowest")
            .select("root", "lowest")
        )
        edges = min_neighbours.toDF("item", "root").union(rewired_edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the ``lowest`` of each item and its neighbours, flagging items that are not yet a star centre or leaf."""
    symmetric_edges = edges.selectExpr(
        "stack(2, item, root, root, item) AS (item, other)"
    )
    is_unconverged = (F.min("other") < F.col("item")) & (F.count("*") > 1)
    return symmetric_edges.groupBy("item").agg(
        F.least(F.min("other"), "item").alias("lowest"),
        is_unconverged.alias("unsettled"),
    )
