"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only the minimum neighbour of each node. This takes an aggregation and a join, so a node's
adjacency list is never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import join_lookup
from tablewright.session import checkpoint


def component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two non-null node columns. Edges may be in either direction and may be duplicated.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("smallest")
    oriented_edges = links.select(
        F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias("root")
    )
    edges = oriented_edges.filter(node != root)
    while True:
        edges = checkpoint(edges.distinct())
        endpoints = edges.select(F.explode(F.array(node, root)).alias("end"), root)
        node_stats = endpoints.groupBy("end").agg(
            F.min(root).alias("smallest"), F.count("*").alias("degree")
        )
        # Convergence check: in a star forest, every node with a smaller neighbour has degree 1.
        internal_nodes = node_stats.filter(
            (min_neighbour < F.col("end")) & (F.col("degree") > 1)
        )
        internal_nodes = checkpoint(
            internal_nodes.select(F.col("end").alias("root"), min_neighbour)
        )
        if internal_nodes.isEmpty():
            return edges
        large_star = edges.join(internal_nodes, "root", "left").select(
            node, F.coalesce(min_neighbour, root).alias("root")
        )
        with_min = join_lookup(
            large_star,
            large_star.groupBy(node).agg(F.min(root).alias("smallest")),
            ["node"],
        )
        edges = with_min.select(
            F.when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
        )
