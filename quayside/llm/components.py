"""Connected components by iterative minimum-neighbour linking and pointer jumping.

Each iteration runs one aggregation and two joins over the edges, never adds edges, and roughly halves the depth
of every tree (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from quayside.operators.joins import lookup_join
from quayside.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    The result is materialized and omits nodes that are their own root.
    """
    graph = materialize(_canonicalize_edges(edges))
    while True:
        parents = materialize(
            graph.groupBy("node").agg(
                F.min("root").alias("least"), count("*").alias("n_links")
            )
        )
        internal_nodes = parents.join(
            parents.select(col("least").alias("node")).distinct(), "node", "left_semi"
        )
        if parents.filter("n_links > 1").isEmpty() and internal_nodes.isEmpty():
            return graph
        graph = lookup_join(
            graph, parents.selectExpr("node", "least AS best"), ["node"], "inner"
        )
        graph = lookup_join(
            graph, parents.selectExpr("node AS root", "least AS above"), ["root"]
        )
        # Redirect each node's parent edge to its grandparent. Move any other edge to the parents of its endpoints.
        src = when(col("root") == col("best"), col("node")).otherwise(col("best"))
        graph = materialize(
            _canonicalize_edges(graph.select(src, coalesce("above", "root")))
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    endpoints = edges.toDF("one", "other").filter("one != other")
    return endpoints.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()
