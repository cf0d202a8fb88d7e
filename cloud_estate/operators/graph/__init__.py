"""Graph traversals over edge tables with the columns `node` and `target`.

Dependency graphs are numerous, mostly tiny, and identified by an additional `graph` column. A graph
within the size threshold is aggregated into one row and traversed with array functions, at the cost
of one shuffle. Larger graphs are traversed to any depth with iterative joins and path contraction.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.operators.graph import by_joins, in_row
from cloud_estate.operators.keyed import keep_first_per_key, lookup
from cloud_estate.settings import SMALL_GRAPH_EDGES
from cloud_estate.sources.scratch import materialize

Traversal = Callable[[DataFrame], DataFrame]


def find_shortest_paths(
    edges: DataFrame, from_origin: Column | None = None
) -> DataFrame:
    """Return (graph, origin, node, hops) for each node an origin reaches in one or more hops.

    `from_origin` flags the outgoing edges of origin nodes. By default, every node is an origin.
    """
    is_start_edge = F.lit(True) if from_origin is None else from_origin
    flagged_edges = edges.select(
        "graph", "node", "target", is_start_edge.alias("starts")
    )
    traverse_large = partial(by_joins.paths, visit=["graph", "origin", "node"])
    return _dispatch_by_graph_size(flagged_edges, in_row.paths, traverse_large)


def find_paths_from_nearest_origin(edges: DataFrame, from_origin: Column) -> DataFrame:
    """Like `find_shortest_paths`, but keep only each node's nearest origin (the lowest on ties)."""
    flagged_edges = edges.select("graph", "node", "target", from_origin.alias("starts"))
    paths = _dispatch_by_graph_size(
        flagged_edges, in_row.paths, partial(by_joins.paths, visit=["graph", "node"])
    )
    return keep_first_per_key(paths, ["graph", "node"], "hops", "origin")


def find_longest_paths(edges: DataFrame) -> DataFrame:
    """Return (graph, node, depth) for every node with an outgoing edge.

    The depth is the length of the node's longest path, or null if the node can reach a cycle.
    """
    return _dispatch_by_graph_size(
        edges.select("graph", "node", "target"), in_row.depths, by_joins.depths
    )


def find_cyclic_nodes(edges: DataFrame) -> DataFrame:
    """Return (graph, node) for every node that lies on a cycle."""
    return _dispatch_by_graph_size(
        edges.withColumn("starts", F.lit(True)), in_row.cyclic, by_joins.cyclic
    )


def find_reachable_nodes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (node, origin, hops) for every reachable node in a single graph.

    Each node is assigned its nearest origin, breaking ties by lowest origin.
    """
    initial_labels = origins.selectExpr(
        "0 AS graph", "node", "node AS origin", "0 AS hops"
    ).distinct()
    edges = materialize(edges.withColumn("graph", F.lit(0)), "edges")
    return by_joins.compute_min_hops(
        edges, materialize(initial_labels, "origins"), ["node"]
    ).drop("graph")


def _dispatch_by_graph_size(
    edges: DataFrame, traverse_small: Traversal, traverse_large: Traversal
) -> DataFrame:
    edges = materialize(edges, "edges")
    threshold = SMALL_GRAPH_EDGES.get(edges.sparkSession)
    large_graphs = (
        edges.groupBy("graph").count().where(F.col("count") > threshold).select("graph")
    )

    def aggregate_edges(df: DataFrame) -> DataFrame:
        edge = F.struct(*df.drop("graph").columns)
        return df.groupBy("graph").agg(F.collect_list(edge).alias("edges"))

    if large_graphs.isEmpty():
        return traverse_small(aggregate_edges(edges))
    small_results = traverse_small(
        aggregate_edges(lookup(edges, large_graphs, ["graph"], "left_anti"))
    )
    large_edges = materialize(
        lookup(edges, large_graphs, ["graph"], "left_semi"), "edges"
    )
    return small_results.unionByName(traverse_large(large_edges))
