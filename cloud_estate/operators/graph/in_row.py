"""Traversals for small graphs, each stored as a single row with an `edges` array."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paths(graphs: DataFrame) -> DataFrame:
    """Run a breadth-first search from each origin. Layer k contains the nodes k + 1 hops away."""

    def get_successors(nodes: Column) -> Column:
        return F.filter("edges", lambda edge: F.array_contains(nodes, edge["node"]))[
            "target"
        ]

    def run_bfs(origin: Column) -> Column:
        layers = _expand_frontiers(
            F.array_distinct(get_successors(F.array(origin))),
            lambda visited: F.array_except(
                get_successors(F.element_at(visited, -1)), F.flatten(visited)
            ),
            done=lambda visited: F.size(F.element_at(visited, -1)) == 0,
        )
        return F.struct(origin.alias("origin"), layers.alias("layers"))

    origins = F.array_distinct(F.filter("edges", lambda edge: edge["starts"])["node"])
    return (
        graphs.select("graph", F.inline(F.transform(origins, run_bfs)))
        .select("graph", "origin", F.posexplode("layers").alias("layer", "nodes"))
        .selectExpr("graph", "origin", "explode(nodes) AS node", "layer + 1 AS hops")
    )


def depths(graphs: DataFrame) -> DataFrame:
    """Compute each node's longest path length, or null if it can reach a cycle.

    Layer k contains the nodes with an outgoing path of k + 1 edges. Nodes that remain once the
    layers converge can reach a cycle.
    """

    def get_predecessors(nodes: Column) -> Column:
        incoming_edges = F.filter(
            "edges", lambda edge: F.array_contains(nodes, edge["target"])
        )
        return F.array_distinct(incoming_edges["node"])

    def compute_depth(node: Column) -> Column:
        layer_count = F.size(
            F.filter("layers", lambda layer: F.array_contains(layer, node))
        )
        has_finite_depth = ~F.array_contains(F.element_at("layers", -1), node)
        return F.struct(
            node.alias("node"), F.when(has_finite_depth, layer_count).alias("depth")
        )

    layers = _expand_frontiers(
        F.array_distinct("edges.node"),
        lambda visited: get_predecessors(F.element_at(visited, -1)),
        done=lambda visited: F.element_at(visited, -1)
        == F.try_element_at(visited, F.lit(-2)),
    )
    return graphs.withColumn("layers", layers).select(
        "graph", F.inline(F.transform(F.get("layers", 0), compute_depth))
    )


def cyclic(graphs: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle, i.e. are reachable from themselves."""
    return paths(graphs).where("origin = node").select("graph", "node")


def _expand_frontiers(
    initial_frontier: Column, next_frontier: Callable[[Column], Column], done: Callable
) -> Column:
    """Build an array of frontiers within a row. The edge count bounds the steps needed."""

    def expand(layers: Column, _: Column) -> Column:
        return F.when(done(layers), layers).otherwise(
            F.array_append(layers, next_frontier(layers))
        )

    return F.aggregate(
        "edges", F.array(initial_frontier).cast("array<array<string>>"), expand
    )
