"""Join-based traversals for graphs of any size, using label propagation over weighted links.

A link (node, source, length) propagates the labels of `source` to `node`, adding `length` hops.
Between iterations, links are contracted to bypass low-degree intermediate nodes
(`_contract_paths`). Chains halve in every iteration, so the number of iterations is logarithmic in
their length.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.operators.keyed import keep_first_per_key, lookup
from cloud_estate.sources.scratch import materialize

# Cap on link lengths, which would otherwise double forever on a cycle. No real path is this long.
_INFINITE_LENGTH = 1 << 40


def paths(edges: DataFrame, visit: Sequence[str]) -> DataFrame:
    """Find the shortest paths that begin with an edge flagged as `starts`."""
    initial_labels = edges.where("starts").selectExpr(
        "graph", "node AS origin", "target AS node", "1 AS hops"
    )
    return compute_min_hops(edges, initial_labels, visit)


def compute_min_hops(
    edges: DataFrame, start: DataFrame, visit: Sequence[str]
) -> DataFrame:
    """Traverse the edges from `start` (graph, origin, node, hops) until the hop counts converge.

    `visit` lists the key columns that identify a visited node. If it excludes the origin, each node
    keeps only its nearest origin, breaking ties by lowest origin.
    """
    links = edges.selectExpr("graph", "target AS node", "node AS source")
    return _propagate_labels(links, start, visit, "hops", "origin").withColumn(
        "hops", F.col("hops").cast("int")
    )


def depths(edges: DataFrame) -> DataFrame:
    """Compute each node's longest path length, or null if it can reach a cycle.

    A depth is final once contraction has removed all of the node's links. Nodes whose links are
    never all removed can reach a cycle.
    """
    links = _with_unit_length(edges.selectExpr("graph", "node", "target AS source"))
    endpoints = edges.selectExpr("graph", "explode(array(node, target)) AS node")
    labels = endpoints.distinct().selectExpr("*", "0L AS hops", "true AS is_new")
    previous_count = None
    while (
        unresolved_count := links.select("graph", "node").distinct().count()
    ) not in (0, previous_count):
        labels = _relaxed(labels, links, ["graph", "node"], F.desc("hops"))
        links = _contract_paths(links, longest=True)
        previous_count = unresolved_count

    unbounded_nodes = links.selectExpr("graph", "node", "true AS endless").distinct()
    joined = labels.where("hops > 0").join(unbounded_nodes, ["graph", "node"], "left")
    return joined.selectExpr(
        "graph", "node", "cast(if(endless, NULL, hops) AS int) AS depth"
    )


def cyclic(edges: DataFrame) -> DataFrame:
    """Find nodes on cycles without computing the transitive closure, which can be quadratic.

    Each node is labelled with its minimum descendant (`ahead`) and minimum ancestor (`behind`).
    Nodes on the same cycle have equal labels, so edges whose endpoints differ are dropped. An edge
    whose labels all refer to one node lies on a cycle through that node. The remaining edges are
    processed again with a new node ordering.
    """
    # Nodes with a finite depth in the reversed graph are unreachable from any cycle. Pruning them
    # first removes long acyclic chains in one step.
    reverse_depths = depths(
        edges.selectExpr("graph", "target AS node", "node AS target")
    )
    edges = lookup(
        edges, reverse_depths.where("depth IS NULL"), ["graph", "node"], "left_semi"
    )
    edges, results = materialize(edges, "edges"), [
        edges.select("graph", "node").limit(0)
    ]
    while not edges.isEmpty():
        labels = _find_min_descendant_and_ancestor(edges, seed=len(results))
        labelled_edges = lookup(
            edges.select("graph", "node", "target"), labels, ["graph", "node"]
        )
        target_labels = labels.withColumnRenamed("node", "target")
        same_label_edges = materialize(
            lookup(labelled_edges, target_labels, target_labels.columns, "left_semi"),
            "edges",
        )
        results.append(same_label_edges.where("ahead = behind").select("graph", "node"))
        edges = same_label_edges.where("ahead != behind")
    return reduce(DataFrame.unionByName, results).distinct()


def _find_min_descendant_and_ancestor(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's minimum descendant and ancestor, including itself, in seeded hash order."""
    links = edges.selectExpr(
        "graph",
        "stack(2, true, node, target, false, target, node) AS (forward, node, source)",
    ).selectExpr("struct(graph AS id, forward) AS graph", "node", "source")
    endpoints = links.selectExpr(
        "graph", "explode(array(node, source)) AS node"
    ).distinct()
    initial_labels = endpoints.selectExpr("*", "node AS label", "0 AS hops")
    labels = _propagate_labels(
        links,
        initial_labels,
        ["graph", "node"],
        F.xxhash64(F.lit(seed), "label"),
        "label",
    )
    return labels.groupBy(F.col("graph.id").alias("graph"), "node").agg(
        F.max_by("label", "graph.forward").alias("ahead"),
        F.min_by("label", "graph.forward").alias("behind"),
    )


def _propagate_labels(
    links: DataFrame, start: DataFrame, visit: Sequence[str], *order: Column | str
) -> DataFrame:
    """Propagate labels until convergence, keeping the first by `order` for each `visit` key."""
    links = _with_unit_length(links)
    labels = start.withColumn("is_new", F.lit(True))
    should_contract = True
    while True:
        labels = _relaxed(labels, links, visit, *order)
        if labels.where("is_new").isEmpty():
            return labels.drop("is_new")
        if should_contract:
            links = _contract_paths(links, longest=False)
            should_contract = not links.where("is_fresh").isEmpty()


def _with_unit_length(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "graph", "node", "source", "1L AS length", "true AS is_fresh"
    )


def _relaxed(
    labels: DataFrame, links: DataFrame, visit: Sequence[str], *order: Column | str
) -> DataFrame:
    """Run one edge relaxation step, only where the label or the link is new since the last step."""
    source_labels = labels.withColumnRenamed("node", "source")
    propagated = lookup(
        links, source_labels, ["graph", "source"], "inner", F.expr("is_new OR is_fresh")
    )
    propagated = propagated.withColumns(
        {"hops": F.expr("hops + length"), "is_new": F.lit(True)}
    )
    candidates = labels.withColumn("is_new", F.lit(False)).union(
        propagated.select(labels.columns)
    )
    return materialize(
        keep_first_per_key(candidates, visit, *order, "is_new"), "labels"
    )


def _contract_paths(links: DataFrame, longest: bool) -> DataFrame:
    """Replace each just-relaxed link from a low-degree source with that source's own links.

    A source is bypassed if it has at most one link, or two if the receiving node also has at most
    two. A node's degree therefore never exceeds the greater of its initial degree and four.
    """
    degrees = links.groupBy("graph", "node").agg(F.count("*").alias("degree"))
    links_with_degree = lookup(links, degrees, ["graph", "node"])
    upstream_links = F.collect_list(
        F.expr("if(degree <= 2, struct(source, length), NULL)")
    )
    sources = links_with_degree.groupBy("graph", F.col("node").alias("source")).agg(
        F.max("degree").alias("source_degree"), upstream_links.alias("onward")
    )
    can_bypass = "source_degree = 1 OR greatest(source_degree, degree) <= 2"
    steps = f"if({can_bypass}, onward, array(struct(source, 0L AS length)))"
    contracted = (
        lookup(links_with_degree, sources, ["graph", "source"], "inner")
        .selectExpr(
            "graph",
            "node",
            "length",
            f"{can_bypass} AS is_fresh",
            f"explode({steps}) AS step",
        )
        .withColumns(
            {"source": F.col("step.source"), "length": F.expr("length + step.length")}
        )
    )
    if not longest:
        contracted = contracted.where("node != source")
    length = (
        F.least(F.max("length"), F.lit(_INFINITE_LENGTH))
        if longest
        else F.min("length")
    )
    merged = contracted.groupBy("graph", "node", "source").agg(
        length.alias("length"), F.max("is_fresh").alias("is_fresh")
    )
    return materialize(merged, "links")
