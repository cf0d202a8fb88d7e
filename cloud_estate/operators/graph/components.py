"""Connected components of a single undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.operators.keyed import lookup
from cloud_estate.sources.scratch import materialize

_MERGE_RADIUS = 3


def label_components(edges: DataFrame) -> DataFrame:
    """Return (node, label), where the label identifies the node's connected component.

    `edges` must contain each edge in both directions. Every iteration puts the nodes in a new
    pseudo-random order, labels each with the minimum node within a few hops, and merges nodes that
    share a label. The graph is expected to shrink by a constant factor per iteration, regardless of
    its diameter (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local
    contractions", 2018).
    """
    label_history = []
    while not label_history or not edges.isEmpty():
        label_history.append(
            materialize(_find_min_nearby_node(edges, seed=len(label_history)), "groups")
        )
        edges = materialize(_contract_groups(edges, label_history[-1]), "links")

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        merged = lookup(previous_labels, labels.toDF("label", "merged_into"), ["label"])
        labels = merged.select(
            "node", F.coalesce("merged_into", "label").alias("label")
        )
    return labels


def _find_min_nearby_node(edges: DataFrame, seed: int) -> DataFrame:
    min_label = F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
    with_self_loops = edges.select(
        "node", F.explode(F.array("node", "target")).alias("target")
    )
    labels = (
        with_self_loops.withColumnRenamed("target", "label")
        .groupBy("node")
        .agg(min_label)
    )
    for _ in range(_MERGE_RADIUS - 1):
        candidates = lookup(with_self_loops, labels.toDF("target", "label"), ["target"])
        labels = candidates.groupBy("node").agg(min_label)
    return labels


def _contract_groups(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("node", "target"):
        relabelled = lookup(edges, labels.toDF(endpoint, "label"), [endpoint])
        edges = relabelled.withColumn(endpoint, F.col("label")).drop("label")
    return edges.where("node != target").distinct()
