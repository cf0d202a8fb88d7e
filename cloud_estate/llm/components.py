"""Connected components of an edge list, each labeled by its minimum node ID."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.llm.batches import Columns, map_partitions
from cloud_estate.operators.keyed import lookup
from cloud_estate.settings import Threshold
from cloud_estate.sources.scratch import materialize

# The graph is contracted with joins until it has at most this many edges. The threshold does not
# affect results.
MAX_LOCAL_EDGES = Threshold("spark.cloud_estate.finalLinks", 250_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for the nodes in the undirected `edges` (node, other).

    Each contraction round merges every node into its lowest-ranked neighbor (itself included)
    under a new pseudo-random ordering. This removes a constant fraction of the nodes regardless
    of topology and needs only aggregations and splittable joins, so it tolerates skew from
    high-degree nodes. A single task labels the remaining graph, whose size is bounded.
    """
    max_local_edges = MAX_LOCAL_EDGES.get(edges.sparkSession)
    edges = materialize(_deduplicate_edges(edges), "links")
    rounds = []
    while edges.count() > max_local_edges:
        rounds.append(
            materialize(_choose_merge_targets(edges, seed=len(rounds)), "merges")
        )
        for column in ("node", "other"):
            edges = with_component(edges, rounds[-1], column).withColumn(
                column, F.col("component")
            )
        edges = materialize(_deduplicate_edges(edges), "links")

    labels = map_partitions(
        edges.repartition(1), _label_components_locally, "node long, component long"
    )
    for merge_targets in reversed(rounds):
        labels = with_component(merge_targets, labels, "component")
    if rounds:
        labels = materialize(labels, "labels")
        min_nodes = (
            labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        labels = with_component(labels, min_nodes, "component")
    return materialize(labels, "components")


def with_component(
    df: DataFrame, labels: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Set `component` to the label of each row's node, falling back to the node ID."""
    joined = lookup(
        df, labels.select("node", "component").toDF(node_col, "_label"), [node_col]
    )
    return joined.withColumn("component", F.coalesce("_label", node_col)).drop("_label")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components connected by the edges (`left`, `right`) using union-find.

    `labels` maps each node index to the minimum index in its component.
    """
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.where("node != other").select(*endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col):
        return F.xxhash64(F.lit(seed), node_col)

    target = F.when(hash_node("node") < hash_node("other"), F.col("node")).otherwise(
        F.col("other")
    )
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"), target.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _label_components_locally(batches) -> list[Columns]:
    if not (batches := list(batches)):
        return []
    edges = pa.concat_batches(batches)
    nodes, endpoint_indices = np.unique(
        [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    labels = merge_labels(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
    return [{"node": nodes, "component": nodes[labels]}]
