"""Analyse the resource dependency graph of each deployment.

`current_resources` must contain one row per current resource.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.functions.text import concat_sorted
from cloud_estate.operators.graph import (
    find_cyclic_nodes,
    find_longest_paths,
    find_paths_from_nearest_origin,
    find_shortest_paths,
)
from cloud_estate.operators.inventory import RESOURCE_KEY
from cloud_estate.operators.keyed import flag_matches, lookup
from cloud_estate.sources.scratch import materialize


def compute_dependency_closure(current_resources: DataFrame) -> DataFrame:
    """Return transitive dependencies with minimum hop counts. A self-dependency marks a cycle."""
    return find_shortest_paths(_build_edges(current_resources)).selectExpr(
        "graph AS deployment_id", "origin AS resource_key", "node AS ancestor", "hops"
    )


def assign_rebuild_waves(current_resources: DataFrame) -> DataFrame:
    """Assign each resource to the first rebuild wave after all of its dependencies.

    A resource in a cycle is `cyclic` and one that depends on a cyclic resource is `blocked`;
    neither gets a wave. Dependencies outside the deployment's inventory are ignored.
    """
    dependencies = materialize(
        current_resources.select(*RESOURCE_KEY, "depends_on"), "dependencies"
    )
    nodes = dependencies.selectExpr("deployment_id AS graph", "resource_key AS node")
    edges = _filter_edges_by_target(_build_edges(dependencies), nodes)
    depths = materialize(find_longest_paths(edges), "depths").withColumn(
        "stuck", F.isnull("depth")
    )
    unresolved_edges = _filter_edges_by_target(edges, depths.where("stuck"))
    cyclic_nodes = find_cyclic_nodes(unresolved_edges).withColumn("cyclic", F.lit(True))
    return (
        nodes.join(depths, ["graph", "node"], "left")
        .join(cyclic_nodes, ["graph", "node"], "left")
        .selectExpr(
            "graph AS deployment_id",
            "node AS resource_key",
            "CASE WHEN cyclic THEN 'cyclic' WHEN stuck THEN 'blocked' ELSE 'ok' END AS status",
            "if(stuck IS NULL, 0, depth) AS wave",
        )
    )


def compute_change_impact(plan: DataFrame, current_resources: DataFrame) -> DataFrame:
    """Return the transitive dependents of each resource planned for update or deletion."""
    changes = materialize(
        plan.where("action IN ('update', 'delete')").select(*RESOURCE_KEY, "action"),
        "changes",
    )
    origins = changes.selectExpr("deployment_id AS graph", "resource_key AS node")
    reversed_edges = _build_edges(current_resources).selectExpr(
        "graph", "target AS node", "node AS target"
    )
    flagged_edges = flag_matches(reversed_edges, origins, ["graph", "node"], "changes")
    dependents = (
        find_shortest_paths(flagged_edges, from_origin=F.col("changes"))
        .where("origin != node")
        .groupBy(
            F.col("graph").alias("deployment_id"), F.col("origin").alias("resource_key")
        )
        .agg(
            F.count("*").alias("dependent_count"),
            concat_sorted(F.collect_list("node")).alias("dependents"),
            F.max("hops").alias("max_hops"),
        )
    )
    return changes.join(dependents, list(RESOURCE_KEY), "left").fillna(
        {"dependent_count": 0, "dependents": "", "max_hops": 0}
    )


def find_teardown_blockers(resources: DataFrame) -> DataFrame:
    """Label resources as locked, held or deletable based on the `protected` column.

    A resource is held if a locked resource depends on it; `blocked_by` names the nearest one.
    """
    nodes = materialize(
        resources.select(*RESOURCE_KEY, "depends_on", "protected"), "protection"
    )
    blockers = find_paths_from_nearest_origin(
        _build_edges(nodes, "protected"), F.col("protected")
    ).selectExpr(
        "graph AS deployment_id", "node AS resource_key", "origin AS blocked_by", "hops"
    )
    status = (
        F.when(F.col("protected"), "locked")
        .when(F.col("blocked_by").isNotNull(), "held")
        .otherwise("deletable")
    )
    return lookup(nodes, blockers, RESOURCE_KEY, where=~F.col("protected")).select(
        *RESOURCE_KEY, status.alias("status"), "blocked_by", "hops"
    )


def _build_edges(resources: DataFrame, *extra_columns: str) -> DataFrame:
    return resources.selectExpr(
        "deployment_id AS graph",
        "resource_key AS node",
        "explode(array_distinct(depends_on)) AS target",
        *extra_columns,
    ).where("target IS NOT NULL")


def _filter_edges_by_target(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    targets = nodes.selectExpr("graph", "node AS target")
    return lookup(edges, targets, ["graph", "target"], "left_semi")
