"""Graph analysis of network connectivity based on observed traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.operators.flows import classify_flows
from cloud_estate.operators.graph import find_reachable_nodes
from cloud_estate.operators.graph.components import label_components
from cloud_estate.operators.keyed import lookup
from cloud_estate.operators.rule_review import internet_exposure
from cloud_estate.operators.subnets import get_usable_subnets
from cloud_estate.sources.scratch import materialize


def find_network_components(flows: DataFrame, networks: DataFrame) -> DataFrame:
    """Find the traffic graph's connected components, each identified by its lowest network ID."""
    bidirectional_edges = flows.where("network_id != peer_network_id").selectExpr(
        "stack(2, network_id, peer_network_id, peer_network_id, network_id) AS (node, target)"
    )
    edges = materialize(
        _filter_known_network_links(bidirectional_edges, networks), "links"
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("neighbour_count"))
    members = materialize(
        networks.selectExpr("network_id AS node")
        .join(label_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS network_id",
            "coalesce(label, node) AS label",
            "coalesce(neighbour_count, 0) AS neighbour_count",
        ),
        "members",
    )
    components = members.groupBy("label").agg(
        F.min("network_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(members, components, ["label"]).select(
        "network_id", "component_id", "component_size", "neighbour_count"
    )


def compute_lateral_reach(
    flows: DataFrame, networks: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find networks reachable from exposed admin ports by lateral movement over allowed flows."""
    subnets = get_usable_subnets(networks)
    entry_nodes = (
        internet_exposure(subnets, rules)
        .where("admin_port")
        .selectExpr("network_id AS node")
    )
    cross_network_flows = flows.where(
        "network_id != peer_network_id AND direction IN ('Inbound', 'Outbound')"
    )
    allowed_edges = (
        classify_flows(cross_network_flows, subnets, rules)
        .where("verdict = 'Allow'")
        .selectExpr(
            "if(direction = 'Outbound', network_id, peer_network_id) AS node",
            "if(direction = 'Outbound', peer_network_id, network_id) AS target",
        )
    )
    return find_reachable_nodes(
        _filter_known_network_links(allowed_edges, networks), entry_nodes
    ).selectExpr("node AS network_id", "hops", "origin AS entry_network_id")


def _filter_known_network_links(edges: DataFrame, networks: DataFrame) -> DataFrame:
    edges = edges.distinct()
    for endpoint in ("node", "target"):
        edges = lookup(
            edges,
            networks.select(F.col("network_id").alias(endpoint)),
            [endpoint],
            "inner",
        )
    return edges
