"""Propose least-privilege rules for subnets without rules, based on their benign traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.functions.ports import (
    MAX_PORT,
    OTHER_SERVICE,
    format_port_range,
    service_name,
)
from cloud_estate.functions.text import all_non_empty
from cloud_estate.models.threats import FEATURE_COLUMNS, count_reviews, with_features
from cloud_estate.operators.flows import locate_addresses
from cloud_estate.operators.keyed import flag_matches, lookup

SUBNET_KEY = ("network_id", "position")
ROUTE_KEY = ("direction", "protocol", "src_tag", "dst_tag")

ALLOW_PRIORITY = 100
DENY_PRIORITY = 4096


def propose_rule_sets(
    flows: DataFrame, subnets: DataFrame, rules: DataFrame, min_flows: int = 2
) -> DataFrame:
    """Propose a default-deny rule set for each subnet without rules, allowing its benign traffic.

    Each route (direction, protocol and both tags) gets one Allow rule listing exactly the ports
    used by benign flows, and each direction gets a catch-all Deny rule. Allow rules never overlap,
    so they share a priority. `flow_count` is the number of flows supporting a rule.

    A single flow opens a port if an analyst labelled it benign or the port belongs to a known
    service. Other ports require `min_flows` flows, so an isolated probe cannot open one. Portless
    protocols, such as Icmp, are allowed by name with the port `*`.
    """
    flagged_subnets = flag_matches(subnets, rules, ["rule_set"], "has_rules")
    subnet_flows = locate_addresses(filter_benign_flows(flows), flagged_subnets).where(
        "NOT has_rules"
    )
    port = F.col("dst_port")
    is_known = port.isNull() | (service_name(port) != OTHER_SERVICE)
    has_benign_review = F.bool_or(F.col("review_label") == "benign").alias(
        "vouched_for"
    )
    allowed_ports = (
        subnet_flows.groupBy(*SUBNET_KEY, "subnet_name", *ROUTE_KEY, "dst_port")
        .agg(F.count("*").alias("flow_count"), has_benign_review)
        .where(is_known | F.col("vouched_for") | (F.col("flow_count") >= min_flows))
    )
    # The collected list is bounded because a route has at most one row per port.
    port_ranges = _format_port_ranges(F.sort_array(F.collect_list(port)))
    allow_rules = (
        allowed_ports.groupBy(*SUBNET_KEY, "subnet_name", *ROUTE_KEY)
        .agg(
            F.when(F.bool_or(port.isNull()), F.lit(["*"]))
            .otherwise(port_ranges)
            .alias("dst_port_ranges"),
            F.sum("flow_count").alias("flow_count"),
        )
        .withColumns({"access": F.lit("Allow"), "priority": F.lit(ALLOW_PRIORITY)})
    )
    deny_rules = flagged_subnets.where("NOT has_rules").select(
        *SUBNET_KEY,
        "subnet_name",
        F.explode(F.lit(["Inbound", "Outbound"])).alias("direction"),
        *[F.lit("*").alias(name) for name in ROUTE_KEY[1:]],
        F.lit(["*"]).alias("dst_port_ranges"),
        F.lit(0).alias("flow_count"),
        F.lit("Deny").alias("access"),
        F.lit(DENY_PRIORITY).alias("priority"),
    )
    rule_name = F.replace(
        F.concat_ws("-", "access", *ROUTE_KEY), F.lit("*"), F.lit("Any")
    )
    return allow_rules.unionByName(deny_rules).select(
        *SUBNET_KEY,
        "subnet_name",
        F.concat_ws("-", F.lit("proposed"), *SUBNET_KEY).alias("rule_set"),
        rule_name.alias("rule_name"),
        "priority",
        "direction",
        "access",
        "protocol",
        F.col("src_tag").alias("src_prefix"),
        F.col("dst_tag").alias("dst_prefix"),
        F.lit("*").alias("src_port_range"),
        F.lit(None).cast("string").alias("dst_port_range"),
        "dst_port_ranges",
        "flow_count",
    )


def filter_benign_flows(flows: DataFrame) -> DataFrame:
    """Return flows that appear benign and can be expressed as a rule.

    Few flows are reviewed, so a flow is excluded if either it or most reviewed flows with the same
    features, across the whole estate, were labelled hostile.
    """
    suspicious_features = (
        count_reviews(flows)
        .groupBy(*FEATURE_COLUMNS)
        .agg(F.expr("sum(reviews * label) / sum(reviews) AS hostile_share"))
        .where("hostile_share > 0.5")
    )
    is_portless = F.expr("dst_port IS NULL AND upper(protocol) NOT IN ('TCP', 'UDP')")
    candidates = flows.where(
        F.expr(
            "direction IN ('Inbound', 'Outbound') AND review_label IS DISTINCT FROM 'hostile'"
        )
        & F.expr("'*' NOT IN (protocol, src_tag, dst_tag)")
        & all_non_empty(*map(F.col, ROUTE_KEY))
        & (F.col("dst_port").between(0, MAX_PORT) | is_portless)
    )
    return lookup(
        with_features(candidates), suspicious_features, FEATURE_COLUMNS, "left_anti"
    ).drop(*FEATURE_COLUMNS)


def _format_port_ranges(ports: Column) -> Column:
    """Collapse sorted, distinct ports into a minimal list of `a` and `a-b` range strings."""
    starts = F.filter(ports, lambda port, i: ~F.get(ports, i - 1).eqNullSafe(port - 1))
    ends = F.filter(ports, lambda port, i: ~F.get(ports, i + 1).eqNullSafe(port + 1))
    return F.zip_with(starts, ends, format_port_range)
