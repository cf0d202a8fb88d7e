"""Flow log queries on subnet activity, rule usage and network connectivity."""

from pyspark.sql import DataFrame, SparkSession

from cloud_estate.jobs.reports import write_flows_judged_by_address, write_rule_usage
from cloud_estate.operators import estimates, flows, topology, traffic
from cloud_estate.operators.subnets import build_standard_subnets, get_usable_subnets
from cloud_estate.sources.scratch import create_scratch_folder
from cloud_estate.sources.tables import read_table, read_tables


def locate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the subnet and rule set for each flow's local address."""
    return flows.locate_addresses(*_load_flows_and_subnets(spark, data_dir)).select(
        "flow_id", "network_id", "local_ip", "position", "subnet_name", "rule_set"
    )


def classify_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flow the verdict of its subnet's first matching rule."""
    classified_flows = _load_classified_flows(spark, data_dir)
    return classified_flows.select(
        "flow_id", "subnet_name", "rule_set", "rule_name", "verdict"
    )


def match_flows_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flow using the service tags of both its addresses at event time."""
    return write_flows_judged_by_address(
        spark, data_dir, create_scratch_folder(spark, "judged-flows")
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage per traffic rule and the volume of unmatched traffic."""
    return write_rule_usage(spark, data_dir, create_scratch_folder(spark, "rule-usage"))


def unmatched_traffic_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent unmatched traffic patterns per rule set."""
    return traffic.find_top_unmatched_traffic(_load_classified_flows(spark, data_dir))


def planned_layout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how past verdicts would change if every network used the standard subnet layout."""
    flow_log, networks, rules = read_tables(
        spark, data_dir, "flows", "networks", "traffic_rules"
    )
    return traffic.compute_layout_impact(
        flow_log, get_usable_subnets(networks), build_standard_subnets(networks), rules
    )


def subnet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each subnet's addresses seen in traffic, including idle subnets."""
    return traffic.compute_subnet_utilization(*_load_flows_and_subnets(spark, data_dir))


def subnet_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zone-to-zone traffic within and across networks to check segmentation."""
    return traffic.build_subnet_traffic_matrix(
        *_load_flows_and_subnets(spark, data_dir)
    )


def admin_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize outbound SSH and RDP connections from bastion subnets."""
    return traffic.admin_sessions(*_load_flows_and_subnets(spark, data_dir))


def flow_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late flows the hourly verdict stream would drop at different watermark delays."""
    return traffic.flow_lateness(read_table(spark, data_dir, "flows"))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group networks into connected components based on observed traffic."""
    return topology.find_network_components(
        *read_tables(spark, data_dir, "flows", "networks")
    )


def lateral_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks reachable from exposed admin ports by lateral movement over allowed flows."""
    tables = read_tables(spark, data_dir, "flows", "networks", "traffic_rules")
    return topology.compute_lateral_reach(*tables)


def approx_rule_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many remote addresses each rule set allows, denies or leaves unmatched."""
    return estimates.estimate_rule_reach(_load_classified_flows(spark, data_dir))


def approx_flow_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flow size quantiles per network and direction as a baseline for bulk transfers."""
    return estimates.estimate_flow_size_quantiles(read_table(spark, data_dir, "flows"))


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: Internet addresses with at least 0.5% of all inbound connections."""
    return estimates.find_heavy_hitter_sources(read_table(spark, data_dir, "flows"))


def _load_flows_and_subnets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    flow_log, networks = read_tables(spark, data_dir, "flows", "networks")
    return flow_log, get_usable_subnets(networks)


def _load_classified_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = read_table(spark, data_dir, "traffic_rules")
    return flows.classify_flows(*_load_flows_and_subnets(spark, data_dir), rules)
