"""Static analysis of the address plan and traffic rules, without using the flow log."""

from pyspark.sql import DataFrame, SparkSession

from cloud_estate.jobs.subnets import register_subnets
from cloud_estate.operators import rule_review, rule_similarity, rules, subnets
from cloud_estate.sources.scratch import create_scratch_folder
from cloud_estate.sources.tables import read_table, read_tables


def allocate_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each network's first CIDR block into the four standard subnets, or report an error."""
    return subnets.allocate_subnets(read_table(spark, data_dir, "networks"))


def register_manual_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subnet registry by merging manually created subnets into the planned subnets."""
    return register_subnets(
        spark, data_dir, create_scratch_folder(spark, "subnet-register")
    )


def subnet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subnets that overlap, fall outside their network or cannot be parsed."""
    return subnets.subnet_conflicts(read_table(spark, data_dir, "networks"))


def free_address_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each network's unallocated address ranges available for new subnets."""
    return subnets.find_free_address_ranges(read_table(spark, data_dir, "networks"))


def network_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the networks that each network cannot peer with due to overlapping address ranges."""
    return subnets.network_overlaps(read_table(spark, data_dir, "networks"))


def normalize_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode traffic rules into one row per destination port range, flagging parse errors."""
    return rules.normalize_rules(read_table(spark, data_dir, "traffic_rules")).select(
        "rule_set", "rule_name", "port_spec", "priority", *rules.PORT_BOUNDS, "error"
    )


def shadowed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find port ranges that never apply because a higher-priority rule shadows them."""
    return rule_review.shadowed_rules(read_table(spark, data_dir, "traffic_rules"))


def bastion_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between bastion subnets' rule sets and the standard bastion rules."""
    networks, traffic_rules = read_tables(spark, data_dir, "networks", "traffic_rules")
    return rule_review.detect_bastion_rule_drift(networks, traffic_rules)


def internet_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subnet's Internet-exposed port ranges after applying priorities and deny rules."""
    networks, traffic_rules = read_tables(spark, data_dir, "networks", "traffic_rules")
    return rule_review.internet_exposure(
        subnets.get_usable_subnets(networks), traffic_rules
    )


def similar_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a near-duplicate of each rule set as a merge candidate."""
    return rule_similarity.find_similar_rule_sets(
        read_table(spark, data_dir, "traffic_rules")
    )
