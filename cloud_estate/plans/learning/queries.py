"""Queries for scoring, clustering, forecasting and rule proposals based on the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.models import anomalies, forecast, profiles, proposals, threats
from cloud_estate.operators.subnets import get_usable_subnets
from cloud_estate.plans.period import PERIOD_START, end_of_week
from cloud_estate.sources.scratch import create_scratch_folder
from cloud_estate.sources.tables import read_table, read_tables

TRAINING_WEEKS = 3


def flow_threat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest flows with a threat model trained on three weeks of reviewed flows."""
    output_dir = create_scratch_folder(spark, "threats")
    return threats.write_threat_scores(
        spark, data_dir, output_dir, end_of_week(TRAINING_WEEKS)
    )


def network_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group networks by service mix into four clusters that could each share a rule set."""
    flows = read_table(spark, data_dir, "flows")
    return profiles.cluster_profiles(profiles.build_network_profiles(flows))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each network's daily flow counts for week 4 from the first three weeks."""
    flows = read_table(spark, data_dir, "flows")
    return forecast.forecast_traffic(flows, PERIOD_START.date(), TRAINING_WEEKS)


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each identity's daily activity by anomaly score over accounts, addresses and hours."""
    tables = read_tables(
        spark, data_dir, "access_requests", "identities", "role_grants"
    )
    return anomalies.score_access_anomalies(*tables)


def propose_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose compact least-privilege rule sets from benign traffic for subnets that have none."""
    flows, networks, rules = read_tables(
        spark, data_dir, "flows", "networks", "traffic_rules"
    )
    proposed_rules = proposals.propose_rule_sets(
        flows, get_usable_subnets(networks), rules
    )
    formatted_rules = proposed_rules.withColumn(
        "dst_port_ranges", F.array_join("dst_port_ranges", ",")
    )
    return formatted_rules.drop("dst_port_range")
