"""Reports written as Parquet tables. Each function returns the table it wrote."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.operators.audits import audit_settings, get_setting_checks
from cloud_estate.operators.deployments import prepare_deployments
from cloud_estate.operators.estimates import summarize_daily_callers
from cloud_estate.operators.flows import classify_flows
from cloud_estate.operators.health import deployment_health
from cloud_estate.operators.history import resource_history
from cloud_estate.operators.inventory import get_current_resources
from cloud_estate.operators.keyed import find_hot_keys
from cloud_estate.operators.locks import flag_protected_resources
from cloud_estate.operators.planning import plan_changes
from cloud_estate.operators.rule_review import internet_exposure
from cloud_estate.operators.rules import normalize_rules
from cloud_estate.operators.service_tags import unusable_ranges, with_derived_tags
from cloud_estate.operators.subnets import get_usable_subnets
from cloud_estate.operators.traffic import rule_usage
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.tables import read_table, read_tables, write_table


def write_rule_usage(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the traffic matched by each rule, plus a table of rules with unparseable ports."""
    flows, networks, rules = read_tables(
        spark, input_dir, "flows", "networks", "traffic_rules"
    )
    invalid_rules = normalize_rules(rules).where("error IS NOT NULL")
    write_table(
        invalid_rules.select("rule_set", "rule_name", "port_spec", "error"),
        f"{output_dir}/unreadable_rules",
        mode,
    )
    classified = classify_flows(flows, get_usable_subnets(networks), rules)
    return write_table(rule_usage(classified, rules), f"{output_dir}/rule_usage", mode)


def write_flows_judged_by_address(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Classify flows by service tags derived from their IPs, and report invalid published ranges.

    Tag columns on the input flows are not required and are ignored if present.
    """
    flows, networks, rules = read_tables(
        spark, input_dir, "flows", "networks", "traffic_rules"
    )
    ranges = read_table(spark, input_dir, "service_tags")
    write_table(unusable_ranges(ranges), f"{output_dir}/unusable_ranges", mode)
    tagged = with_derived_tags(flows, ranges, networks)
    classified = classify_flows(tagged, get_usable_subnets(networks), rules).selectExpr(
        "flow_id",
        "array_join(src_tag, ',') AS src_tags",
        "array_join(dst_tag, ',') AS dst_tags",
        "rule_name",
        "verdict",
    )
    return write_table(classified, f"{output_dir}/judged_flows", mode)


def write_resource_history(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the version history of every resource."""
    history = resource_history(read_table(spark, input_dir, "resources"))
    return write_table(history, f"{output_dir}/resource_history", mode)


def write_caller_summaries(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write one compact, mergeable summary of callers per account and day."""
    summaries = summarize_daily_callers(read_table(spark, input_dir, "access_requests"))
    return write_table(summaries, f"{output_dir}/caller_summaries", mode)


def write_deployment_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    mode: str = "errorifexists",
    locks_as_of: datetime | None = None,
) -> DataFrame:
    """Write one row per deployment summarizing changes, settings, exposure, denials and locks."""
    deployments, catalog, resources, control_events = read_tables(
        spark,
        input_dir,
        "deployments",
        "resource_catalog",
        "resources",
        "control_events",
    )
    flows, networks, rules = read_tables(
        spark, input_dir, "flows", "networks", "traffic_rules"
    )
    prepared = materialize(prepare_deployments(deployments, networks), "prepared")
    current_resources = materialize(_get_current_health_resources(resources), "current")
    subnets = materialize(get_usable_subnets(networks), "subnets")
    health = deployment_health(
        prepared,
        plan=plan_changes(prepared, catalog, current_resources, is_current=True),
        audited=audit_settings(current_resources, get_setting_checks(catalog)),
        protected=flag_protected_resources(
            current_resources, control_events, locks_as_of
        ),
        exposure=internet_exposure(subnets, rules),
        classified=classify_flows(flows, subnets, rules),
    )
    return write_table(health, f"{output_dir}/deployment_health", mode)


def _get_current_health_resources(resources: DataFrame) -> DataFrame:
    """Return the current resources, using a single shuffle of only the columns the report needs."""
    pruned = resources.drop("taken_at", "scope", "environment", "depends_on")
    hot_keys = find_hot_keys(pruned, "deployment_id")
    is_hot = F.col("deployment_id").isin(hot_keys)
    non_skewed = get_current_resources(pruned.where(~is_hot), keep_together=True)
    return (
        non_skewed.union(get_current_resources(pruned.where(is_hot)))
        if hot_keys
        else non_skewed
    )
