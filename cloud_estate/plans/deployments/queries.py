"""Queries on deployment inputs, plans, outputs and health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.functions.maps import map_text, maps_to_strings
from cloud_estate.functions.times import DAY
from cloud_estate.jobs import backend, restores, sweeps
from cloud_estate.jobs import deployments as jobs
from cloud_estate.jobs.reports import write_deployment_health
from cloud_estate.operators import (
    backend_audits,
    dependencies,
    deployments,
    inventory,
    planning,
    preflight,
)
from cloud_estate.operators.inventory import RESOURCE_KEY, TRACKED_FIELDS, TRACKED_MAPS
from cloud_estate.plans.period import PERIOD_START, end_of_week
from cloud_estate.sources.scratch import create_scratch_folder
from cloud_estate.sources.tables import read_table, read_tables


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each deployment's missing inputs with defaults and count the defaulted fields."""
    return deployments.apply_defaults(
        read_table(spark, data_dir, "deployments")
    ).select(
        "deployment_id",
        "project_name",
        "project_abbr",
        "license_plate",
        "subscription_id",
        "tenant_id",
        "environment",
        "location",
        "location_abbr",
        "jumpbox_sku",
        *maps_to_strings("tags"),
        "defaulted_count",
    )


def validate_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all missing or invalid deployment inputs so they can be fixed in one pass."""
    return deployments.validate_deployments(read_table(spark, data_dir, "deployments"))


def resolve_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve deployment networks by naming convention, reporting failed and ambiguous lookups."""
    deployment_inputs, networks = read_tables(
        spark, data_dir, "deployments", "networks"
    )
    resolved = deployments.resolve_networks(deployment_inputs, networks)
    has_match = F.col("match_count") > 0
    return resolved.select(
        "deployment_id",
        "wanted_name",
        "match_count",
        "network_id",
        F.when(has_match, F.concat_ws(",", "network_space")).alias("address_space"),
        F.when(~has_match, "not_found").alias("error"),
    )


def expand_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid deployment into its desired resources, with names and settings."""
    return _load_desired_resources(spark, data_dir).select(
        *RESOURCE_KEY,
        "resource_type",
        "name",
        "resource_group",
        "subscription_id",
        "environment",
        "location",
        *maps_to_strings("tags", "properties"),
    )


def ensure_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing desired resources to the current inventory, leaving existing rows unchanged."""
    current_resources = inventory.get_current_rows(
        read_table(spark, data_dir, "resources")
    )
    return inventory.ensure_resources(
        _load_desired_resources(spark, data_dir),
        current_resources.select(*RESOURCE_KEY, *TRACKED_FIELDS),
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deployments whose global factory, vault or state account names would collide."""
    deployment_inputs, catalog = read_tables(
        spark, data_dir, "deployments", "resource_catalog"
    )
    return deployments.find_name_collisions(
        deployments.filter_valid_deployments(deployment_inputs), catalog
    )


def deploy_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's network and subnet prefixes, or the error that blocks it."""
    return jobs.write_outputs(spark, data_dir, create_scratch_folder(spark, "outputs"))


def misreported_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subnets whose CIDR block in the deployment outputs differs from the deployed block."""
    return preflight.misreported_prefixes(_load_prepared_deployments(spark, data_dir))


def obstructed_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned subnets that cannot be created because they overlap existing subnets."""
    networks = read_table(spark, data_dir, "networks")
    return preflight.obstructed_subnets(
        _load_prepared_deployments(spark, data_dir), networks
    )


def deploy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the resources to create, update or delete for each deployable deployment."""
    return jobs.write_plan(spark, data_dir, create_scratch_folder(spark, "plan"))


def deploy_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all plans to a stored inventory and return each deployment's latest snapshot."""
    updated_inventory = jobs.apply_plan(
        spark, data_dir, create_scratch_folder(spark, "deployment-state")
    )
    return inventory.get_current_resources(updated_inventory).select(
        *RESOURCE_KEY,
        "snapshot_id",
        "name",
        "resource_group",
        "location",
        *maps_to_strings("tags", "properties"),
    )


def reconcile_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all sweeps in order into an empty store and return the repairs each one required."""
    return sweeps.reconcile_sweeps(
        spark, data_dir, create_scratch_folder(spark, "sweeps")
    )


def restore_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a stored copy of prod to the end of day 12 and return the action per resource."""
    state_dir = create_scratch_folder(spark, "restore")
    jobs.store_snapshots(spark, data_dir, state_dir)
    restore_actions = restores.restore_environment(
        spark, data_dir, state_dir, "prod", PERIOD_START + 12 * DAY
    )
    is_retained = F.col("action") != "dropped"
    text_columns = {
        f"{name}_text": F.when(is_retained, map_text(F.col(name)))
        for name in TRACKED_MAPS
    }
    return restore_actions.withColumns(text_columns).drop(*TRACKED_MAPS)


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the existing resources that each planned update or deletion could affect."""
    catalog, resources = read_tables(spark, data_dir, "resource_catalog", "resources")
    plan = planning.plan_changes(
        _load_prepared_deployments(spark, data_dir), catalog, resources
    )
    return dependencies.compute_change_impact(
        plan, inventory.get_current_resources(resources)
    )


def deployment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes, settings, exposure, denied traffic and locks, one row per deployment."""
    output_dir = create_scratch_folder(spark, "health")
    return write_deployment_health(
        spark, data_dir, output_dir, locks_as_of=end_of_week(3)
    )


def bootstrap_backend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap state backends and report what each run created, allowlisted and granted."""
    return backend.bootstrap_backends(
        spark, data_dir, create_scratch_folder(spark, "backends")
    )


def bootstrap_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every request, and each run's first call, before and after the bootstrap."""
    return backend.bootstrap_access(
        spark, data_dir, create_scratch_folder(spark, "backends")
    )


def audit_backend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each requested state backend against the expected names for its subscription."""
    tables = read_tables(
        spark, data_dir, "backend_runs", "deployments", "resource_catalog"
    )
    return backend_audits.audit_backend_runs(*tables)


def audit_backend_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployment's state location, whether it exists, and who else uses it."""
    table_names = "backend_configs", "deployments", "resource_catalog", "resources"
    return backend_audits.audit_backend_configs(
        *read_tables(spark, data_dir, *table_names)
    )


def _load_prepared_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    return deployments.prepare_deployments(
        *read_tables(spark, data_dir, "deployments", "networks")
    )


def _load_desired_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    deployment_inputs, catalog = read_tables(
        spark, data_dir, "deployments", "resource_catalog"
    )
    return deployments.expand_resources(
        deployments.filter_valid_deployments(deployment_inputs), catalog
    )
