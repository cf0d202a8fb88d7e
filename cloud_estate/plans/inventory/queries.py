"""Queries on resource inventory, change history, compliance and dependencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.functions.maps import map_text, maps_to_strings
from cloud_estate.jobs.inventory import ingest_feed, merge_feed
from cloud_estate.jobs.reports import write_resource_history
from cloud_estate.operators import audits, dependencies, history, inventory
from cloud_estate.operators.feed import RECORD_FIELDS, RECORD_MAPS
from cloud_estate.operators.inventory import RESOURCE_KEY, TRACKED_FIELDS
from cloud_estate.operators.locks import flag_protected_resources
from cloud_estate.plans.period import end_of_week
from cloud_estate.sources.scratch import create_scratch_folder
from cloud_estate.sources.tables import read_table, read_tables


def merge_inventory_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's upserts and deletes into the latest inventory."""
    return merge_feed(
        spark, data_dir, create_scratch_folder(spark, "inventory")
    ).select(
        *RESOURCE_KEY,
        "origin",
        "line_id",
        *TRACKED_FIELDS,
        *maps_to_strings("tags", "properties")
    )


def audit_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each current resource's name against the naming convention."""
    deployments, catalog = read_tables(
        spark, data_dir, "deployments", "resource_catalog"
    )
    audited = audits.audit_names(
        _load_current_resources(spark, data_dir), deployments, catalog
    )
    return audited.select(*RESOURCE_KEY, "name", "expected_name", "status")


def audit_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each current resource against the expected settings for its type."""
    checks = audits.get_setting_checks(read_table(spark, data_dir, "resource_catalog"))
    return audits.audit_settings(
        _load_current_resources(spark, data_dir), checks
    ).select(*RESOURCE_KEY, "property", "expected", "resource_type", "actual", "status")


def compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize naming, settings and tag compliance by environment and type, with subtotals."""
    deployments, catalog = read_tables(
        spark, data_dir, "deployments", "resource_catalog"
    )
    return audits.build_compliance_scorecard(
        _load_current_resources(spark, data_dir), deployments, catalog
    )


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field-level drift between each deployment's two latest snapshots."""
    return inventory.diff_snapshots(read_table(spark, data_dir, "resources"))


def environment_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's test and prod inventories for review before a promotion."""
    tables = read_tables(
        spark, data_dir, "deployments", "resources", "resource_catalog"
    )
    return inventory.compare_environments(*tables)


def orphaned_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleanup candidates whose deployment, resource group or dependency no longer exists."""
    return inventory.orphaned_resources(
        *read_tables(spark, data_dir, "resources", "deployments")
    )


def resource_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each resource's version history from all snapshots."""
    return write_resource_history(
        spark, data_dir, create_scratch_folder(spark, "history")
    )


def setting_fix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violation frequency, fix rate and time to fix for each expected setting."""
    resources, catalog = read_tables(spark, data_dir, "resources", "resource_catalog")
    return history.setting_fix_rates(resources, audits.get_setting_checks(catalog))


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's direct and transitive dependencies with the minimum hop count."""
    return dependencies.compute_dependency_closure(
        _load_current_resources(spark, data_dir)
    )


def rebuild_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's topological rebuild order and flag resources blocked by cycles."""
    return dependencies.assign_rebuild_waves(_load_current_resources(spark, data_dir))


def teardown_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locked resources and their dependencies that block teardown at the end of week 3."""
    control_events = read_table(spark, data_dir, "control_events")
    flagged_resources = flag_protected_resources(
        _load_current_resources(spark, data_dir), control_events, end_of_week(3)
    )
    return dependencies.find_teardown_blockers(flagged_resources)


def _load_current_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.get_current_resources(read_table(spark, data_dir, "resources"))
