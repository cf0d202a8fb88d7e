"""Queries on access permissions, request history and deletion locks."""

from pyspark.sql import DataFrame, SparkSession

from cloud_estate.jobs import access as jobs
from cloud_estate.jobs.reports import write_caller_summaries
from cloud_estate.operators import allowlists, grants, locks, requests
from cloud_estate.operators.estimates import estimate_weekly_callers
from cloud_estate.operators.feed import extract_deletions
from cloud_estate.operators.inventory import RESOURCE_KEY, get_current_resources
from cloud_estate.plans.period import end_of_week
from cloud_estate.sources.scratch import create_scratch_folder
from cloud_estate.sources.tables import read_table, read_tables


def allowlist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's allowlist as of the end of week 2."""
    return allowlists.get_allowlist_state(
        read_table(spark, data_dir, "control_events"), end_of_week(2)
    )


def apply_allowlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the allowlist log in daily batches and report what each batch added and removed."""
    return jobs.load_allowlist_changes(
        spark, data_dir, create_scratch_folder(spark, "allowlist")
    )


def allowlist_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's allowlist intervals with the request activity during each."""
    tables = read_tables(spark, data_dir, "control_events", "access_requests")
    return allowlists.allowlist_intervals(*tables)


def stale_allowlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allowlisted addresses idle for at least a week as of the end of week 4."""
    tables = read_tables(spark, data_dir, "control_events", "access_requests")
    return allowlists.find_stale_allowlist_entries(*tables, as_of=end_of_week(4))


def check_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each request against its account's firewall state at request time."""
    return allowlists.check_access(*_load_firewall_inputs(spark, data_dir)).drop("ts")


def denied_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of denied requests per address and account, and flag later successful access."""
    return requests.denied_request_bursts(*_load_firewall_inputs(spark, data_dir))


def state_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes within a minute of another caller's write, a sign of concurrent deployments."""
    return requests.state_write_conflicts(
        read_table(spark, data_dir, "access_requests")
    )


def approx_rolling_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day distinct caller addresses per account from daily summaries."""
    return estimate_weekly_callers(
        write_caller_summaries(spark, data_dir, create_scratch_folder(spark, "callers"))
    )


def apply_lock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lock table in two incremental loads: the first two weeks, then the rest."""
    state_dir = create_scratch_folder(spark, "locks")
    jobs.load_lock_changes(spark, data_dir, state_dir, before=end_of_week(2))
    return jobs.load_lock_changes(spark, data_dir, state_dir, since=end_of_week(2))


def protected_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag resources whose resource group has a deletion lock as of the end of week 3."""
    resources, control_events = read_tables(
        spark, data_dir, "resources", "control_events"
    )
    current_resources = get_current_resources(resources)
    flagged_resources = locks.flag_protected_resources(
        current_resources, control_events, end_of_week(3)
    )
    return flagged_resources.select(
        *RESOURCE_KEY, "resource_group", "lock_count", "protected"
    )


def lock_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a previously locked resource group had no deletion lock."""
    return locks.lock_gaps(read_table(spark, data_dir, "control_events"))


def deletes_against_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delete event against the locks active on its resource group at that time."""
    feed, control_events = read_tables(
        spark, data_dir, "inventory_feed", "control_events"
    )
    return locks.deletes_against_locks(extract_deletions(feed), control_events)


def resolve_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each bootstrap run's login to a directory object, or report why it failed."""
    runs, identities = read_tables(spark, data_dir, "backend_runs", "identities")
    resolved = grants.resolve_principals(runs, identities)
    return resolved.select(
        "run_id", "account_type", "login_name", "status", "object_id"
    )


def expand_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grants each project's identities need on its subscriptions and state accounts."""
    identities, deployments, resources = read_tables(
        spark, data_dir, "identities", "deployments", "resources"
    )
    targets = grants.build_subscription_targets(deployments).unionByName(
        grants.build_state_account_targets(deployments, resources)
    )
    return grants.expand_grants(identities, targets)


def missing_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find desired grants that are missing, under both exact and substring role matching."""
    existing_grants = read_table(spark, data_dir, "role_grants")
    return grants.find_missing_grants(expand_grants(spark, data_dir), existing_grants)


def grant_subscription_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant service principals Contributor on their subscriptions and return the grants table."""
    return jobs.grant_subscription_role(
        spark, data_dir, create_scratch_folder(spark, "grants")
    )


def effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identities per resource and role, including inherited grants."""
    return grants.effective_access(
        *read_tables(spark, data_dir, "resources", "role_grants")
    )


def grant_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revocable grants: deleted identity, empty scope, or implied by a broader grant."""
    tables = read_tables(spark, data_dir, "role_grants", "identities", "resources")
    return grants.grant_review(*tables)


def state_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each storage account's data role holders with its actual callers."""
    tables = read_tables(spark, data_dir, "resources", "role_grants", "access_requests")
    return grants.state_access_audit(*tables)


def _load_firewall_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    access_requests, control_events, resources = read_tables(
        spark, data_dir, "access_requests", "control_events", "resources"
    )
    return (
        access_requests,
        allowlists.allowlist_events(control_events),
        allowlists.get_account_firewalls(resources),
    )
