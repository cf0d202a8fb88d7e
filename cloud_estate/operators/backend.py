"""Replay state backend setup: resource group, storage account, container and caller access.

Runs execute in order and create only what is missing. Each missing resource is therefore created
by the earliest run that needs it, so the replay is an aggregation rather than a loop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.conventions import BACKEND_LOCATION, STATE_ROLE, TRUSTED_SERVICES
from cloud_estate.functions.addresses import is_ipv4_address
from cloud_estate.functions.maps import merge_maps
from cloud_estate.functions.scopes import group_scope, storage_scope
from cloud_estate.functions.text import all_non_empty
from cloud_estate.functions.times import SECOND, add_duration
from cloud_estate.operators.allowlists import ENTRY_KEY, check_access
from cloud_estate.operators.audits import get_setting_checks
from cloud_estate.operators.grants import (
    GRANT_KEY,
    find_missing_grants,
    resolve_principals,
)
from cloud_estate.operators.keyed import broadcast_if_small, keep_first_per_key, lookup

# Maps each run action to the output column that reports it.
_OUTCOME_COLUMNS = {
    "rg": "group_created",
    "storage": "account_created",
    "container": "container_created",
    "allowlist": "ip_allowlisted",
    "grant": "role_granted",
}
_RUN_ORDER = ("ts", "run_id")

# A run's add event sorts after all logged events with the same timestamp.
# The run makes its first call after a fixed delay.
_MAX_SEQ = 2**63 - 1
_FIRST_CALL_DELAY = 5 * SECOND


def validate_runs(runs: DataFrame, identities: DataFrame) -> DataFrame:
    """Add object_id, status and `proceeds`, which is true for logged-in runs with all inputs."""
    inputs = map(F.col, ("subscription_id", "resource_group", "account", "container"))
    has_missing_input = (F.col("status") != "not_logged_in") & ~all_non_empty(*inputs)
    return (
        resolve_principals(runs, identities)
        .withColumn(
            "status", F.when(has_missing_input, "bad_input").otherwise(F.col("status"))
        )
        .withColumn("proceeds", ~F.col("status").isin("not_logged_in", "bad_input"))
    )


def find_resources_to_create(
    runs: DataFrame, inventory: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return missing resource groups, accounts and containers, with the run that creates each."""
    required = runs.where("proceeds").selectExpr(
        *_RUN_ORDER,
        "subscription_id",
        "resource_group",
        "account",
        "stack(3, 'rg', resource_group, 'storage', account, 'container', container)"
        " AS (resource_type, name)",
    )
    existing = (
        inventory.where("resource_type IN ('rg', 'storage', 'container')")
        .withColumn("account", F.try_element_at("properties", F.lit("account")))
        .select(_resource_identity().alias("identity"))
        .distinct()
    )
    deduplicated = keep_first_per_key(
        required.withColumn("identity", _resource_identity()), ["identity"], *_RUN_ORDER
    )
    missing = deduplicated.join(existing, "identity", "left_anti")

    is_container = F.col("resource_type") == "container"
    group_key = (F.col("subscription_id"), F.col("resource_group"))
    account_scope = storage_scope(*group_key, F.col("account"))
    scope = (
        F.when(F.col("resource_type") == "rg", group_scope(*group_key))
        .when(
            is_container,
            F.concat(account_scope, F.lit("/blobServices/default/containers/"), "name"),
        )
        .otherwise(account_scope)
    )
    parent_properties = F.when(is_container, F.create_map(F.lit("account"), "account"))
    return lookup(
        missing, broadcast_if_small(_get_settings_by_type(catalog)), ["resource_type"]
    ).select(
        "run_id",
        F.col("ts").alias("created_at"),
        "resource_type",
        "name",
        "resource_group",
        "subscription_id",
        scope.alias("scope"),
        F.lit(BACKEND_LOCATION).alias("location"),
        merge_maps(F.col("settings"), parent_properties).alias("properties"),
    )


def find_grants_to_create(runs: DataFrame, existing_grants: DataFrame) -> DataFrame:
    """Return required data role grants with no substring match, with the run that creates each."""
    scope = storage_scope(
        F.col("subscription_id"), F.col("resource_group"), F.col("account")
    )
    required = runs.where("status = 'ok'").select(
        *_RUN_ORDER, "object_id", F.lit(STATE_ROLE).alias("role"), scope.alias("scope")
    )
    missing = find_missing_grants(
        keep_first_per_key(required, GRANT_KEY, *_RUN_ORDER),
        existing_grants,
        match="contains",
    )
    return missing.selectExpr("run_id", *GRANT_KEY, "ts AS granted_at")


def build_allowlist_add_events(runs: DataFrame) -> DataFrame:
    """Build an add event in the log's schema for each run that proceeds and has a valid IP."""
    return runs.where(
        F.col("proceeds") & is_ipv4_address(F.col("caller_ip"))
    ).selectExpr(
        "run_id",
        f"{_MAX_SEQ} AS seq",
        "ts",
        "ts AS received_at",
        "'add' AS action",
        "object_id AS actor_id",
        "subscription_id",
        "resource_group",
        "account",
        "caller_ip AS ip",
    )


def summarize_run_outcomes(
    runs: DataFrame,
    new_resources: DataFrame,
    new_grants: DataFrame,
    add_events: DataFrame,
) -> DataFrame:
    """Return one row per run with its status and flags for the actions it performed."""
    actions = (
        new_resources.selectExpr("run_id", "resource_type AS deed")
        .unionByName(new_grants.selectExpr("run_id", "'grant' AS deed"))
        .unionByName(add_events.selectExpr("run_id", "'allowlist' AS deed"))
    )
    action_column = F.col("deed")
    flags = [
        F.bool_or(action_column.eqNullSafe(action)).alias(flag)
        for action, flag in _OUTCOME_COLUMNS.items()
    ]
    return runs.join(actions, "run_id", "left").groupBy("run_id", "status").agg(*flags)


def compare_access_before_and_after(
    requests: DataFrame,
    events: DataFrame,
    firewalls: DataFrame,
    new_resources: DataFrame,
) -> DataFrame:
    """Evaluate requests and each allowlisted run's first call, with and without backend setup.

    `events` holds all allowlist events, including the runs' add events, which have a run_id.
    Accounts in `new_resources` deny by default and let trusted services bypass the firewall.
    """
    first_calls = events.where("run_id IS NOT NULL").select(
        F.col("run_id").alias("request_id"),
        add_duration(F.col("ts"), _FIRST_CALL_DELAY).alias("ts"),
        *ENTRY_KEY,
    )
    calls = requests.withColumn("source", F.lit("request")).unionByName(
        first_calls.withColumn("source", F.lit("run")), allowMissingColumns=True
    )
    accounts = new_resources.where("resource_type = 'storage'").groupBy(
        F.col("name").alias("account")
    )
    new_firewalls = (
        accounts.agg(F.min("created_at").alias("created_at"))
        .join(firewalls, "account", "left_anti")
        .withColumns(
            {"default_action": F.lit("Deny"), "bypass": F.lit(TRUSTED_SERVICES)}
        )
    )
    all_firewalls = firewalls.unionByName(new_firewalls, allowMissingColumns=True)
    before = check_access(calls, events.where("run_id IS NULL"), firewalls, "source")
    after = check_access(calls, events, all_firewalls, "source")
    join_keys = ["source", "request_id"]
    return after.join(
        before.selectExpr(*join_keys, "reason AS reason_before"), join_keys
    ).selectExpr(
        "source",
        "request_id AS call_id",
        *ENTRY_KEY,
        "reason_before",
        "reason AS reason_after",
        "allowed",
    )


def _resource_identity() -> Column:
    """Build the composite key that identifies a backend resource."""
    return F.expr("""CASE resource_type
            WHEN 'rg' THEN array(resource_type, subscription_id, name)
            WHEN 'storage' THEN array(resource_type, subscription_id, resource_group, name)
            ELSE array(resource_type, account, name)
        END""")


def _get_settings_by_type(catalog: DataFrame) -> DataFrame:
    deduplicated = keep_first_per_key(
        get_setting_checks(catalog), ["resource_type", "property"], "expected"
    )
    settings = F.map_from_entries(F.collect_list(F.struct("property", "expected")))
    return deduplicated.groupBy("resource_type").agg(settings.alias("settings"))
