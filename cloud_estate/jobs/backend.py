"""Jobs that replay state backend bootstrap requests into append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.operators.allowlists import get_account_firewalls, allowlist_events
from cloud_estate.operators.backend import (
    compare_access_before_and_after,
    build_allowlist_add_events,
    validate_runs,
    find_grants_to_create,
    find_resources_to_create,
    summarize_run_outcomes,
)
from cloud_estate.operators.inventory import get_current_rows
from cloud_estate.sources import schemas
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.store import Store, Table
from cloud_estate.sources.tables import read_table, read_tables, read_verified_table

INVENTORY = Table(
    "inventory",
    """run_id BIGINT, created_at TIMESTAMP, resource_type STRING, name STRING,
    resource_group STRING, subscription_id STRING, scope STRING, location STRING,
    properties MAP<STRING, STRING>""",
)
GRANTS = Table("grants", f"run_id BIGINT, {schemas.ROLE_GRANTS}")
# Holds both add events from bootstrap runs (run_id set) and logged allowlist events (run_id null).
ALLOWLIST_LOG = Table(
    "allowlist_log",
    """run_id BIGINT, seq BIGINT, ts TIMESTAMP, received_at TIMESTAMP, action STRING,
    actor_id STRING, subscription_id STRING, resource_group STRING, account STRING, ip STRING""",
    key=["run_id", "seq"],
)
QUARANTINE = Table("quarantine", f"{schemas.BACKEND_RUNS}, status STRING")
OUTCOMES = Table(
    "outcomes",
    """run_id BIGINT, status STRING, group_created BOOLEAN, account_created BOOLEAN,
    container_created BOOLEAN, ip_allowlisted BOOLEAN, role_granted BOOLEAN""",
)


def bootstrap_backends(
    spark: SparkSession, input_dir: str, state_dir: str
) -> DataFrame:
    """Process pending bootstrap runs and return the outcomes of all runs.

    A resource or grant exists if it is in the input tables or was stored by an earlier run.
    """
    requested_runs, identities, role_grants = read_tables(
        spark, input_dir, "backend_runs", "identities", "role_grants"
    )
    resources = read_verified_table(spark, input_dir, "resources")
    catalog = read_table(spark, input_dir, "resource_catalog")
    store = Store(spark, state_dir)
    pending_runs = requested_runs.join(store.read(OUTCOMES), "run_id", "left_anti")
    runs = materialize(validate_runs(pending_runs, identities), "runs")
    if not runs.isEmpty():
        current_resources = get_current_rows(resources)
        inventory = current_resources.unionByName(
            store.read(INVENTORY), allowMissingColumns=True
        )
        existing_grants = role_grants.unionByName(store.read(GRANTS).drop("run_id"))
        with store.commit() as commit:
            new_resources = commit.append(
                INVENTORY, find_resources_to_create(runs, inventory, catalog)
            )
            new_grants = commit.append(
                GRANTS, find_grants_to_create(runs, existing_grants)
            )
            add_events = commit.append(ALLOWLIST_LOG, build_allowlist_add_events(runs))
            commit.append(QUARANTINE, runs.where("NOT proceeds"))
            commit.append(
                OUTCOMES,
                summarize_run_outcomes(runs, new_resources, new_grants, add_events),
            )
    return store.read(OUTCOMES)


def bootstrap_access(spark: SparkSession, input_dir: str, state_dir: str) -> DataFrame:
    """Bootstrap backends, merge in logged allowlist events, and compare access before and after.

    The stored log can be passed directly to `get_allowlist_state` and `check_access`.
    """
    bootstrap_backends(spark, input_dir, state_dir)
    requests, control_events, resources = read_tables(
        spark, input_dir, "access_requests", "control_events", "resources"
    )
    store = Store(spark, state_dir)
    logged_events = allowlist_events(control_events).withColumn(
        "run_id", F.lit(None).cast("long")
    )
    with store.commit() as commit:
        commit.insert_new(ALLOWLIST_LOG, logged_events)
    firewalls = materialize(get_account_firewalls(resources), "firewalls")
    return compare_access_before_and_after(
        requests, store.read(ALLOWLIST_LOG), firewalls, store.read(INVENTORY)
    )
