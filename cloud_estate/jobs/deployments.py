"""Jobs that plan and apply deployments. An invalid deployment does not block the others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.conventions import ENVIRONMENTS
from cloud_estate.operators.deployments import (
    get_deployment_outputs,
    prepare_deployments,
)
from cloud_estate.operators.inventory import get_current_resources, get_latest_snapshots
from cloud_estate.operators.keyed import lookup
from cloud_estate.operators.planning import build_next_snapshots, plan_changes
from cloud_estate.sources import schemas
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.store import Store, Table
from cloud_estate.sources.tables import (
    read_table,
    read_tables,
    read_verified_table,
    write_table,
)

INVENTORY = Table(
    "resources",
    f"{schemas.RESOURCES}, state_environment STRING",
    partition_by=["state_environment"],
)
UNDEPLOYABLE = Table(
    "quarantine", "deployment_id BIGINT, environment STRING, reason STRING"
)


def write_outputs(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write each deployment's network and address prefixes, or its failure reason."""
    outputs = get_deployment_outputs(prepared_deployments(spark, input_dir))
    return write_table(outputs, f"{output_dir}/outputs", mode)


def write_plan(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write deployment plans partitioned by environment and quarantine invalid deployments.

    An unreadable inventory fails the job, since it would otherwise plan to create every resource.
    """
    inventory = read_verified_table(spark, input_dir, "resources")
    deployments = prepared_deployments(spark, input_dir)
    changes = plan_changes(
        deployments, read_table(spark, input_dir, "resource_catalog"), inventory
    )
    plan = write_table(changes, f"{output_dir}/plan", mode, ["environment"])
    write_table(get_undeployable(deployments), f"{output_dir}/quarantine", mode)
    return plan


def apply_plan(spark: SparkSession, input_dir: str, state_dir: str) -> DataFrame:
    """Apply each deployment's plan to the stored inventory and return all snapshots.

    New sweeps are ingested first so the plan accounts for drift. Each changed deployment then gets
    one new snapshot, and all of them are committed atomically. The job is idempotent.
    """
    inventory = store_snapshots(spark, input_dir, state_dir)
    deployments = materialize(prepared_deployments(spark, input_dir), "prepared")
    snapshots = build_next_snapshots(
        deployments, read_table(spark, input_dir, "resource_catalog"), inventory
    )
    store = Store(spark, state_dir)
    with store.commit() as commit:
        commit.append(INVENTORY, with_partition_column(snapshots))
        commit.replace(UNDEPLOYABLE, get_undeployable(deployments))
    return store.read(INVENTORY).drop("state_environment")


def store_snapshots(spark: SparkSession, input_dir: str, state_dir: str) -> DataFrame:
    """Incrementally load new inventory sweeps and return all stored snapshots.

    The apply and restore jobs also assign snapshot IDs. If a deployment's stored IDs have reached
    its first incoming ID, the new sweeps are renumbered to follow its latest stored snapshot.
    """
    store = Store(spark, state_dir)
    sweeps = read_verified_table(spark, input_dir, "resources")
    if "sweep_id" in store.position:
        sweeps = sweeps.where(F.col("snapshot_id") > store.position["sweep_id"])
    if (max_sweep_id := sweeps.agg(F.max("snapshot_id")).first()[0]) is not None:
        first_ids = sweeps.groupBy("deployment_id").agg(
            F.min("snapshot_id").alias("first_id")
        )
        offsets = get_latest_snapshots(store.read(INVENTORY)).join(
            first_ids, "deployment_id"
        )
        offsets = offsets.selectExpr(
            "deployment_id", "snapshot_id + 1 - first_id AS shift"
        )
        new_id = F.expr("snapshot_id + greatest(shift, 0)")
        snapshots = lookup(sweeps, offsets, ["deployment_id"]).withColumn(
            "snapshot_id", new_id
        )
        with store.commit() as commit:
            commit.append(INVENTORY, with_partition_column(snapshots))
            commit.position["sweep_id"] = max_sweep_id
    return store.read(INVENTORY).drop("state_environment")


def export_snapshot(
    spark: SparkSession,
    state_dir: str,
    output_dir: str,
    environment: str | None = None,
    snapshot_id: int | None = None,
) -> DataFrame:
    """Export a stored snapshot, defaulting to the latest for each deployment."""
    snapshots = Store(spark, state_dir).read(INVENTORY).drop("state_environment")
    if snapshot_id is not None:
        snapshots = snapshots.where(F.col("snapshot_id") == snapshot_id)
    resources = get_current_resources(snapshots)
    if environment is not None:
        resources = resources.where(F.col("environment") == environment)
    return write_table(resources, output_dir)


def prepared_deployments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the input deployments and resolve their defaults, networks and status."""
    return prepare_deployments(
        *read_tables(spark, input_dir, "deployments", "networks")
    )


def get_undeployable(deployments: DataFrame) -> DataFrame:
    """Return quarantine records for prepared deployments that failed validation."""
    failed = deployments.where("status != 'ok'")
    return failed.selectExpr("deployment_id", "environment", "status AS reason")


def with_partition_column(resources: DataFrame) -> DataFrame:
    """Add the partition column, keeping `environment` since paths cannot encode every value."""
    environment = F.col("environment")
    partition_value = F.when(environment.isin(*ENVIRONMENTS), environment).otherwise(
        "unassigned"
    )
    return resources.withColumn("state_environment", partition_value)
