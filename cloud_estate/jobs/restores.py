"""Point-in-time restore of an environment's stored inventory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.jobs.deployments import INVENTORY, with_partition_column
from cloud_estate.operators.inventory import (
    RESOURCE_KEY,
    SNAPSHOT_KEY,
    diff_inventories,
)
from cloud_estate.operators.keyed import deduplicate, lookup
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.store import Store, Table
from cloud_estate.sources.tables import read_table

_REQUEST_SCHEMA = (
    "restored_environment STRING, restored_to TIMESTAMP, deployment_id BIGINT"
)
RESTORES = Table(
    "restores", f"{_REQUEST_SCHEMA}, new_snapshot_id BIGINT, restored_from BIGINT"
)
NOT_RESTORABLE = Table(
    "not_restorable",
    _REQUEST_SCHEMA,
    key=["restored_environment", "restored_to", "deployment_id"],
)

_STATUS_TO_ACTION = {
    "added": "revived",
    "removed": "dropped",
    "changed": "reverted",
    "same": "kept",
}


def restore_environment(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    environment: str,
    time: datetime,
) -> DataFrame:
    """Roll back an environment by appending snapshots, and return the action taken per resource.

    A deployment's restore point is its highest-numbered snapshot completed at or before `time`.
    Deployments without one are recorded as not restorable. A deployment is skipped if its latest
    snapshot is already the restore point or a restore of it. New snapshots are committed
    atomically, and existing snapshots are never modified.
    """
    store = Store(spark, state_dir)
    deployments = read_table(spark, input_dir, "deployments").where(
        F.col("environment") == environment
    )
    request_columns = {
        "restored_environment": F.lit(environment),
        "restored_to": F.lit(time),
    }
    snapshots = (
        store.read(INVENTORY)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("taken_at").alias("taken_at"))
    )
    restore_points = snapshots.groupBy("deployment_id").agg(
        F.max("snapshot_id").alias("highest"),
        F.max(F.when(F.col("taken_at") <= time, F.col("snapshot_id"))).alias(
            "restored_from"
        ),
    )
    targets = (
        deployments.select("deployment_id")
        .withColumns(request_columns)
        .join(restore_points, "deployment_id", "left")
    )
    targets = materialize(targets, "restore-points")
    completed = store.read(RESTORES).withColumnRenamed("new_snapshot_id", "highest")
    pending = targets.where("restored_from < highest").join(
        completed, ["deployment_id", "highest", "restored_from"], "left_anti"
    )

    with store.commit() as commit:
        restores = commit.append(
            RESTORES, pending.withColumn("new_snapshot_id", F.col("highest") + 1)
        )
        new_snapshots = _read_snapshots(store, restores, "restored_from").withColumns(
            {"snapshot_id": F.col("new_snapshot_id"), "taken_at": F.current_timestamp()}
        )
        commit.append(
            INVENTORY, with_partition_column(deduplicate(new_snapshots, RESOURCE_KEY))
        )
        commit.insert_new(NOT_RESTORABLE, targets.where("restored_from IS NULL"))

    requested_restores = store.read(RESTORES)
    for column, value in request_columns.items():
        requested_restores = requested_restores.where(F.col(column) == value)
    return _build_rollback_report(store, requested_restores)


def _read_snapshots(
    store: Store, restores: DataFrame, snapshot_id_expr: str
) -> DataFrame:
    target_snapshots = restores.withColumn("snapshot_id", F.expr(snapshot_id_expr))
    return lookup(store.read(INVENTORY), target_snapshots, SNAPSHOT_KEY, "inner")


def _build_rollback_report(store: Store, restores: DataFrame) -> DataFrame:
    join_key = [*RESOURCE_KEY, "new_snapshot_id", "restored_from"]
    restored = _read_snapshots(store, restores, "new_snapshot_id")
    diff = diff_inventories(
        _read_snapshots(store, restores, "new_snapshot_id - 1"), restored, join_key
    )
    return (
        diff.replace(_STATUS_TO_ACTION, subset="status")
        .join(restored, join_key, "left")
        .selectExpr(
            *RESOURCE_KEY,
            "new_snapshot_id AS snapshot_id",
            "restored_from",
            "status AS action",
            *("name", "resource_group", "tags", "properties"),
        )
    )
