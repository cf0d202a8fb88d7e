"""Jobs that ingest the raw inventory feed, quarantining invalid records instead of failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.operators.feed import (
    filter_invalid_lines,
    filter_valid_lines,
    scan_inventory,
    get_superseding_lines,
)
from cloud_estate.operators.inventory import RESOURCE_KEY, get_current_resources
from cloud_estate.operators.keyed import lookup
from cloud_estate.sources import schemas
from cloud_estate.sources.endpoints import Files
from cloud_estate.sources.folders import Folder
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.store import Store, Table
from cloud_estate.sources.tables import (
    read_table,
    read_verified_table,
    table_path,
    write_table,
)

# Deleted resources are kept as tombstones (op `delete`) so a late upsert cannot recreate them.
INVENTORY = Table(
    "inventory",
    """deployment_id BIGINT, resource_key STRING, resource_type STRING, name STRING,
    resource_group STRING, subscription_id STRING, environment STRING, location STRING,
    tags MAP<STRING, STRING>, properties MAP<STRING, STRING>, in_snapshot BOOLEAN, op STRING,
    ts TIMESTAMP, line_id BIGINT""",
    key=RESOURCE_KEY,
    updatable=True,
)
INVALID_LINES = Table(
    "quarantine",
    "line_id BIGINT, deployment_id BIGINT, error STRING, payload STRING",
    key=["line_id"],
)


def ingest_feed(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Flatten a directory of JSON Lines feed files into the `lines` table and return it.

    Valid records go to the `status=accepted` partition, and invalid ones to `status=quarantined`
    with their raw payload. Each line is an object with line_id, deployment_id, ts, received_at and
    a payload string. If a line itself is malformed, the entire raw line is quarantined.
    """
    schema = f"{schemas.INVENTORY_FEED}, raw_line STRING"
    read_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "raw_line"}
    lines = Files(input_dir, "json", schema, read_options).read(spark)
    parsed = scan_inventory(
        lines.withColumn("payload", F.coalesce("raw_line", "payload"))
    )
    classified = parsed.withColumn(
        "status", F.expr("if(error IS NULL, 'accepted', 'quarantined')")
    )
    return write_table(classified, f"{output_dir}/lines", mode, ["status"])


def merge_feed(spark: SparkSession, input_dir: str, state_dir: str) -> DataFrame:
    """Merge feed upserts and deletes into the stored inventory and return non-deleted resources.

    The first run loads the current inventory, and later runs ingest any newer sweeps. The latest
    record per resource by (ts, line_id) takes precedence, so feed batches can be merged in any
    order and safely replayed. Each resource's `origin` is `kept`, `updated` or `inserted`.
    """
    store = Store(spark, state_dir)
    if (
        not store.holds(INVENTORY)
        or Folder(spark, table_path(input_dir, "resources")).exists()
    ):
        _ingest_sweeps(store, read_verified_table(spark, input_dir, "resources"))

    parsed = materialize(
        scan_inventory(read_table(spark, input_dir, "inventory_feed")), "scanned"
    )
    changes = get_superseding_lines(filter_valid_lines(parsed), store.read(INVENTORY))
    in_snapshot = F.expr("before.in_snapshot IS TRUE")
    with store.commit() as commit:
        commit.merge(INVENTORY, changes.withColumn("in_snapshot", in_snapshot))
        commit.insert_new(INVALID_LINES, filter_invalid_lines(parsed))

    origin = (
        F.when(F.isnull("op"), "kept")
        .when(F.col("in_snapshot"), "updated")
        .otherwise("inserted")
    )
    active_resources = store.read(INVENTORY).where("op IS DISTINCT FROM 'delete'")
    return active_resources.withColumn("origin", origin).drop("op", "in_snapshot")


def _ingest_sweeps(store: Store, sweeps: DataFrame) -> None:
    """Merge new sweeps. The initial load is the baseline; later sweeps override older records."""
    if "sweep_id" in store.position:
        sweeps = sweeps.where(F.col("snapshot_id") > store.position["sweep_id"])
    if (max_sweep_id := sweeps.agg(F.max("snapshot_id")).first()[0]) is None:
        return
    inventory = store.read(INVENTORY)
    updates = get_current_resources(sweeps).withColumn("in_snapshot", F.lit(True))
    if store.holds(INVENTORY):
        sweep_times = sweeps.groupBy("deployment_id").agg(
            F.max("taken_at").alias("taken_at")
        )
        missing_keys = inventory.select(*RESOURCE_KEY).join(
            updates, list(RESOURCE_KEY), "left_anti"
        )
        tombstones = lookup(
            missing_keys, sweep_times, ["deployment_id"], "inner"
        ).withColumn("op", F.lit("delete"))
        candidates = updates.unionByName(tombstones, allowMissingColumns=True)
        stored_times = inventory.select(*RESOURCE_KEY, "ts")
        updates = lookup(
            candidates, stored_times, RESOURCE_KEY, "left_anti", F.expr("ts > taken_at")
        )
        updates = updates.withColumn("ts", F.col("taken_at"))
    with store.commit() as commit:
        commit.merge(INVENTORY, updates.to(inventory.schema))
        commit.position["sweep_id"] = max_sweep_id
