"""Reconcile the stored inventory by ingesting each sweep and repairing any detected drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloud_estate.jobs.deployments import (
    UNDEPLOYABLE,
    prepared_deployments,
    get_undeployable,
)
from cloud_estate.operators.inventory import (
    RESOURCE_KEY,
    SNAPSHOT_KEY,
    get_distinct_snapshots,
)
from cloud_estate.operators.keyed import lookup, anti_join
from cloud_estate.operators.planning import repair_snapshots
from cloud_estate.sources import schemas
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.store import Store, Table
from cloud_estate.sources.tables import read_table, read_verified_table

# The observed state from each sweep, plus the repaired state of any deployments that drifted.
STATES = Table(
    "states", f"{schemas.RESOURCES}, repaired BOOLEAN", partition_by=["snapshot_id"]
)
REPAIRS = Table(
    "repairs",
    """sweep_id BIGINT, deployment_id BIGINT, resource_key STRING, action STRING,
    changed_fields STRING""",
    partition_by=["sweep_id"],
)


def reconcile_sweeps(spark: SparkSession, input_dir: str, state_dir: str) -> DataFrame:
    """Ingest all new sweeps, repair the drift in each, and return the repair log.

    A sweep replaces the full state of the deployments it covers, so its repairs are independent
    of the previous sweep, and all new sweeps are planned in one pass and stored in one commit.
    Deployments missing from the first new sweep are also repaired, using their stored state.
    """
    store = Store(spark, state_dir)
    sweeps = read_verified_table(spark, input_dir, "resources")
    if "sweep_id" in store.position:
        sweeps = sweeps.where(F.col("snapshot_id") > store.position["sweep_id"])
    first_id, last_id = sweeps.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()

    if first_id is not None:
        prepared = materialize(prepared_deployments(spark, input_dir), "prepared")
        first_id_col = F.lit(first_id).cast("long")
        first_sweep = sweeps.where(F.col("snapshot_id") == first_id)
        carried_forward = anti_join(
            read_latest_state(store), first_sweep, ["deployment_id"]
        )
        resources = sweeps.withColumn("is_swept", F.lit(True)).unionByName(
            carried_forward.withColumns(
                {"snapshot_id": first_id_col, "is_swept": F.lit(False)}
            )
        )
        pending = get_distinct_snapshots(
            sweeps.select(*SNAPSHOT_KEY).union(
                prepared.select("deployment_id", first_id_col)
            )
        )
        catalog = read_table(spark, input_dir, "resource_catalog")
        repairs, repaired, deduped = repair_snapshots(
            prepared, catalog, resources, pending
        )

        observed = (
            deduped.where("is_swept")
            .drop("is_swept")
            .withColumn("repaired", F.lit(False))
        )
        with store.commit() as commit:
            commit.append(
                STATES,
                observed.unionByName(repaired.withColumn("repaired", F.lit(True))),
            )
            commit.append(REPAIRS, repairs.withColumnRenamed("snapshot_id", "sweep_id"))
            commit.replace(UNDEPLOYABLE, get_undeployable(prepared))
            commit.position["sweep_id"] = last_id

    resource_window = Window.partitionBy(*RESOURCE_KEY).orderBy("sweep_id")
    return store.read(REPAIRS).withColumn(
        "repair_number", F.row_number().over(resource_window)
    )


def read_latest_state(store: Store) -> DataFrame:
    """Return each deployment's resources after its latest sweep and any subsequent repairs."""
    states = store.read(STATES)
    max_version = F.max(F.struct("snapshot_id", "repaired")).alias("last")
    latest = (
        states.groupBy("deployment_id")
        .agg(max_version)
        .select("deployment_id", "last.*")
    )
    return lookup(states, latest, latest.columns, "left_semi").drop("repaired")
