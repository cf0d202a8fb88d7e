"""Reconcile the desired inventory with the observed one and apply the resulting changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.conventions import SUBNET_BITS, SUBNET_LAYOUT
from cloud_estate.functions.addresses import format_cidr, cidr_subnet
from cloud_estate.functions.maps import differing_keys, merge_maps, sorted_entries
from cloud_estate.functions.scopes import group_scope, resource_scope
from cloud_estate.functions.text import differing_fields
from cloud_estate.operators.comparison import pair_by_key, with_outcome
from cloud_estate.operators.deployments import expand_resources
from cloud_estate.operators.inventory import (
    RESOURCE_KEY,
    SNAPSHOT_KEY,
    get_current_rows,
    get_latest_snapshots,
)
from cloud_estate.operators.keyed import broadcast_if_small, lookup
from cloud_estate.sources.scratch import materialize

_MANAGED_FIELDS = ("name", "resource_group", "location")
_WRITE_ACTIONS = ["create", "update"]


def plan_changes(
    prepared_deployments: DataFrame,
    catalog: DataFrame,
    resources: DataFrame,
    is_current: bool = False,
) -> DataFrame:
    """Plan one action per resource of each deployable deployment: create, update, delete or none.

    Updates list the changed fields. Properties absent from the desired state are ignored, as are
    the backend resources that store a deployment's state. Set `is_current` if `resources` is
    already filtered to each deployment's latest snapshot.
    """
    compared_columns = [*RESOURCE_KEY, *_MANAGED_FIELDS, "tags", "properties"]
    observed = resources if is_current else get_current_rows(resources)
    desired = _build_desired_resources(prepared_deployments, catalog)
    reconciled = _reconcile(
        catalog, observed.select(compared_columns), desired.select(compared_columns)
    )
    return (
        _filter_deployable(reconciled, prepared_deployments)
        .where("NOT is_backend")
        .withColumn("name", F.coalesce("wanted.name", "held.name"))
        .select(*RESOURCE_KEY, "environment", "name", "action", "changed_fields")
    )


def build_next_snapshots(
    prepared_deployments: DataFrame, catalog: DataFrame, resources: DataFrame
) -> DataFrame:
    """Build the inventory rows of a new snapshot for each deployment with planned changes."""
    # Materialize so Spark knows the actual size and can filter out older snapshots without a shuffle.
    latest_snapshots = materialize(get_latest_snapshots(resources), "latest")
    observed = get_current_rows(resources, latest_snapshots)
    desired = _build_desired_resources(prepared_deployments, catalog)
    comparison = _reconcile_full_rows(catalog, observed, desired, RESOURCE_KEY)
    reconciled = materialize(
        _filter_deployable(comparison, prepared_deployments), "reconciled"
    )
    changed_deployments = (
        reconciled.groupBy("deployment_id")
        .agg(
            F.expr("coalesce(max(held.snapshot_id), 0) + 1 AS snapshot_id"),
            F.expr("bool_or(action != 'none') AS changes"),
        )
        .where("changes")
    )
    return _apply_actions(
        lookup(reconciled, changed_deployments, ["deployment_id"], "inner")
    )


def repair_snapshots(
    prepared_deployments: DataFrame,
    catalog: DataFrame,
    resources: DataFrame,
    pending_snapshots: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan each (deployment_id, snapshot_id) in `pending_snapshots` against its resources.

    Returns the actions other than `none`, the repaired rows of the snapshots with such actions, and
    all input resources deduplicated, whether or not their deployment is deployable.
    """
    keys = [*SNAPSHOT_KEY, "resource_key"]
    pending_deployments = lookup(
        prepared_deployments,
        _collect_snapshot_ids(pending_snapshots),
        ["deployment_id"],
        "inner",
    )
    pending_deployments = materialize(pending_deployments, "planned")
    snapshot_count = pending_deployments.agg(F.sum(F.size("snapshots"))).first()[0] or 0
    # Co-partition both sides so the desired rows are built in the tasks that compare them.
    row_count = resources.count() + snapshot_count * catalog.count()
    desired = _build_desired_resources(
        pending_deployments, catalog, "snapshots", row_count=row_count
    )
    desired_per_snapshot = desired.select("*", F.inline("snapshots")).drop("snapshots")
    comparison = _reconcile_full_rows(
        catalog, resources, desired_per_snapshot, keys, row_count
    )
    reconciled = materialize(comparison, "reconciled")
    changes = _filter_deployable(
        reconciled.where("action != 'none'"), prepared_deployments
    )
    repairs = changes.select(*keys, "action", "changed_fields")
    drifted_snapshots = materialize(_collect_snapshot_ids(repairs), "drifted")
    is_drifted = F.array_contains("snapshots.snapshot_id", F.col("snapshot_id"))
    to_repair = lookup(
        reconciled, drifted_snapshots, ["deployment_id"], "left_semi", is_drifted
    )
    distinct_resources = reconciled.where("held IS NOT NULL").select(*keys, "held.*")
    return repairs, _apply_actions(to_repair), distinct_resources


def _collect_snapshot_ids(df: DataFrame) -> DataFrame:
    """Collect each deployment's distinct snapshot IDs into a `snapshots` array of structs."""
    snapshot_ids = F.collect_set(F.struct("snapshot_id"))
    return df.groupBy("deployment_id").agg(snapshot_ids.alias("snapshots"))


def _reconcile_full_rows(
    catalog: DataFrame,
    observed: DataFrame,
    desired: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Reconcile rows colocated by deployment, keeping desired values only for creates and updates."""
    reconciled = _reconcile(
        catalog, observed, desired, keys, "deployment_id", row_count
    )
    row_to_write = F.when(F.col("action").isin(_WRITE_ACTIONS), F.col("wanted"))
    return reconciled.withColumn("wanted", row_to_write)


def _filter_deployable(df: DataFrame, prepared_deployments: DataFrame) -> DataFrame:
    """Keep the rows of deployments with status `ok` and add their environment."""
    deployable = prepared_deployments.where("status = 'ok'").select(
        "deployment_id", "environment"
    )
    return lookup(df, deployable, ["deployment_id"], "inner")


def _apply_actions(reconciled: DataFrame) -> DataFrame:
    observed, desired = F.col("held"), F.col("wanted")

    def resolve_field(
        actions: list[str], field: str, value: Column | None = None
    ) -> Column:
        value = desired[field] if value is None else value
        return (
            F.when(F.col("action").isin(actions), value)
            .otherwise(observed[field])
            .alias(field)
        )

    return reconciled.where("action != 'delete'").select(
        *RESOURCE_KEY,
        "snapshot_id",
        F.current_timestamp().alias("taken_at"),
        *[
            resolve_field(_WRITE_ACTIONS, field)
            for field in (*_MANAGED_FIELDS, "scope", "tags")
        ],
        resolve_field(
            _WRITE_ACTIONS,
            "properties",
            merge_maps(observed["properties"], desired["properties"]),
        ),
        *[
            resolve_field(["create"], field)
            for field in (
                "resource_type",
                "subscription_id",
                "environment",
                "depends_on",
            )
        ],
    )


def _reconcile(
    catalog: DataFrame,
    observed: DataFrame,
    desired: DataFrame,
    keys: Sequence[str] = RESOURCE_KEY,
    partition_key: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    backend_resources = catalog.where("stage = 'backend'").select(
        "resource_key", "stage"
    )
    paired = pair_by_key(observed, desired, keys, partition_key, row_count)
    return with_outcome(
        lookup(paired, broadcast_if_small(backend_resources), ["resource_key"]),
        _changed_fields(F.col("left"), F.col("right")),
        only_left="delete",
        only_right="create",
        differs="update",
        same="none",
    ).selectExpr(
        *keys,
        "left AS held",
        "right AS wanted",
        "stage IS NOT NULL AS is_backend",
        "if(stage IS NULL, outcome, 'none') AS action",
        "differences AS changed_fields",
    )


def _build_desired_resources(
    prepared_deployments: DataFrame,
    catalog: DataFrame,
    *passthrough_columns: str,
    row_count: int | None = None
) -> DataFrame:
    slot = F.col("subnet_slot")
    prefix_property = F.create_map(
        F.lit("address_prefix"),
        format_cidr(cidr_subnet(F.col("block"), SUBNET_BITS, slot)),
    )
    properties = F.when(
        slot.between(0, len(SUBNET_LAYOUT) - 1),
        merge_maps(F.col("properties"), prefix_property),
    ).otherwise(F.col("properties"))
    return expand_resources(
        prepared_deployments.where("status = 'ok'"), catalog, row_count=row_count
    ).select(
        *RESOURCE_KEY,
        *_MANAGED_FIELDS,
        "resource_type",
        "subscription_id",
        "environment",
        "tags",
        "depends_on",
        properties.alias("properties"),
        _scope().alias("scope"),
        *passthrough_columns,
    )


def _scope() -> Column:
    group_columns = (F.col("subscription_id"), F.col("resource_group"))
    resource_type = F.col("resource_type")
    vnet_scope = resource_scope(*group_columns, F.lit("vnet"), F.col("wanted_name"))
    return (
        F.when(resource_type == "rg", group_scope(*group_columns))
        .when(
            resource_type == "subnet", F.concat(vnet_scope, F.lit("/subnets/"), "name")
        )
        .otherwise(resource_scope(*group_columns, resource_type, F.col("name")))
    )


def _changed_fields(observed: Column, desired: Column) -> Column:
    desired_keys = F.map_keys(desired["properties"])
    tags_differ = sorted_entries(observed["tags"]) != sorted_entries(desired["tags"])
    return F.concat(
        differing_fields(_MANAGED_FIELDS, observed, desired),
        F.when(tags_differ, F.array(F.lit("tags"))).otherwise(F.array()),
        differing_keys(
            desired_keys, observed["properties"], desired["properties"], "properties."
        ),
    )
