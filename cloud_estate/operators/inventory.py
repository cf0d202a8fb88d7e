"""The latest state of the observed inventory, and comparisons between inventories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.conventions import NETWORK_DEPENDENCY
from cloud_estate.functions.maps import all_keys, differing_keys
from cloud_estate.functions.text import differing_fields
from cloud_estate.operators.comparison import (
    pair_by_key,
    split_and_pair_by_key,
    with_outcome,
)
from cloud_estate.operators.keyed import (
    broadcast_if_small,
    deduplicate,
    lookup,
    anti_join,
)
from cloud_estate.sources.scratch import materialize

RESOURCE_KEY = ("deployment_id", "resource_key")
SNAPSHOT_KEY = ("deployment_id", "snapshot_id")

# A resource counts as changed when any of these fields, or any entry in these maps, differs.
TRACKED_FIELDS = ("resource_type", "name", "resource_group", "location")
TRACKED_MAPS = ("tags", "properties")


def get_distinct_snapshots(resources: DataFrame) -> DataFrame:
    """Return the distinct (deployment_id, snapshot_id) pairs."""
    return resources.select(*SNAPSHOT_KEY).distinct()


def get_latest_snapshots(resources: DataFrame) -> DataFrame:
    """Return the highest snapshot_id for each deployment."""
    return resources.groupBy("deployment_id").agg(
        F.max("snapshot_id").alias("snapshot_id")
    )


def get_current_rows(
    resources: DataFrame,
    latest_snapshots: DataFrame | None = None,
    keep_together: bool = False,
) -> DataFrame:
    """Return the rows of each deployment's latest snapshot, without deduplicating.

    Pass `latest_snapshots` to reuse a precomputed `get_latest_snapshots(resources)`.
    `keep_together` joins each deployment in a single partition, so a downstream aggregation avoids
    a shuffle. Do not use it for deployments that are hot keys.
    """
    latest_snapshots = (
        get_latest_snapshots(resources)
        if latest_snapshots is None
        else latest_snapshots
    )
    if not keep_together:
        return lookup(resources, latest_snapshots, SNAPSHOT_KEY, "left_semi")
    latest_aliased = latest_snapshots.selectExpr(
        "deployment_id AS _deployment", "snapshot_id AS _highest"
    )
    # Use >= because an equality condition would make Spark shuffle by snapshot_id as well.
    is_current = F.expr("deployment_id = _deployment AND snapshot_id >= _highest")
    return resources.join(latest_aliased, is_current, "left_semi")


def get_current_resources(
    resources: DataFrame, keep_together: bool = False
) -> DataFrame:
    """Return each deployment's latest snapshot, deduplicated by resource. See `get_current_rows`."""
    current_rows = get_current_rows(resources, keep_together=keep_together)
    # Duplicates match in every column. Adding resource_type to the key allows filter pushdown on it.
    return deduplicate(current_rows, [*RESOURCE_KEY, "resource_type"])


def ensure_resources(
    desired: DataFrame, observed: DataFrame, keys: Sequence[str] = RESOURCE_KEY
) -> DataFrame:
    """Insert if absent: label observed rows `existing` and missing desired rows `create`."""
    return (
        pair_by_key(observed, desired.select(observed.columns), keys)
        .withColumn("chosen", F.coalesce("left", "right"))
        .selectExpr(
            *keys, "if(left IS NULL, 'create', 'existing') AS action", "chosen.*"
        )
    )


def diff_inventories(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = RESOURCE_KEY
) -> DataFrame:
    """Label each resource `added`, `removed`, `changed` or `same`, and list the changed fields."""
    tracked_columns = [*keys, *TRACKED_FIELDS, *TRACKED_MAPS]
    return _diff(
        pair_by_key(old.select(tracked_columns), new.select(tracked_columns), keys),
        keys,
    )


def diff_snapshots(resources: DataFrame) -> DataFrame:
    """Return the drift between each deployment's two latest snapshots."""
    recency_window = Window.partitionBy("deployment_id").orderBy(F.desc("snapshot_id"))
    snapshot_id_columns = ["old_snapshot_id", "new_snapshot_id"]
    snapshot_pairs = (
        get_distinct_snapshots(resources)
        .withColumn("age", F.row_number().over(recency_window))
        .where("age <= 2")
        .groupBy("deployment_id")
        .agg(
            F.expr("max(if(age = 2, snapshot_id, NULL)) AS old_snapshot_id"),
            F.max("snapshot_id").alias("new_snapshot_id"),
        )
        .withColumn("snapshot_id", F.explode(F.array(*snapshot_id_columns)))
    )
    keys = [*RESOURCE_KEY, *snapshot_id_columns]
    snapshot_rows = lookup(resources, snapshot_pairs, SNAPSHOT_KEY, "inner").select(
        *keys, "snapshot_id", *TRACKED_FIELDS, *TRACKED_MAPS
    )
    return _diff(
        split_and_pair_by_key(
            snapshot_rows, keys, F.expr("snapshot_id < new_snapshot_id")
        ),
        keys,
    )


def compare_environments(
    deployments: DataFrame,
    resources: DataFrame,
    catalog: DataFrame,
    source: str = "test",
    target: str = "prod",
) -> DataFrame:
    """Compare each project's inventories in two environments before a promotion.

    Names and addresses differ by design, so only presence and the catalog's settings are compared.
    """
    environment = F.col("environment")
    deployment_snapshots = deployments.where(
        F.col("license_plate").isNotNull() & environment.isin(source, target)
    ).join(get_latest_snapshots(resources), "deployment_id")
    min_deployment_exprs = [
        F.min(
            F.when(
                environment == name, F.struct(*SNAPSHOT_KEY, environment.alias("side"))
            )
        )
        for name in (source, target)
    ]
    snapshot_pairs = (
        deployment_snapshots.groupBy("license_plate")
        .agg(F.array_compact(F.array(*min_deployment_exprs)).alias("sides"))
        .where("size(sides) = 2")
        .select("license_plate", F.inline("sides"))
    )
    keys = ["license_plate", "resource_key"]
    snapshot_rows = lookup(resources, snapshot_pairs, SNAPSHOT_KEY, "inner").select(
        *keys, "side", "properties"
    )
    paired = split_and_pair_by_key(snapshot_rows, keys, F.col("side") == source)
    setting_keys = catalog.select(
        "resource_key", F.map_keys("settings").alias("compared")
    )
    differing_settings = differing_keys(
        F.col("compared"), F.col("left.properties"), F.col("right.properties")
    )
    return with_outcome(
        lookup(paired, broadcast_if_small(setting_keys), ["resource_key"]),
        differing_settings,
        only_left=f"only_{source}",
        only_right=f"only_{target}",
        differs="differs",
        same="same",
    ).selectExpr(*keys, "outcome AS status", "differences AS differing_settings")


def orphaned_resources(resources: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return current resources whose deployment, resource group or dependency no longer exists."""
    required_columns = [
        *RESOURCE_KEY,
        "resource_type",
        "name",
        "resource_group",
        "subscription_id",
        "depends_on",
    ]
    current = materialize(
        get_current_rows(resources).select(required_columns), "current"
    )

    def build_findings(df: DataFrame, name: str, detail: Column) -> DataFrame:
        return df.select(
            *RESOURCE_KEY, F.lit(name).alias("finding"), detail.alias("detail")
        )

    missing_deployment = lookup(
        current, deployments.select("deployment_id"), ["deployment_id"], "left_anti"
    )
    resource_groups = current.where("resource_type = 'rg'")
    missing_group = anti_join(
        current.where(
            "resource_type NOT IN ('rg', 'subnet') AND resource_group IS NOT NULL"
        ),
        resource_groups.selectExpr("subscription_id", "name AS resource_group"),
        ["subscription_id", "resource_group"],
    )
    dependencies = current.select(
        *RESOURCE_KEY, F.explode("depends_on").alias("needed")
    )
    missing_dependency = anti_join(
        dependencies.where(F.col("needed") != NETWORK_DEPENDENCY),
        current.selectExpr("deployment_id", "resource_key AS needed"),
        ["deployment_id", "needed"],
    )
    return (
        build_findings(missing_deployment, "unknown_deployment", F.lit(""))
        .unionByName(
            build_findings(missing_group, "missing_group", F.col("resource_group"))
        )
        .unionByName(
            build_findings(missing_dependency, "dangling_dependency", F.col("needed"))
        )
        .distinct()
    )


def _diff(paired: DataFrame, keys: Sequence[str]) -> DataFrame:
    old, new = F.col("left"), F.col("right")
    changed_fields = F.concat(
        differing_fields(TRACKED_FIELDS, old, new),
        *[
            differing_keys(
                all_keys(old[name], new[name]), old[name], new[name], f"{name}."
            )
            for name in TRACKED_MAPS
        ],
    )
    return with_outcome(
        paired,
        changed_fields,
        only_left="removed",
        only_right="added",
        differs="changed",
        same="same",
    ).selectExpr(*keys, "outcome AS status", "differences AS changed_fields")
