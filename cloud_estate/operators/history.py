"""Change history of resources and their settings across all snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.functions.maps import sorted_entries
from cloud_estate.operators.audits import CHECK_COLUMNS, audit_settings
from cloud_estate.operators.inventory import (
    RESOURCE_KEY,
    SNAPSHOT_KEY,
    TRACKED_FIELDS,
    TRACKED_MAPS,
    get_distinct_snapshots,
)
from cloud_estate.operators.keyed import broadcast_if_small, deduplicate, lookup
from cloud_estate.operators.timeline import Timeline


def resource_history(resources: DataFrame) -> DataFrame:
    """Return one row per resource version, a run of consecutive snapshots with no changes.

    `ended_by` is `changed` or `removed`, or null if the version is still current.
    """
    sorted_maps = [sorted_entries(F.col(name)).alias(name) for name in TRACKED_MAPS]
    timeline = _build_deployment_timeline(resources)
    transitions = _with_next_snapshot_state(
        resources, resources, F.struct(*TRACKED_FIELDS, *sorted_maps), timeline
    )
    ended_by = (
        F.when(F.col("next_snapshot_id").isNull(), None)
        .when(F.col("next_state").isNull(), "removed")
        .when(F.col("next_state") != F.col("state"), "changed")
    )
    with_ended_count = timeline.subdivided("resource_key").with_total_before(
        transitions.withColumn("ended_by", ended_by),
        ended=F.isnotnull("ended_by").cast("int"),
    )
    return (
        with_ended_count.withColumn("version", (F.col("ended") + 1).cast("int"))
        .groupBy(*RESOURCE_KEY, "version")
        .agg(
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
            F.min_by("taken_at", "snapshot_id").alias("valid_from"),
            F.first("name").alias("name"),
            F.max("ended_by").alias("ended_by"),
        )
    )


def setting_fix_rates(resources: DataFrame, checks: DataFrame) -> DataFrame:
    """Summarize the outcome, duration and recurrence of each check's violation periods.

    A period (counted in `spell_count`) is `fixed` if the resource passes in the next snapshot,
    `open` if there is no next snapshot, and `gone` otherwise.
    """
    checked_types = broadcast_if_small(checks.select("resource_type"))
    checked_resources = lookup(resources, checked_types, ["resource_type"], "left_semi")
    state = F.struct("resource_type", "properties")
    transitions = _with_next_snapshot_state(
        checked_resources, resources, state, _build_deployment_timeline(resources)
    )
    outcome = (
        F.when(F.col("next_snapshot_id").isNull(), "open")
        .when(
            ~F.col("next_state.resource_type").eqNullSafe(F.col("resource_type")),
            "gone",
        )
        .when(
            F.try_element_at("next_state.properties", "property") == F.col("expected"),
            "fixed",
        )
    )
    count_exprs = {
        "spell_count": F.count(outcome),
        **{
            f"{name}_count": F.count_if(outcome == name)
            for name in ("fixed", "open", "gone")
        },
    }
    per_resource = (
        audit_settings(transitions, checks)
        .where("status != 'pass'")
        .groupBy(*RESOURCE_KEY, *CHECK_COLUMNS)
        .agg(
            F.count("*").alias("snapshots"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
    )
    per_check = per_resource.groupBy(*CHECK_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in count_exprs],
        (F.sum("snapshots") / F.sum("spell_count")).alias("mean_snapshots"),
        F.count_if(F.col("spell_count") > 1).alias("relapsed_resources"),
    )
    return checks.join(per_check, list(CHECK_COLUMNS), "left").fillna(
        0, [*count_exprs, "relapsed_resources"]
    )


def _build_deployment_timeline(resources: DataFrame) -> Timeline:
    """Build a per-deployment timeline, detecting hot keys by snapshot count rather than size."""
    return Timeline.fitted_to(
        get_distinct_snapshots(resources), ["deployment_id"], ["snapshot_id"]
    )


def _with_next_snapshot_state(
    df: DataFrame, resources: DataFrame, state: Column, timeline: Timeline
) -> DataFrame:
    """Deduplicate and add `state`, plus `next_state` from the deployment's next snapshot, if any."""
    snapshots = timeline.with_next(
        get_distinct_snapshots(resources), next_snapshot_id=F.col("snapshot_id")
    )
    deduplicated = deduplicate(
        lookup(df, snapshots, SNAPSHOT_KEY), [*RESOURCE_KEY, "snapshot_id"]
    )
    with_next_observation = timeline.subdivided("resource_key").with_next(
        deduplicated.withColumn("state", state),
        seen_next=F.struct("snapshot_id", "state"),
    )
    next_state = F.expr(
        "if(seen_next.snapshot_id = next_snapshot_id, seen_next.state, NULL)"
    )
    return with_next_observation.withColumn("next_state", next_state)
