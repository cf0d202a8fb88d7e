"""Deletion locks on resource groups."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.conventions import DELETION_LOCK
from cloud_estate.functions.times import SECOND, add_duration, elapsed_periods
from cloud_estate.operators.keyed import lookup, semi_join
from cloud_estate.operators.timeline import Timeline, join_state_as_of, filter_as_of
from cloud_estate.sources.scratch import materialize

GROUP_KEY = ("subscription_id", "resource_group")
LOCK_KEY = (*GROUP_KEY, "lock_name")

_IS_COMMAND = "action IN ('create', 'delete')"
_HAS_LOCK_KEY = " AND ".join(f"{column} IS NOT NULL" for column in LOCK_KEY)
_EVENT_ORDER = ("ts", "seq")


def lock_events(control_events: DataFrame) -> DataFrame:
    """Return create and delete events with a non-null subscription, group and lock name."""
    return control_events.where(f"{_IS_COMMAND} AND {_HAS_LOCK_KEY}").select(
        *LOCK_KEY, *_EVENT_ORDER, "action", "lock_type", "actor_id"
    )


def find_incomplete_lock_events(control_events: DataFrame) -> DataFrame:
    """Return create and delete events with a null in any lock key column."""
    return control_events.where(f"{_IS_COMMAND} AND NOT ({_HAS_LOCK_KEY})")


def merge_lock_events(events: DataFrame, stored_locks: DataFrame) -> DataFrame:
    """Return the updated state of each affected lock. Events must not have been merged before."""
    updates = events.selectExpr(
        *LOCK_KEY,
        "ts AS changed_at",
        "seq",
        "action = 'create' AS active",
        "if(action = 'create', lock_type, NULL) AS lock_type",
        "actor_id AS changed_by",
        "1L AS event_count",
    )
    affected_locks = semi_join(stored_locks, events, LOCK_KEY)
    state = F.struct("changed_at", "seq", "active", "lock_type", "changed_by")
    return (
        updates.unionByName(affected_locks)
        .groupBy(*LOCK_KEY)
        .agg(F.max(state).alias("state"), F.sum("event_count").alias("event_count"))
        .select(*LOCK_KEY, "state.*", "event_count")
    )


def flag_protected_resources(
    resources: DataFrame, control_events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Add the `lock_count` of each resource's group at the given time, and a `protected` flag."""
    locked_groups = (
        filter_as_of(lock_events(control_events), as_of)
        .groupBy(*LOCK_KEY)
        .agg(
            F.max_by(_creates_deletion_lock(), F.struct(*_EVENT_ORDER)).alias(
                "protects"
            )
        )
        .where("protects")
        .groupBy(*GROUP_KEY)
        .agg(F.count("*").alias("lock_count"))
    )
    with_lock_count = lookup(resources, locked_groups, GROUP_KEY).fillna(
        0, ["lock_count"]
    )
    return with_lock_count.withColumn("protected", F.col("lock_count") > 0)


def lock_gaps(control_events: DataFrame) -> DataFrame:
    """Return periods when a previously locked group had no deletion lock; the last may be ongoing."""
    events = lock_events(control_events)
    timeline = Timeline.fitted_to(events, GROUP_KEY, _EVENT_ORDER)
    transitions = _compute_lock_count_changes(events, timeline).where(
        "lock_count = 0 OR count_before = 0"
    )
    return (
        timeline.with_next(transitions, ended_at=F.col("ts"))
        .where("lock_count = 0")
        .selectExpr(
            *GROUP_KEY,
            "seq AS start_seq",
            "ts AS started_at",
            "actor_id AS lifted_by",
            "ended_at",
        )
        .withColumn(
            "gap_seconds",
            elapsed_periods(F.col("started_at"), F.col("ended_at"), SECOND),
        )
    )


def deletes_against_locks(deletions: DataFrame, control_events: DataFrame) -> DataFrame:
    """Check each deletion in the feed against its group's locks as of the deletion time.

    `finding` is `under_lock`, `after_unlock` or `never_locked`.
    """
    events = lock_events(control_events)
    lock_counts = _compute_lock_count_changes(
        events, Timeline.fitted_to(events, GROUP_KEY, _EVENT_ORDER)
    )
    deletion_events = deletions.select(
        "line_id", "deployment_id", "resource_key", *GROUP_KEY, "ts"
    )
    return join_state_as_of(
        materialize(deletion_events, "deletes"),
        materialize(
            lock_counts.selectExpr(*GROUP_KEY, *_EVENT_ORDER, "lock_count AS state"),
            "lock-counts",
        ),
        GROUP_KEY,
        "line_id",
    ).selectExpr(
        "line_id",
        "deployment_id",
        "resource_key",
        "ts AS deleted_at",
        "coalesce(state, 0) AS lock_count",
        "CASE WHEN state > 0 THEN 'under_lock' WHEN state = 0 THEN 'after_unlock'"
        " ELSE 'never_locked' END AS finding",
    )


def find_unrestored_lock_removals(
    events: DataFrame, grace_period: timedelta
) -> DataFrame:
    """Return removals of locks not recreated within `grace_period`. Events must be deduplicated."""
    timeline = Timeline.fitted_to(events, LOCK_KEY, _EVENT_ORDER)
    enriched_events = timeline.with_next(
        timeline.with_previous(events, previous_action=F.col("action")),
        restored_at=F.when(F.col("action") == "create", F.col("ts")),
    )
    return (
        enriched_events.withColumn("deadline", add_duration(F.col("ts"), grace_period))
        .where("action = 'delete' AND previous_action = 'create'")
        .where("restored_at IS NULL OR restored_at > deadline")
        .selectExpr(
            "seq", *LOCK_KEY, "ts AS lifted_at", "actor_id AS lifted_by", "deadline"
        )
    )


def _creates_deletion_lock() -> Column:
    return (F.col("action") == "create") & F.col("lock_type").eqNullSafe(DELETION_LOCK)


def _compute_lock_count_changes(
    events: DataFrame, group_timeline: Timeline
) -> DataFrame:
    """Return events that change a group's deletion lock count, with the counts before and after."""
    lock_states = events.distinct().withColumn(
        "protects", _creates_deletion_lock().cast("int")
    )
    deltas = (
        group_timeline.subdivided("lock_name")
        .with_previous(lock_states, protected_before=F.col("protects"))
        .withColumn("step", F.expr("protects - coalesce(protected_before, 0)"))
        .where("step != 0")
    )
    running_totals = group_timeline.with_total_before(
        deltas, count_before=F.col("step")
    )
    return running_totals.withColumn("lock_count", F.expr("count_before + step"))
