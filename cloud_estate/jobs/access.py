"""Jobs that update the grant, allowlist and lock tables."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.conventions import SUBSCRIPTION_ROLE
from cloud_estate.functions.times import utc_date
from cloud_estate.operators.allowlists import (
    ENTRY_KEY,
    allowlist_events,
    compute_daily_entry_states,
    find_incomplete_allowlist_events,
)
from cloud_estate.operators.grants import (
    GRANT_KEY,
    expand_grants,
    merge_grants,
    build_subscription_targets,
)
from cloud_estate.operators.keyed import flag_matches
from cloud_estate.operators.locks import (
    LOCK_KEY,
    find_incomplete_lock_events,
    lock_events,
    merge_lock_events,
)
from cloud_estate.sources import schemas
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.store import Store, Table
from cloud_estate.sources.tables import read_table, read_tables

GRANTS = Table(
    "grants",
    "object_id STRING, role STRING, scope STRING, origin STRING, granted_at TIMESTAMP",
    key=GRANT_KEY,
)
ALLOWLIST = Table(
    "allowlist",
    "account STRING, ip STRING, active BOOLEAN, changed_at TIMESTAMP, seq BIGINT",
    key=ENTRY_KEY,
    updatable=True,
)
ALLOWLIST_CHANGES = Table(
    "allowlist_changes",
    "load_date DATE, account STRING, ip STRING, change STRING, seq BIGINT, event_ts TIMESTAMP",
    key=["load_date", *ENTRY_KEY],
    partition_by=["load_date"],
    updatable=True,
)
LOCKS = Table(
    "locks",
    """subscription_id STRING, resource_group STRING, lock_name STRING, active BOOLEAN,
    lock_type STRING, changed_at TIMESTAMP, changed_by STRING, event_count BIGINT, seq BIGINT""",
    key=LOCK_KEY,
    updatable=True,
)
LOCK_EVENTS = Table(
    "lock_events",
    """subscription_id STRING, resource_group STRING, lock_name STRING, ts TIMESTAMP, seq BIGINT,
    action STRING, lock_type STRING, actor_id STRING""",
    key=["seq"],
    cluster_by=LOCK_KEY,
)
INCOMPLETE_EVENTS = Table("quarantine", schemas.CONTROL_EVENTS, key=["seq"])


def grant_subscription_role(
    spark: SparkSession, input_dir: str, state_dir: str, role: str = SUBSCRIPTION_ROLE
) -> DataFrame:
    """Grant each project's service principals the role on its subscriptions; return all grants."""
    identities, deployments, existing_grants = read_tables(
        spark, input_dir, "identities", "deployments", "role_grants"
    )
    desired_grants = expand_grants(
        identities, build_subscription_targets(deployments, role)
    )
    store = Store(spark, state_dir)
    with store.commit() as commit:
        commit.insert_new(GRANTS, merge_grants(existing_grants, desired_grants))
    return store.read(GRANTS)


def load_allowlist_changes(
    spark: SparkSession, input_dir: str, state_dir: str, before: date | None = None
) -> DataFrame:
    """Incrementally load allowlist events by arrival date and return the change log.

    The last loaded date may be incomplete, so the next run reprocesses it and updates its changes.
    To log only final changes for each date, pass today's UTC date as `before`.
    """
    store = Store(spark, state_dir)
    next_date = store.position.get("next_load_date")
    events = _filter_by_received_time(
        read_table(spark, input_dir, "control_events"),
        since=_midnight(date.fromisoformat(next_date)) if next_date else None,
        before=_midnight(before) if before else None,
    )
    last_date = events.agg(utc_date(F.max("received_at"))).first()[0]
    if last_date is not None:
        states = compute_daily_entry_states(
            allowlist_events(events), store.read(ALLOWLIST)
        )
        logged_changes = store.read(ALLOWLIST_CHANGES).where(
            F.col("load_date") == next_date
        )
        states = materialize(
            flag_matches(states, logged_changes, ALLOWLIST_CHANGES.key, "logged"),
            "states",
        )
        # If a change is already logged for this date, the entry's start-of-day state is the
        # inverse of its stored state.
        changes = states.where(
            "active != if(logged, NOT was_active, was_active)"
        ).selectExpr(
            "*", "if(active, 'opened', 'closed') AS change", "changed_at AS event_ts"
        )
        with store.commit() as commit:
            commit.merge(ALLOWLIST, states.where("is_final"))
            commit.merge(
                ALLOWLIST_CHANGES,
                changes.hint("rebalance", "load_date"),
                states.where("logged"),
            )
            commit.insert_new(
                INCOMPLETE_EVENTS, find_incomplete_allowlist_events(events)
            )
            commit.position["next_load_date"] = last_date.isoformat()
    return store.read(ALLOWLIST_CHANGES)


def load_lock_changes(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Merge lock events received in a time range into the lock table and return the table.

    Events are deduplicated across runs, so time ranges may overlap, repeat or load out of order.
    """
    events = _filter_by_received_time(
        read_table(spark, input_dir, "control_events"), since, before
    )
    store = Store(spark, state_dir)
    with store.commit() as commit:
        new_events = commit.insert_new(LOCK_EVENTS, lock_events(events))
        commit.merge(LOCKS, merge_lock_events(new_events, store.read(LOCKS)))
        commit.insert_new(INCOMPLETE_EVENTS, find_incomplete_lock_events(events))
    return store.read(LOCKS).drop("seq")


def _filter_by_received_time(
    events: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    if since is not None:
        events = events.where(F.col("received_at") >= since)
    if before is not None:
        events = events.where(F.col("received_at") < before)
    return events


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)
