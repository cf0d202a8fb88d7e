"""Streaming jobs for the allowlist, lock and request logs.

Late rows are never dropped. Results are based on event time, and late rows correct stored results.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloud_estate.functions.times import HOUR
from cloud_estate.jobs.access import ALLOWLIST, LOCK_EVENTS
from cloud_estate.operators.allowlists import (
    ENTRY_KEY,
    get_account_firewalls,
    allowlist_events,
    check_access,
    get_latest_entries,
)
from cloud_estate.operators.keyed import lookup, anti_join
from cloud_estate.operators.locks import (
    LOCK_KEY,
    lock_events,
    find_unrestored_lock_removals,
)
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.store import Commit, Table
from cloud_estate.sources.tables import read_table
from cloud_estate.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_min_timestamp,
    start_merge_stream,
    start_upsert_stream,
)

ALLOWLIST_EVENTS = Table(
    "allowlist_events",
    "seq BIGINT, ts TIMESTAMP, account STRING, ip STRING, action STRING",
    key=["seq"],
    cluster_by=ENTRY_KEY,
)
REQUESTS = Table(
    "requests",
    "request_id BIGINT, ts TIMESTAMP, account STRING, ip STRING, service_tag STRING",
    key=["request_id"],
)
DENIALS = Table(
    "denials",
    "request_id BIGINT, ts TIMESTAMP, account STRING, ip STRING, reason STRING",
    key=["request_id"],
    updatable=True,
)

_LOCK_REMOVAL_SCHEMA = """seq BIGINT, subscription_id STRING, resource_group STRING, lock_name STRING,
    lifted_at TIMESTAMP, lifted_by STRING, deadline TIMESTAMP"""
WATCHED_LOCK_REMOVALS = Table("watched_lifts", _LOCK_REMOVAL_SCHEMA)
UNLOCK_ALERTS = Table(
    "unlock_alerts",
    _LOCK_REMOVAL_SCHEMA,
    key=["seq"],
    updatable=True,
    cluster_by=LOCK_KEY,
)


def start_allowlist(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain all allowlists, keeping tombstones so late adds cannot restore removed entries."""
    entries = get_latest_entries(
        allowlist_events(pace.read(spark, input_dir, "control_events"))
    )
    return start_upsert_stream(entries, state_dir, ALLOWLIST, pace)


def start_denied_requests(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of denied requests from the request and allowlist change streams.

    Each micro-batch evaluates its new requests and re-evaluates stored requests made at or after a
    new change to their allowlist entry. A late change can therefore add or retract denials.
    """
    changes = allowlist_events(pace.read(spark, input_dir, "control_events"))
    requests = pace.read(spark, input_dir, "access_requests")
    events = changes.select(ALLOWLIST_EVENTS.columns).unionByName(
        requests.select(REQUESTS.columns), allowMissingColumns=True
    )
    resources = read_table(spark, input_dir, "resources")
    firewalls = materialize(get_account_firewalls(resources), "firewalls")

    def update_denials(batch: DataFrame, commit: Commit) -> None:
        # Duplicates and requests to re-evaluate cannot predate the batch's earliest timestamp.
        is_recent = F.col("ts") >= get_min_timestamp(batch, "ts")
        new_changes = commit.insert_new(
            ALLOWLIST_EVENTS, batch.where("seq IS NOT NULL"), is_recent
        )
        new_requests = commit.insert_new(
            REQUESTS, batch.where("seq IS NULL"), is_recent
        )
        change_times = new_changes.groupBy(*ENTRY_KEY).agg(
            F.min("ts").alias("changed_from")
        )
        existing = commit.store.read(REQUESTS).where(is_recent)
        affected = lookup(
            existing, change_times, ENTRY_KEY, "left_semi", F.expr("ts >= changed_from")
        )
        to_evaluate = new_requests.unionByName(affected)
        existing_changes = commit.store.read(ALLOWLIST_EVENTS, like=to_evaluate)
        decisions = check_access(
            to_evaluate, existing_changes.unionByName(new_changes), firewalls
        )
        commit.merge(DENIALS, decisions.where("NOT allowed"), deletes=affected)

    return start_merge_stream(events, state_dir, update_denials, pace)


def start_unlock_alerts(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    grace: timedelta = HOUR,
) -> StreamingQuery:
    """Alert when a removed lock is not restored within the grace period.

    The watermark is the maximum event time across all locks. Removals are tracked until it passes
    their deadline, so an alert needs no further event for the same lock. A late-arriving create
    event retracts the alert.
    """
    events = lock_events(pace.read(spark, input_dir, "control_events"))

    def update_alerts(batch: DataFrame, commit: Commit) -> None:
        read_state = commit.store.read
        batch_max_ts = batch.agg(F.unix_micros(F.max("ts"))).first()[0]
        prev_watermark = commit.position.get("clock", batch_max_ts)
        watermark = commit.position["clock"] = max(prev_watermark, batch_max_ts)

        new_events = commit.insert_new(
            LOCK_EVENTS, batch, among=F.col("ts") >= get_min_timestamp(batch, "ts")
        )
        history = read_state(LOCK_EVENTS, like=new_events).unionByName(new_events)
        pending = read_state(WATCHED_LOCK_REMOVALS).where(
            F.unix_micros("deadline") >= prev_watermark
        )
        unaffected = anti_join(pending, new_events, LOCK_KEY)
        removals = find_unrestored_lock_removals(history, grace).unionByName(unaffected)
        tracked_removals = commit.replace(WATCHED_LOCK_REMOVALS, removals)
        commit.merge(
            UNLOCK_ALERTS,
            tracked_removals.where(F.unix_micros("deadline") < watermark),
            deletes=read_state(UNLOCK_ALERTS, like=new_events),
        )

    return start_merge_stream(events, state_dir, update_alerts, pace)
