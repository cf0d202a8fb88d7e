"""Derive account firewall state from the allowlist log and evaluate requests against it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.conventions import FIREWALL_PROPERTIES, TRUSTED_SERVICES
from cloud_estate.functions.times import DAY, utc_date, elapsed_periods
from cloud_estate.operators.inventory import RESOURCE_KEY, get_current_rows
from cloud_estate.operators.keyed import keep_first_per_key, lookup, semi_join
from cloud_estate.operators.timeline import Timeline, join_state_as_of, filter_as_of
from cloud_estate.sources.scratch import materialize

ENTRY_KEY = ("account", "ip")

_IS_CHANGE = "action IN ('add', 'remove')"
_HAS_ENTRY_KEY = "account IS NOT NULL AND ip IS NOT NULL"


def allowlist_events(control_events: DataFrame) -> DataFrame:
    """Return add and remove events that have both an account and an IP address."""
    return control_events.where(f"{_IS_CHANGE} AND {_HAS_ENTRY_KEY}")


def find_incomplete_allowlist_events(control_events: DataFrame) -> DataFrame:
    """Return add and remove events with a null account or IP address."""
    return control_events.where(f"{_IS_CHANGE} AND NOT ({_HAS_ENTRY_KEY})")


def get_latest_entries(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each entry's latest event by (ts, seq) as active, changed_at, seq and changed_by.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    event = F.expr(
        "struct(ts AS changed_at, seq, action = 'add' AS active, actor_id AS changed_by)"
    )
    latest = events.groupBy(*ENTRY_KEY, *extra_keys).agg(F.max(event).alias("latest"))
    return latest.select(*ENTRY_KEY, *extra_keys, "latest.*")


def get_allowlist_state(
    control_events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the allowlist entries active at `as_of`, or after the latest event by default."""
    return (
        get_latest_entries(filter_as_of(allowlist_events(control_events), as_of))
        .where("active")
        .selectExpr(
            *ENTRY_KEY, "changed_at AS added_at", "seq", "changed_by AS added_by"
        )
    )


def compute_daily_entry_states(
    events: DataFrame, stored_entries: DataFrame
) -> DataFrame:
    """Compute each entry's state at the end of every date on which it received an event.

    `stored_entries` holds the state before the first of those dates. All dates are computed in one
    pass. `was_active` is the state before the date, and `is_final` marks an entry's last date.
    """
    state = F.struct("changed_at", "seq", "active").alias("state")
    dated_events = events.withColumn("load_date", utc_date(F.col("received_at")))
    daily_latest = get_latest_entries(dated_events, "load_date")
    initial_states = semi_join(stored_entries, events, ENTRY_KEY)
    # The stored state has a null date, so it sorts first. An entry has at most one row per date.
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("load_date")
    return (
        daily_latest.select(*ENTRY_KEY, "load_date", state)
        .unionByName(initial_states.select(*ENTRY_KEY, state), allowMissingColumns=True)
        .withColumn("state", F.max("state").over(entry_window))
        .select(
            *ENTRY_KEY,
            "load_date",
            "state.*",
            F.lag("state.active", default=False).over(entry_window).alias("was_active"),
            F.lead("load_date").over(entry_window).isNull().alias("is_final"),
        )
        .where("load_date IS NOT NULL")
    )


def get_account_firewalls(resources: DataFrame) -> DataFrame:
    """Return default_action and bypass for each storage account and vault, keyed by `account`."""
    accounts = get_current_rows(resources).where(
        F.col("resource_type").isin(*FIREWALL_PROPERTIES)
    )
    settings = [
        F.when(
            F.col("resource_type") == resource_type,
            F.struct(
                F.try_element_at("properties", F.lit(default_action)).alias(
                    "default_action"
                ),
                F.try_element_at("properties", F.lit(bypass)).alias("bypass"),
            ),
        )
        for resource_type, (default_action, bypass) in FIREWALL_PROPERTIES.items()
    ]
    firewalls = accounts.withColumn("firewall", F.coalesce(*settings))
    return keep_first_per_key(firewalls, ["name"], *RESOURCE_KEY).selectExpr(
        "name AS account", "firewall.*"
    )


def check_access(
    requests: DataFrame, events: DataFrame, firewalls: DataFrame, *extra_columns: str
) -> DataFrame:
    """Evaluate each distinct request against its account's firewall as of the request time.

    The reason is the first match among unknown_account, bypass, allowlisted, default_allow and
    default_deny. An allowlist event with the same timestamp as a request is applied first. If
    `firewalls` has a `created_at` column, an account is unknown before that time.
    """
    changes = events.selectExpr(*ENTRY_KEY, "ts", "seq", "action = 'add' AS state")
    exists = (
        F.expr("(ts < created_at) IS NOT TRUE")
        if "created_at" in firewalls.columns
        else None
    )
    with_state = _get_state_as_of_requests(
        requests, changes, "service_tag", *extra_columns
    )
    is_trusted = (F.col("service_tag") == TRUSTED_SERVICES) & (
        F.col("bypass") == TRUSTED_SERVICES
    )
    reason = (
        F.when(F.col("known").isNull(), "unknown_account")
        .when(is_trusted, "bypass")
        .when(F.col("state"), "allowlisted")
        .when(F.col("default_action") == "Allow", "default_allow")
        .otherwise("default_deny")
    )
    return (
        lookup(
            with_state,
            firewalls.withColumn("known", F.lit(True)),
            ["account"],
            where=exists,
        )
        .select("request_id", "ts", *ENTRY_KEY, *extra_columns, reason.alias("reason"))
        .withColumn("allowed", ~F.col("reason").isin("unknown_account", "default_deny"))
    )


def allowlist_intervals(control_events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each entry's active intervals, with the request count for each interval."""
    events = allowlist_events(control_events).selectExpr(
        *ENTRY_KEY, "ts", "seq", "action = 'add' AS opens"
    )
    timeline = Timeline.fitted_to(events, ENTRY_KEY, ["ts", "seq"])
    transitions = timeline.with_previous(
        events.distinct(), was_open=F.col("opens")
    ).where("opens != coalesce(was_open, false)")
    transitions = materialize(
        timeline.with_next(transitions, closed_at=F.col("ts")), "allowlist-turns"
    )
    changes = transitions.selectExpr(*ENTRY_KEY, "ts", "seq", "seq AS state")
    request_counts = (
        _get_state_as_of_requests(requests.where(_HAS_ENTRY_KEY), changes)
        .groupBy(F.col("state").alias("seq"))
        .agg(F.count("*").alias("request_count"))
    )
    return (
        transitions.where("opens")
        .join(request_counts, "seq", "left")
        .selectExpr(
            *ENTRY_KEY,
            "seq AS open_seq",
            "ts AS opened_at",
            "closed_at",
            "coalesce(request_count, 0) AS request_count",
        )
    )


def find_stale_allowlist_entries(
    control_events: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    idle_period: timedelta = 7 * DAY,
) -> DataFrame:
    """Return active entries that were neither added nor used within the idle period."""
    last_use = (
        filter_as_of(requests, as_of)
        .groupBy(*ENTRY_KEY)
        .agg(F.max("ts").alias("last_used_at"))
    )
    last_activity = F.greatest("added_at", "last_used_at")
    idle_days = elapsed_periods(last_activity, F.lit(as_of), DAY).cast("int")
    return (
        get_allowlist_state(control_events, as_of)
        .join(last_use, list(ENTRY_KEY), "left")
        .where(last_activity <= F.lit(as_of - idle_period))
        .select(
            *ENTRY_KEY,
            "added_at",
            "added_by",
            "last_used_at",
            idle_days.alias("idle_days"),
        )
    )


def _get_state_as_of_requests(
    requests: DataFrame, changes: DataFrame, *extra_columns: str
) -> DataFrame:
    projected_requests = requests.select("request_id", *ENTRY_KEY, "ts", *extra_columns)
    return join_state_as_of(projected_requests, changes, ENTRY_KEY, "request_id")
