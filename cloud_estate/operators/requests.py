"""Detect suspicious sequences in the request log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.functions.times import MINUTE, elapsed_micros, to_micros
from cloud_estate.operators.allowlists import ENTRY_KEY, check_access
from cloud_estate.operators.timeline import Timeline

_REQUEST_ORDER = ("ts", "request_id")


def denied_request_bursts(
    requests: DataFrame,
    events: DataFrame,
    firewalls: DataFrame,
    max_gap: timedelta = 10 * MINUTE,
    min_requests: int = 5,
) -> DataFrame:
    """Find bursts of denied requests per IP and account, and flag if access was later allowed."""
    requests = requests.where("account IS NOT NULL AND ip IS NOT NULL")
    timeline = Timeline.fitted_to(requests, ENTRY_KEY, _REQUEST_ORDER)
    access_decisions = timeline.with_previous(
        check_access(requests, events, firewalls), previous=F.struct("ts", "allowed")
    )
    gap_micros = elapsed_micros(F.col("previous.ts"), F.col("ts"))
    continues_burst = (
        ~F.col("allowed")
        & ~F.col("previous.allowed")
        & (gap_micros <= to_micros(max_gap))
    )
    # Sessionize by labeling each request with the ID of the later request that ends its burst.
    sessionized = timeline.with_next(
        access_decisions,
        cut_off_by=F.when(continues_burst, None).otherwise(F.col("request_id")),
        got_in=F.when(F.col("allowed"), True),
    )
    return (
        sessionized.where("NOT allowed")
        .groupBy(*ENTRY_KEY, "cut_off_by")
        .agg(
            F.min_by("request_id", F.struct(*_REQUEST_ORDER)).alias("first_request_id"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("request_count"),
            (F.count("got_in") > 0).alias("later_allowed"),
        )
        .where(F.col("request_count") >= min_requests)
        .drop("cut_off_by")
    )


def state_write_conflicts(
    requests: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find writes that directly follow another caller's write to the same account within `max_gap`."""
    writes = requests.where(
        "operation = 'write' AND account IS NOT NULL AND object_id IS NOT NULL"
    ).select("request_id", "account", "object_id", "ts")
    timeline = Timeline.fitted_to(writes, ["account"], _REQUEST_ORDER)
    return (
        timeline.with_previous(
            writes.distinct(), previous=F.struct(*_REQUEST_ORDER, "object_id")
        )
        .select(
            "request_id",
            "account",
            "object_id",
            F.col("previous.request_id").alias("previous_request_id"),
            F.col("previous.object_id").alias("previous_object_id"),
            elapsed_micros(F.col("previous.ts"), F.col("ts")).alias("gap_micros"),
        )
        .where(
            F.expr("object_id != previous_object_id")
            & (F.col("gap_micros") <= to_micros(max_gap))
        )
    )
