"""Run each streaming job over all available input and read its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloud_estate.jobs.access import ALLOWLIST
from cloud_estate.operators.traffic import flow_totals
from cloud_estate.sources.scratch import create_scratch_folder
from cloud_estate.sources.store import Store
from cloud_estate.streaming import access, flows, inventory


def stream_flow_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flows as they arrive and count them per hour, rule set and verdict."""
    return _run_stream(flows.start_flow_verdicts, spark, data_dir).read(
        flows.VERDICT_COUNTS
    )


def stream_port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for addresses that probed 20 or more ports of a network within ten minutes."""
    return _run_stream(flows.start_port_scans, spark, data_dir).read(flows.PORT_SCANS)


def stream_flow_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of ingested flows and of quarantined flows by rejection reason."""
    store = _run_stream(flows.start_flow_landing, spark, data_dir)
    landed_flows = store.read(flows.LANDED_FLOWS).withColumn("reason", F.lit("landed"))
    all_flows = landed_flows.unionByName(store.read(flows.REJECTED_FLOWS))
    return all_flows.groupBy("flow_date", F.col("reason").alias("outcome")).agg(
        *flow_totals()
    )


def stream_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allowlist change stream and return all entries, including removed ones."""
    return _run_stream(access.start_allowlist, spark, data_dir).read(ALLOWLIST)


def stream_denied_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denied requests, accounting for late-arriving allowlist changes."""
    return _run_stream(access.start_denied_requests, spark, data_dir).read(
        access.DENIALS
    )


def stream_unlock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for locks that were removed and not restored within an hour."""
    return _run_stream(access.start_unlock_alerts, spark, data_dir).read(
        access.UNLOCK_ALERTS
    )


def stream_setting_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open setting violations based on each resource's latest feed record."""
    return _run_stream(inventory.start_setting_violations, spark, data_dir).read(
        inventory.VIOLATIONS
    )


def _run_stream(
    start_query: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str
) -> Store:
    state_dir = create_scratch_folder(spark, "stream")
    start_query(spark, data_dir, state_dir).awaitTermination()
    return Store(spark, state_dir)
