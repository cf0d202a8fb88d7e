"""Streaming jobs for the raw inventory feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloud_estate.jobs.inventory import INVALID_LINES
from cloud_estate.operators.audits import audit_settings, get_setting_checks
from cloud_estate.operators.feed import (
    filter_invalid_lines,
    filter_valid_lines,
    scan_inventory,
    get_superseding_lines,
)
from cloud_estate.operators.inventory import RESOURCE_KEY
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.store import Commit, Table
from cloud_estate.sources.tables import read_table
from cloud_estate.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_merge_stream,
)

LATEST_FEED_LINES = Table(
    "deciding_lines",
    """deployment_id BIGINT, resource_key STRING, ts TIMESTAMP, line_id BIGINT, op STRING,
    resource_type STRING, properties MAP<STRING, STRING>""",
    key=RESOURCE_KEY,
    updatable=True,
    cluster_by=RESOURCE_KEY,
)
VIOLATIONS = Table(
    "violations",
    """deployment_id BIGINT, resource_key STRING, property STRING, expected STRING, actual STRING,
    status STRING, line_id BIGINT""",
    key=[*RESOURCE_KEY, "property", "expected"],
    updatable=True,
    cluster_by=RESOURCE_KEY,
)


def start_setting_violations(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of setting violations based on each resource's latest feed line.

    A newer line replaces all of a resource's violations. An older line is ignored, regardless of
    when it arrives.
    """

    def update_violations(batch: DataFrame, commit: Commit) -> None:
        read_state = commit.store.read
        checks = get_setting_checks(read_table(spark, input_dir, "resource_catalog"))
        parsed = materialize(scan_inventory(batch), "scanned")
        updates = get_superseding_lines(
            filter_valid_lines(parsed), read_state(LATEST_FEED_LINES, like=parsed)
        )
        updates = commit.merge(LATEST_FEED_LINES, updates)
        commit.merge(
            VIOLATIONS,
            audit_settings(updates.where("op = 'upsert'"), checks).where(
                "status != 'pass'"
            ),
            deletes=read_state(VIOLATIONS, like=updates),
        )
        min_line_id = parsed.agg(F.min("line_id")).first()[0]
        commit.insert_new(
            INVALID_LINES,
            filter_invalid_lines(parsed),
            among=F.col("line_id") >= min_line_id,
        )

    return start_merge_stream(
        pace.read(spark, input_dir, "inventory_feed"),
        state_dir,
        update_violations,
        pace,
    )
