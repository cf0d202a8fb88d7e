"""Parse the raw inventory change feed: JSON records of resource upserts and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.functions.documents import (
    flatten_object,
    nesting_depth_bound,
    parse_object,
)
from cloud_estate.functions.evaluation import optimization_barrier
from cloud_estate.functions.text import all_non_empty
from cloud_estate.operators.inventory import RESOURCE_KEY
from cloud_estate.operators.keyed import deduplicate, keep_first_per_key

RECORD_FIELDS = (
    "op",
    "resource_key",
    "resource_type",
    "name",
    "resource_group",
    "subscription_id",
    "environment",
    "location",
)
RECORD_MAPS = ("tags", "properties")
_RECORD_SCHEMA = ", ".join(
    [f"{name} STRING" for name in RECORD_FIELDS]
    + [f"{name} VARIANT" for name in RECORD_MAPS]
)


def scan_inventory(feed: DataFrame) -> DataFrame:
    """Deduplicate and parse feed lines into flat rows, with `tags` and dotted `properties` as maps.

    Invalid lines get an error (malformed, missing_key or bad_op) and keep their raw `payload`
    instead of the parsed fields.
    """
    record = F.col("members")
    depth = nesting_depth_bound(F.col("payload")) - 1
    string_cols = {name: record[name] for name in RECORD_FIELDS}
    map_cols = {name: flatten_object(record[name], depth) for name in RECORD_MAPS}
    error = (
        F.when(record.isNull() | F.isnull("line_id"), "malformed")
        .when(~all_non_empty(string_cols["resource_key"]), "missing_key")
        .when(
            string_cols["op"].isNull() | ~string_cols["op"].isin("upsert", "delete"),
            "bad_op",
        )
    )
    is_valid = F.col("error").isNull()
    return (
        deduplicate(feed, ["line_id", "payload"])
        .withColumn(
            "members",
            optimization_barrier(parse_object(F.col("payload"), _RECORD_SCHEMA)),
        )
        .withColumn("error", error)
        .select(
            "line_id",
            "deployment_id",
            "ts",
            *[
                F.when(is_valid, value).alias(name)
                for name, value in (string_cols | map_cols).items()
            ],
            "error",
            F.when(~is_valid, F.col("payload")).alias("payload"),
        )
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have no error."""
    return parsed.where("error IS NULL").drop("error", "payload")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have an error, in the quarantine schema."""
    return parsed.where("error IS NOT NULL").select(
        "line_id", "deployment_id", "error", "payload"
    )


def extract_deletions(feed: DataFrame) -> DataFrame:
    """Return the valid lines that delete a resource.

    Only payloads that could contain "delete", literally or Unicode-escaped, are parsed.
    """
    payload = F.col("payload")
    candidates = feed.where(payload.contains("delete") | payload.contains("\\u00"))
    return filter_valid_lines(scan_inventory(candidates)).where("op = 'delete'")


def get_superseding_lines(lines: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each resource's latest line if it is newer than the line already applied.

    `applied` has one row per resource, which is added as the `before` struct. A row with a null ts
    is superseded by any line.
    """
    latest = keep_first_per_key(lines, RESOURCE_KEY, F.desc("ts"), F.desc("line_id"))
    existing = applied.select(*RESOURCE_KEY, F.struct(*applied.columns).alias("before"))
    return latest.join(existing, list(RESOURCE_KEY), "left").where(
        "before.ts IS NULL OR (ts, line_id) > (before.ts, before.line_id)"
    )
