"""Round-trip queries that verify file and database transfers are lossless."""

from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.conventions import ENVIRONMENTS
from cloud_estate.functions.maps import maps_to_strings
from cloud_estate.jobs import migration
from cloud_estate.plans.period import end_of_week
from cloud_estate.sources import schemas
from cloud_estate.sources.scratch import is_local_mode, create_scratch_folder
from cloud_estate.sources.snapshots import (
    read_snapshot,
    list_snapshot_ids,
    write_snapshot,
)
from cloud_estate.sources.tables import read_table, table_path

DATABASE_URL_KEY = "spark.cloud_estate.databaseUrl"
MIGRATED_TABLES = (
    "deployments",
    "networks",
    "resources",
    "traffic_rules",
    "role_grants",
    "inventory_feed",
    "flows",
)


def snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all snapshots, rewrite prod's latest, and read back the latest per environment."""
    resources = read_table(spark, data_dir, "resources")
    archive_dir = create_scratch_folder(spark, "archive")
    write_snapshot(resources, archive_dir)
    if prod_snapshot_ids := list_snapshot_ids(spark, archive_dir, "prod"):
        is_latest = (F.col("environment") == "prod") & (
            F.col("snapshot_id") == prod_snapshot_ids[-1]
        )
        write_snapshot(resources.where(is_latest), archive_dir)
    latest_snapshots = [
        read_snapshot(spark, archive_dir, environment) for environment in ENVIRONMENTS
    ]
    return reduce(DataFrame.unionByName, latest_snapshots).select(
        "environment",
        "snapshot_id",
        "deployment_id",
        "resource_key",
        "taken_at",
        "resource_type",
        "name",
        "resource_group",
        *maps_to_strings("tags", "properties"),
    )


def _create_embedded_database(spark: SparkSession, database_dir: str) -> str:
    """Return the JDBC URL of a new embedded Derby database (in-process only, opens no port)."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_KEY} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:{urlparse(database_dir).path}/derby;create=true"
