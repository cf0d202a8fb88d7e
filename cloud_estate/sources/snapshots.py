"""Inventory snapshot archive, partitioned by environment and snapshot ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.conventions import ENVIRONMENTS
from cloud_estate.operators.keyed import deduplicate
from cloud_estate.sources import schemas
from cloud_estate.sources.folders import Folder
from cloud_estate.sources.tables import STRICT_READ, empty_table


def write_snapshot(
    resources: DataFrame, path: str, snapshot_id: int | None = None
) -> None:
    """Archive resources under the given snapshot ID, defaulting to each row's `snapshot_id`.

    Rewriting an environment's snapshot overwrites only that partition. Rows with an unknown
    environment are quarantined.
    """
    if snapshot_id is not None:
        resources = resources.withColumn("snapshot_id", F.lit(snapshot_id).cast("long"))
    is_known_env = F.col("environment").isNotNull() & F.col("environment").isin(
        *ENVIRONMENTS
    )
    for df, subdir, partition_by in (
        (resources.where(is_known_env), "snapshots", ["environment", "snapshot_id"]),
        (resources.where(~is_known_env), "quarantine", ["snapshot_id"]),
    ):
        deduplicated = deduplicate(df, ["deployment_id", "snapshot_id", "resource_key"])
        writer = deduplicated.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_by).parquet(f"{path}/{subdir}")


def list_snapshot_ids(spark: SparkSession, path: str, environment: str) -> list[int]:
    """List an environment's archived snapshot IDs in ascending order without reading any data."""
    return Folder(spark, f"{path}/snapshots/environment={environment}").numbered(
        "snapshot_id"
    )


def read_snapshot(
    spark: SparkSession, path: str, environment: str, snapshot_id: int | None = None
) -> DataFrame:
    """Read the given snapshot of an environment, or by default its latest (empty if none exist)."""
    if snapshot_id is None:
        snapshot_ids = list_snapshot_ids(spark, path, environment)
        if not snapshot_ids:
            return empty_table(spark, schemas.RESOURCES)
        snapshot_id = snapshot_ids[-1]
    root = f"{path}/snapshots"
    reader = spark.read.schema(schemas.RESOURCES).options(basePath=root, **STRICT_READ)
    return reader.parquet(f"{root}/environment={environment}/snapshot_id={snapshot_id}")
