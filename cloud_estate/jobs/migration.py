"""Migrate tables to another store, publishing only the copies that pass reconciliation."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.operators.reconciliation import profile_columns, unmatched_rows
from cloud_estate.sources.endpoints import Endpoint, Files
from cloud_estate.sources.folders import Folder
from cloud_estate.sources.store import Store, Table

REPORT = Table(
    "report",
    """table_name STRING, column_name STRING, position INT, row_count BIGINT, null_count BIGINT,
    total_size BIGINT, unmatched_rows BIGINT, problem STRING""",
    key=["table_name", "column_name"],
    updatable=True,
)


def migrate_tables(
    spark: SparkSession,
    sources: Mapping[str, Endpoint],
    target_dir: str,
    format: str = "parquet",
) -> DataFrame:
    """Copy each named table to `<target_dir>/<name>` and return one report row per column.

    A copy is published only if it matches its source row for row. Otherwise the report records
    the failure in `problem` and the job continues. A rerun processes only unpublished tables.
    """
    if invalid_names := [
        name for name in sources if not name or name[0] in "._" or "/" in name
    ]:
        raise ValueError(f"these cannot name a folder: {invalid_names}")
    target = Folder(spark, target_dir)
    store = Store(spark, f"{target_dir}/_migration")
    for name, source in sources.items():
        if target.exists(name):
            if name not in store.position.get("matching", []):
                raise FileExistsError(
                    f"{target.path}/{name} was not written by this job"
                )
            continue
        staging_dir = f"_migration/drafts/{uuid4().hex}"
        report, matches = _copy_and_compare(
            spark, source, f"{target.path}/{staging_dir}", format
        )
        with store.commit() as commit:
            existing = store.read(REPORT).where(F.col("table_name") == name)
            commit.merge(
                REPORT,
                report.withColumn("table_name", F.lit(name)).to(existing.schema),
                existing,
            )
            commit.position["matching"] = [
                *commit.position.get("matching", []),
                *[name] * matches,
            ]
        if matches:
            target.rename(staging_dir, name)
    return store.read(REPORT).where(F.col("table_name").isin(list(sources)))


def _copy_and_compare(
    spark: SparkSession, source: Endpoint, path: str, format: str
) -> tuple[DataFrame, bool]:
    try:
        source_df = source.read(spark)
        staging = Files.for_rows(path, format, source_df)
        staging.write(source_df, "errorifexists")
        staged_df = staging.read(spark)
    except AnalysisException as error:
        return spark.range(1).select(F.lit(error.getMessage()).alias("problem")), False
    unmatched = unmatched_rows(source_df, staged_df)
    problem = (
        "other_columns"
        if source_df.dtypes != staged_df.dtypes
        else "other_rows" if unmatched else None
    )
    result_columns = {
        "unmatched_rows": F.lit(unmatched),
        "problem": F.lit(problem).cast("string"),
    }
    return profile_columns(staged_df).withColumns(result_columns), problem is None
