"""Parquet table I/O. Each input table is a file or directory named `<table>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloud_estate.session import configured
from cloud_estate.sources import schemas
from cloud_estate.sources.folders import Folder

# Fail on corrupt or missing files: skipping one would look like missing resources or unused rules.
STRICT_READ = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Concurrent writers let a task write to a few partitions without buffering and sorting its rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    reader = spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).options(**STRICT_READ)
    return reader.parquet(table_path(input_dir, name))


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, input_dir, name) for name in names]


def read_verified_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but fail on missing columns instead of reading them as null."""
    df = read_table(spark, input_dir, name)
    path = table_path(input_dir, name)
    file_columns = spark.read.options(**STRICT_READ).parquet(path).columns
    if missing_columns := [
        column for column in df.columns if column not in file_columns
    ]:
        raise ValueError(
            f"{path} is not a {name} table: it lacks {', '.join(missing_columns)}"
        )
    return df


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    if not Folder(spark, table_path(input_dir, name)).exists():
        raise FileNotFoundError(table_path(input_dir, name))
    reader = spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name]).options(
        **STRICT_READ
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(table_path(input_dir, f"{{{name}}}"))


def read_file_modification_times(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame:
    """Return each table file's `path` and modification time (`written`, in epoch microseconds)."""
    files = spark.read.format("binaryFile").load(table_path(input_dir, name))
    return files.select("path", F.unix_micros("modificationTime").alias("written"))


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write the DataFrame as Parquet and return the written table."""
    with configured(df.sparkSession, _CONCURRENT_WRITER_CONF if partition_by else {}):
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    reader = df.sparkSession.read.schema(df.schema).options(**STRICT_READ)
    return reader.parquet(path).select(df.columns)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema))
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)
