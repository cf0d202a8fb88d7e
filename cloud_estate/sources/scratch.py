"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cloud_estate.session import configured
from cloud_estate.sources.folders import TemporaryFolder
from cloud_estate.sources.tables import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Shuffle files are not reused once the table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the checkpoint directory, or the warehouse if none is set.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = create_application_folder(spark, purpose)
    if (cleanup_stack := _scope.get(None)) is not None:
        cleanup_stack.callback(folder.remove)
    return folder.path


def create_application_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a scratch directory that is kept until application exit, regardless of scope."""
    return TemporaryFolder(spark, _get_checkpoint_root(spark), purpose)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block. Required for long-running jobs."""
    with ExitStack() as cleanup_stack, scratch_owned_by(cleanup_stack):
        yield


@contextmanager
def scratch_owned_by(owner: ExitStack) -> Iterator[None]:
    """Keep scratch directories created in the block until `owner` is closed."""
    token = _scope.set(owner)
    try:
        yield
    finally:
        _scope.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back to truncate its lineage.

    Unlike `DataFrame.checkpoint`, a written table gives downstream steps accurate size statistics.
    A checkpoint inherits size estimates that grow with every loop iteration.
    """
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return write_table(
            rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
        )


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    return root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
