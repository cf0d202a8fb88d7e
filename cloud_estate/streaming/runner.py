"""Write a stream to a store with exactly-once semantics.

Each commit records its micro-batch id, so a batch that Spark replays after a restart is
skipped. The stream's checkpoint is located inside the store, which keeps the two in sync.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloud_estate.sources.folders import Folder
from cloud_estate.sources.scratch import scratch_scope
from cloud_estate.sources.store import Commit, Store, Table
from cloud_estate.sources.tables import read_file_modification_times, stream_table

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_LATE_ROWS = "_late_rows"
_POLL_INTERVAL_SECONDS = 10


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a stream.

    With an `interval`, such as "1 minute", the stream runs until it is stopped. Without one it
    processes the available input and terminates, and can be restarted when more arrives.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, input_dir: str, table: str) -> DataFrame:
        return stream_table(spark, input_dir, table, self.max_files_per_batch)

    def read_with_watermark(
        self,
        spark: SparkSession,
        input_dir: str,
        table: str,
        delay: str,
        where: str = "true",
    ) -> DataFrame:
        """Stream the matching rows, holding back the watermark on `ts` until the backlog is read.

        Files present at startup may be out of event-time order. Spark uses the minimum of a
        query's watermarks, so a second watermark, which sees only the latest of those files and
        later arrivals, keeps every window open while rate-limited batches process the rest.
        """
        # Filtering any later would let Spark prune the second watermark and never close a window.
        df = self.read(spark, input_dir, table).where(where)
        if self.max_files_per_batch is None:
            return df.withWatermark("ts", delay)
        latest_files = (
            read_file_modification_times(spark, input_dir, table)
            .orderBy(F.desc("written"))
            .take(2)
        )
        modified_at = F.unix_micros("_metadata.file_modification_time")
        latest_df = (
            df.where(modified_at > latest_files[1].written)
            if len(latest_files) > 1
            else df
        )
        # A filter on ts isn't pushed below the watermark, so this branch advances it but adds no rows.
        holdback_df = (
            latest_df.select("ts")
            .withWatermark("ts", delay)
            .where("unix_micros(ts) % 1 != 0")
        )
        return df.withWatermark("ts", delay).unionByName(
            holdback_df, allowMissingColumns=True
        )


AVAILABLE_NOW = TriggerConfig()


def start_upsert_stream(
    updates_df: DataFrame, state_dir: str, table: Table, trigger: TriggerConfig
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into a table of the store."""
    store = Store(updates_df.sparkSession, state_dir)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with _commit_batch(store, batch_id) as commit:
            commit.merge(table, batch)

    return _start_stream(updates_df, "update", store, upsert_batch, trigger)


def start_merge_stream(
    stream_df: DataFrame,
    state_dir: str,
    merge_fn: Callable[[DataFrame, Commit], None],
    trigger: TriggerConfig,
    stateful: bool = False,
) -> StreamingQuery:
    """Pass each non-empty micro-batch to `merge_fn` within a single store commit.

    Batches of a `stateful` stream are cached, as its operators must process each row exactly once.
    Batches of a stateless stream are re-read from their source files.
    """
    store = Store(stream_df.sparkSession, state_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with _enable_aqe(batch.sparkSession), (
            _cache_batch(batch) if stateful else nullcontext()
        ) as row_count:
            is_empty = row_count == 0 if stateful else batch.isEmpty()
            if not is_empty:
                with _commit_batch(store, batch_id) as commit:
                    merge_fn(batch, commit)

    return _start_stream(stream_df, "append", store, merge_batch, trigger)


def monitor_stream(query: StreamingQuery, store: Store) -> None:
    """Wait for a stream to terminate, recording how many late rows each batch dropped."""
    log_folder = Folder(store.spark, f"{store.folder.path}/{_LATE_ROWS}")
    terminated = False
    while not terminated:
        try:
            terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
        finally:
            for progress in query.recentProgress:
                dropped_count = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if dropped_count and not log_folder.exists(
                    file_name := f"batch={progress.batchId}"
                ):
                    log_folder.write_text(file_name, str(dropped_count))


def read_late_row_counts(store: Store) -> dict[int, int]:
    """Return the counts recorded by `monitor_stream` for each batch that dropped late rows."""
    log_folder = Folder(store.spark, f"{store.folder.path}/{_LATE_ROWS}")
    return {
        batch_id: int(log_folder.read_text(f"batch={batch_id}"))
        for batch_id in log_folder.numbered("batch")
    }


def get_min_timestamp(batch: DataFrame, column: str) -> Column:
    """Return a column's minimum timestamp as a literal that scans can use for file skipping."""
    return F.timestamp_micros(F.lit(batch.agg(F.unix_micros(F.min(column))).first()[0]))


def _start_stream(
    stream_df: DataFrame,
    output_mode: str,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
) -> StreamingQuery:
    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.position.get("batch_id", -1):
            with scratch_scope():
                process_batch(batch, batch_id)
        else:
            # Already committed, but the stateful operators still have to process the whole batch.
            batch.count()

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.folder.path}/_checkpoint")
        .trigger(**trigger_options)
        .foreachBatch(process_batch_once)
        .start()
    )


@contextmanager
def _commit_batch(store: Store, batch_id: int) -> Iterator[Commit]:
    with store.commit() as commit:
        commit.position["batch_id"] = batch_id
        yield commit


@contextmanager
def _enable_aqe(session: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution, which streaming disables, for skewed joins."""
    previous_value = session.conf.get(_AQE_ENABLED_KEY)
    session.conf.set(_AQE_ENABLED_KEY, "true")
    try:
        yield
    finally:
        session.conf.set(_AQE_ENABLED_KEY, previous_value)


@contextmanager
def _cache_batch(batch: DataFrame) -> Iterator[int]:
    """Cache the batch for the duration of the context and yield its row count."""
    try:
        yield batch.persist().count()
    finally:
        batch.unpersist()
