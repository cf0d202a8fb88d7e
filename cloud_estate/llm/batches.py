"""Run vectorized Python functions on executors over size-bounded Arrow batches."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cloud_estate
from cloud_estate.llm.arrays import lengths_to_offsets, run_offsets
from cloud_estate.sources.scratch import create_application_folder

BATCH_BYTES = 1 << 20

Columns = Mapping[str, Sequence]

_contexts_with_library = WeakSet()
_from_last_task, _from_this_task = {}, {}


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream each partition through `func` as non-empty batches.

    Each batch contains at most `batch_bytes` of string or binary data, excluding its last row.
    """
    arrow_schema = _to_arrow_schema(schema)

    def process_partition(batches):
        chunks = (chunk for batch in batches for chunk in _pieces(batch, batch_bytes))
        for columns in func(chunks):
            yield _to_record_batch(columns, arrow_schema)
        _release_task_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but apply `func` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    coalesce_bytes: int = 0,
) -> DataFrame:
    """Group by an integer key and apply `func` to each group. The caller must bound group size.

    Groups smaller than `coalesce_bytes` are batched together to reduce per-call overhead.
    """

    def coalesce_groups(batches):
        buffer, buffered_bytes, last_key = [], 0, None
        for batch in batches:
            keys = batch[key].to_numpy()
            row_bytes = batch.nbytes / batch.num_rows
            offsets = run_offsets(keys).tolist()
            slice_start = 0
            for start, end in zip(offsets, offsets[1:]):
                if keys[start] != last_key and buffered_bytes > coalesce_bytes:
                    yield pa.concat_batches([*buffer, batch[slice_start:start]])
                    buffer, buffered_bytes, slice_start = [], 0, start
                buffered_bytes = buffered_bytes + (end - start) * row_bytes
                last_key = keys[start]
            buffer.append(batch[slice_start:])
        if buffer:
            yield pa.concat_batches(buffer)

    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        grouped, lambda batches: map(func, coalesce_groups(batches)), schema
    )


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return the batch's columns by name, for functions that pass them through."""
    return dict(zip(batch.schema.names, batch.columns))


def get_worker_cached(factory: Callable, argument):
    """Return `factory(argument)`, cached on the worker until a task finishes without using it."""
    if (key := (factory, argument)) not in _from_this_task:
        _from_this_task[key] = _from_last_task.pop(key, None) or factory(argument)
    return _from_this_task[key]


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so executors can import it without having it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(cloud_estate.__file__).parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        folder = create_application_folder(spark, "library")
        name = f"{folder.path.rpartition('/')[2]}.zip"
        folder.write_bytes(name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{name}")
    _contexts_with_library.add(spark.sparkContext)


def _release_task_memory() -> None:
    """Evict cache entries this task did not use and release unused Arrow memory.

    Workers are reused, so one operator's memory should not be retained during another's tasks.
    """
    _from_last_task.clear()
    _from_last_task.update(_from_this_task)
    _from_this_task.clear()
    pa.default_memory_pool().release_unused()


def _pieces(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    offsets = run_offsets(lengths_to_offsets(row_sizes)[:-1] // max_bytes).tolist()
    return (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def _to_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, dtype):
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )
