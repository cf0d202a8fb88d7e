"""Direct file I/O from Spark tasks, on any shared filesystem that Arrow supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from cloud_estate.sources.folders import Folder

_MAX_READ_TASKS = 100_000


def ensure_empty_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if needed and return its full URI. Raise if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri()


@contextmanager
def publishing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `name` on success.

    A failed task leaves no visible partial output, and a retried task overwrites its own file.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def repartition_by_file(listing: DataFrame) -> DataFrame:
    """Repartition to one task per file, as Spark would size tasks by the tiny listing rows."""
    return listing.repartition(min(max(listing.count(), 1), _MAX_READ_TASKS))
