"""Minimal Hadoop FileSystem wrapper for any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(""))
        ]

    def numbered(self, column: str) -> list[int]:
        """Return the partition values of `<column>=<number>` subdirectories in ascending order."""
        split_names = (name.partition("=") for name in self.names())
        return sorted(int(value) for key, _, value in split_names if key == column)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"cannot rename {source} to {target} in {self.path}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named temporary directory. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._files.cancelDeleteOnExit(self._at(""))
        self._files.delete(self._at(""), True)
