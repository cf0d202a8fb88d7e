"""Transactional Parquet tables that persist job state between runs.

A run writes its changes for all tables to a hidden staging directory, then commits them together
with its read position in a single rename:

    <store>/commit=7/table=allowlist/part-....parquet
    <store>/commit=7/table=changes/load_date=2025-03-04/part-....parquet
    <store>/commit=7/_manifest.json

Readers therefore never see partial writes, and an interrupted run can safely be retried. Files are
never overwritten or deleted, and a run writes only the rows it changes. A store supports one writer
at a time and, like streaming checkpoints, requires a file system with atomic directory renames.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloud_estate.operators.keyed import deduplicate, keep_first_per_key, semi_join
from cloud_estate.sources.folders import Folder
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.tables import STRICT_READ, empty_table, write_table

_MANIFEST = "_manifest.json"
_NUM_CLUSTERS = 4096


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Updatable tables support upserts and deletes by key.

    With `cluster_by`, files are sorted by a hash of those columns, which enables data skipping
    when reading only a few of their values (see `Store.read`).
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    updatable: bool = False
    cluster_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


@dataclass
class _Manifest:
    """Store metadata as of a commit: the read position and the commits that make up each table."""

    number: int = 0
    position: dict = field(default_factory=dict)
    parts: dict[str, list[int]] = field(default_factory=dict)


class Store:
    """A directory of tables that are committed together atomically.

    A table consists of at most `max_parts` parts (commit directories). At that limit, the next
    merge rewrites an updatable table in full, and the next append compacts the newest parts.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 32):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.max_parts = max_parts
        self._last_seen = max(self.folder.numbered("commit"), default=0)

    @property
    def position(self) -> dict:
        """The job's progress as of the last commit, in a job-defined format."""
        return self._manifest().position

    def holds(self, table: Table) -> bool:
        return table.name in self._manifest().parts

    def read(self, table: Table, like: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last commit. The result is empty if it was never written.

        If `like` is given, return only the rows that match it on the `cluster_by` columns.
        """
        parts = self._manifest().parts.get(table.name)
        if not parts:
            return empty_table(self.spark, table.schema)
        predicate = F.lit(True) if like is None else _build_cluster_filter(like, table)
        if not table.updatable:
            df = self.scan(table, parts).where(predicate).select(table.columns)
        else:
            base = self.scan(table, parts[:1]).where(predicate)
            df = base.where("NOT _deleted").select(table.columns)
            if len(parts) > 1:
                df = _apply_changes(
                    table, df, self.scan(table, parts[1:]).where(predicate)
                )
        return df if like is None else semi_join(df, like, table.cluster_by)

    def scan(self, table: Table, parts: Sequence[int]) -> DataFrame:
        """Read the rows that the given commits wrote to a table, including metadata columns."""
        root = self.folder.path
        return (
            self.spark.read.schema(
                f"{table.schema}, _deleted BOOLEAN, _cluster INT, commit INT"
            )
            .options(basePath=root, **STRICT_READ)
            .parquet(*[f"{root}/commit={part}/table={table.name}" for part in parts])
        )

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Atomically commit all writes made in the block. Nothing is committed if it raises."""
        manifest = self._manifest()
        manifest.number += 1
        staging_dir = f"_staging/{uuid4().hex}"
        yield Commit(self, f"{self.folder.path}/{staging_dir}", manifest)
        self.folder.write_text(
            f"{staging_dir}/{_MANIFEST}", json.dumps(asdict(manifest))
        )
        self.folder.rename(staging_dir, f"commit={manifest.number}")

    def _manifest(self) -> _Manifest:
        # Probing for newer commits stays cheap even after a stream has written many thousands.
        while self.folder.exists(f"commit={self._last_seen + 1}"):
            self._last_seen += 1
        if self._last_seen == 0:
            return _Manifest()
        manifest_json = self.folder.read_text(f"commit={self._last_seen}/{_MANIFEST}")
        return _Manifest(**json.loads(manifest_json))


class Commit:
    """Staged changes to a store. Each table may be written at most once per commit.

    Every method returns the rows it wrote, which remain valid until the commit is published.
    """

    def __init__(self, store: Store, staging_dir: str, manifest: _Manifest):
        self.store = store
        self.position = manifest.position
        self._staging = staging_dir
        self._manifest = manifest

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a non-updatable table."""
        df = df.select(table.columns)
        parts = self._manifest.parts.get(table.name, [])
        if len(parts) < self.store.max_parts:
            return self._write(table, df, keep_earlier=True)
        df = materialize(df, "appended")
        num_retained = _count_parts_to_keep(parts)
        self._manifest.parts[table.name] = parts[:num_retained]
        compacted = (
            self.store.scan(table, parts[num_retained:]).select(table.columns).union(df)
        )
        self._write(
            table, compacted.hint("rebalance", *table.partition_by), keep_earlier=True
        )
        return df

    def insert_new(
        self, table: Table, df: DataFrame, among: Column | None = None
    ) -> DataFrame:
        """Deduplicate by key and append the rows whose key is not already in the table.

        `among` is a predicate that limits the lookup to stored rows that could have a matching key.
        """
        existing = self.store.read(table)
        if among is not None:
            existing = existing.where(among)
        new_rows = _null_safe_anti_join(deduplicate(df, table.key), existing, table.key)
        if table.partition_by:
            new_rows = new_rows.hint("rebalance", *table.partition_by)
        return self.append(table, new_rows)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with the given rows."""
        df = df.select(table.columns)
        if table.updatable:
            df = df.withColumn("_deleted", F.lit(False))
        return self._write(table, df, keep_earlier=False).drop("_deleted")

    def merge(
        self, table: Table, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in `deletes` from an updatable table, then apply `upserts`."""
        upserts = upserts.select(table.columns)
        changes = upserts.withColumn("_deleted", F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*table.key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if len(self._manifest.parts.get(table.name, ())) < self.store.max_parts:
            written = self._write(table, changes, keep_earlier=True)
            return written.where("NOT _deleted").drop("_deleted")
        changes = changes.withColumn("commit", F.lit(self._manifest.number))
        self.replace(table, _apply_changes(table, self.store.read(table), changes))
        return upserts

    def _write(self, table: Table, df: DataFrame, keep_earlier: bool) -> DataFrame:
        path = f"{self._staging}/table={table.name}"
        if table.cluster_by:
            clustered = df.withColumn("_cluster", _cluster(table))
            df = clustered.hint("rebalance", "_cluster").sortWithinPartitions(
                "_cluster"
            )
        written = write_table(df, path, partition_by=table.partition_by).drop(
            "_cluster"
        )
        previous_parts = (
            self._manifest.parts.get(table.name, []) if keep_earlier else []
        )
        self._manifest.parts[table.name] = [*previous_parts, self._manifest.number]
        return written


def _count_parts_to_keep(parts: Sequence[int]) -> int:
    """Return how many of a table's oldest parts to exclude from compaction.

    A part is compacted once the newer parts span as many commits as it does, so its rows are
    rewritten only when that span at least doubles.
    """
    boundaries, count = [0, *parts], len(parts) - 1
    while (
        count
        and boundaries[count] - boundaries[count - 1] <= parts[-1] - boundaries[count]
    ):
        count -= 1
    return count


def _cluster(table: Table) -> Column:
    return F.pmod(F.xxhash64(*table.cluster_by), F.lit(_NUM_CLUSTERS)).cast("int")


def _build_cluster_filter(df: DataFrame, table: Table) -> Column:
    """Build a filter of literals so that predicate pushdown skips other clusters' row groups."""
    cluster_ids = [
        str(row[0]) for row in df.select(_cluster(table)).distinct().take(_NUM_CLUSTERS)
    ]
    return F.expr(
        f"_cluster IN ({', '.join(cluster_ids) or 'NULL'}) OR _cluster IS NULL"
    )


def _apply_changes(table: Table, base: DataFrame, changes: DataFrame) -> DataFrame:
    latest_changes = keep_first_per_key(
        changes, table.key, F.desc("commit"), "_deleted"
    )
    upserts = latest_changes.where("NOT _deleted").select(base.columns)
    return _null_safe_anti_join(base, changes, table.key).unionByName(upserts)


def _null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`, using null-safe equality."""
    right_keys = right.selectExpr(
        *[f"{column} AS _taken_{column}" for column in join_keys]
    )
    join_condition = F.expr(
        " AND ".join(f"{column} <=> _taken_{column}" for column in join_keys)
    )
    return left.join(right_keys, join_condition, "left_anti")
