"""Shards clustered along a Hilbert curve, so that a filter on any dimension can skip most files.

Each dimension is quantised into equal-frequency cells. Rows are sorted by the Hilbert index of
their cells and split into ranges of equal weight. The full rows are shuffled only once, and a
manifest records each file's min/max statistics for every dimension.

The curve clusters similar rows, including large ones. To avoid skew, write tasks are balanced by
bytes rather than by row count, and the number of tasks scales with the table size.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from cloud_estate.llm.batches import ship_library
from cloud_estate.llm.ordering import with_total_before
from cloud_estate.operators.keyed import broadcast_if_small
from cloud_estate.settings import Threshold
from cloud_estate.sources.folders import Folder
from cloud_estate.sources.scratch import materialize

# Approximate maximum bytes sorted and written per task. Does not affect shard or slot assignment.
TASK_BYTES = Threshold("spark.cloud_estate.shardTaskBytes", 128 << 20)

_SORT_COLUMNS = ["curve_index", "curve_tie"]
_MAX_BITS = 16
_FIELD_BYTES = 8


class HilbertShards:
    """A sharded table stored in one folder, with Parquet files under `rows` and a `manifest`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(Folder(spark, path).read_text("schema.ddl"))
        self._rows = spark.read.schema(schema).parquet(f"{path}/rows")
        self.manifest = spark.read.parquet(f"{path}/manifest")

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        dimensions: Sequence[str],
        num_shards: int,
        key: str = "doc_id",
        weight: Column | None = None,
        bits: int = 8,
    ) -> "HilbertShards":
        """Write `df` as `num_shards` contiguous ranges of the Hilbert curve over `dimensions`.

        Without a `weight`, shard row counts differ by at most one. With a positive weight, each
        shard's total is within one row's weight of the mean. Nulls sort first in each dimension.
        Rows within a cell are ordered by a hash of `key`, so a skewed cell can span several
        shards. Only rows with the same cell and key are kept together, at the expense of balance.
        Existing columns named shard, slot, curve_index or curve_tie are replaced.
        """
        if (
            num_shards < 1
            or not 1 <= bits <= _MAX_BITS
            or not 1 <= len(dimensions) <= 63 // bits
        ):
            raise ValueError(
                f"need a shard, 1 to {_MAX_BITS} bits a dimension and 1 to 63 in all"
            )
        ship_library(df.sparkSession)
        num_rows = df.count()
        boundaries = [
            _compute_cell_boundaries(df, dimension, 1 << bits, num_rows)
            for dimension in dimensions
        ]
        sort_keys = {
            "curve_index": _curve_index(dimensions, boundaries, bits),
            "curve_tie": F.xxhash64(key),
        }

        row_weight = (
            F.lit(1) if weight is None else F.coalesce(weight.cast("long"), F.lit(0))
        )
        row_stats = df.select(*sort_keys.values(), row_weight, _estimate_row_bytes(df))
        points = materialize(row_stats.toDF(*_SORT_COLUMNS, "weight", "bytes"), "curve")
        indexed_df = df.withColumns(sort_keys).drop("slot", "shard")
        sharded_df = _repartition_by_curve(indexed_df, points).withColumn(
            "shard", _range_partition_id(points, "weight", num_shards)
        )
        sorted_df = sharded_df.sortWithinPartitions("shard", *_SORT_COLUMNS)
        sorted_df.write.partitionBy("shard").parquet(f"{path}/rows")
        Folder(df.sparkSession, path).write_text("schema.ddl", sorted_df.schema.toDDL())

        written_df = df.sparkSession.read.schema(sorted_df.schema).parquet(
            f"{path}/rows"
        )
        _manifest(written_df, dimensions).write.parquet(f"{path}/manifest")
        return cls(df.sparkSession, path)

    def files(self, bounds: Mapping[str, tuple] | None = None) -> DataFrame:
        """Return manifest rows for the files that overlap `bounds`, {dimension: (low, high)}."""
        predicates = [
            (F.col("high")[dimension] >= low) & (F.col("low")[dimension] <= high)
            for dimension, (low, high) in (bounds or {}).items()
        ]
        return self.manifest.where(reduce(lambda a, b: a & b, predicates, F.lit(True)))

    def read(self, bounds: Mapping[str, tuple] | None = None) -> DataFrame:
        """Read rows within the inclusive `bounds`, with their `shard` and position in it (`slot`).

        Shards with no file overlapping the bounds are pruned.
        """
        files, df = self.files(bounds), self._rows
        if bounds:
            shard_ids = [
                row.shard for row in files.select("shard").distinct().collect()
            ]
            df = df.where(F.col("shard").isin(shard_ids))
            for dimension, (low, high) in bounds.items():
                df = df.where(F.col(dimension).between(low, high))

        metadata = df.metadataColumn("_metadata")
        with_metadata = df.select(
            F.struct("*").alias("columns"),
            "shard",
            metadata["file_name"].alias("file"),
            metadata["row_index"].alias("row"),
        )
        file_offsets = broadcast_if_small(files.select("shard", "file", "first_slot"))
        slot = (F.col("first_slot") + F.col("row")).alias("slot")
        return with_metadata.join(file_offsets, ["shard", "file"]).select(
            "columns.*", slot
        )


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of points given as one array of cell coordinates per dimension.

    Uses the algorithm from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = [axis.astype(np.int64) for axis in cells]
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_upper_half)
            axes[0] ^= low_mask * is_upper_half | swap_mask
            axis ^= swap_mask

    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = 2 * index + ((index ^ (axis >> level)) & 1)
    return index


def _compute_cell_boundaries(
    df: DataFrame, dimension: str, num_cells: int, num_rows: int
) -> pa.Table:
    """Return each non-empty cell's lower bound. Values are binned by their midpoint rank."""
    counts = df.groupBy(F.col(dimension).alias("value")).count()
    ranked = with_total_before(counts, ["value"], F.col("count"), "before")
    cell = F.expr(f"(before + count div 2) * {num_cells} div {max(num_rows, 1)}").alias(
        "cell"
    )
    boundaries = (
        ranked.where("value IS NOT NULL").groupBy(cell).agg(F.min("value").alias("low"))
    )
    return boundaries.toArrow().sort_by("cell")


def _curve_index(
    dimensions: Sequence[str], boundaries: Sequence[pa.Table], bits: int
) -> Column:
    def quantise(values, cell_bounds):
        cells = np.zeros(len(values), np.int64)
        non_null = values.drop_null().to_numpy(zero_copy_only=False)
        indices = (
            np.searchsorted(cell_bounds["low"].to_numpy(), non_null, side="right") - 1
        )
        is_valid = values.is_valid().to_numpy(zero_copy_only=False)
        cells[is_valid] = cell_bounds["cell"].to_numpy()[indices]
        return cells

    @F.arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(list(map(quantise, columns, boundaries)), bits))

    return curve_index(*dimensions)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as a fixed cost per column plus the lengths of string and binary values."""
    varlen_fields = (
        field
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    )
    quoted_names = (
        "`" + field.name.replace("`", "``") + "`" for field in varlen_fields
    )
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in quoted_names)
    return sum(lengths, F.lit(_FIELD_BYTES * len(df.columns)).cast("long"))


def _repartition_by_curve(df: DataFrame, points: DataFrame) -> DataFrame:
    """Range-partition rows along the curve into partitions of roughly equal byte size."""
    spark = df.sparkSession
    min_partitions = (points.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES.get(
        spark
    ) + 1
    num_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(
        num_partitions, _range_partition_id(points, "bytes", num_partitions)
    )


def _range_partition_id(points: DataFrame, weight: str, num_ranges: int) -> Column:
    """Assign each row to an equal-weight range. Collects one boundary per range to the driver."""
    total_weight = points.agg(F.sum(weight)).first()[0] or 1
    ranked = with_total_before(
        points.select(*_SORT_COLUMNS, weight), _SORT_COLUMNS, F.col(weight), "before"
    )
    range_expr = F.expr(
        f"least(cast(before AS decimal(28)) * {num_ranges} div {total_weight}, {num_ranges - 1})"
    )
    boundaries = sorted(
        ranked.groupBy(range_expr).agg(F.min(F.struct(*_SORT_COLUMNS))).collect()
    )
    key_dtype = np.dtype([(name, np.int64) for name in _SORT_COLUMNS])
    lower_bounds = np.array([tuple(bound) for _, bound in boundaries], key_dtype)
    range_ids = np.array([range_id for range_id, _ in boundaries], np.int32)

    @F.arrow_udf("int")
    def find_range_id(index: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        sort_keys = np.column_stack([index, tiebreaker]).view(key_dtype).ravel()
        return pa.array(
            range_ids[np.searchsorted(lower_bounds, sort_keys, side="right") - 1]
        )

    return find_range_id(*_SORT_COLUMNS)


def _manifest(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    file_name = df.metadataColumn("_metadata")["file_name"].alias("file")
    file_stats = df.groupBy("shard", file_name).agg(
        F.count("*").alias("rows"),
        F.min(F.struct(*_SORT_COLUMNS)).alias("first_point"),
        F.struct(
            *(F.min(dimension).alias(dimension) for dimension in dimensions)
        ).alias("low"),
        F.struct(
            *(F.max(dimension).alias(dimension) for dimension in dimensions)
        ).alias("high"),
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("first_point", "file")
    )
    return file_stats.withColumn("first_slot", cumulative_rows - F.col("rows")).drop(
        "first_point"
    )
