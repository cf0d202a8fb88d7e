"""Near-duplicate embedding detection using an exact, pivot-partitioned range join.

On unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector is assigned to
the cell of its nearest pivot, and the triangle inequality determines which other cells it is
replicated to (see `Pivots`). Cells are then joined independently in tiles of bounded size, and each
pair is counted once.

Duplicates are handled in linear time. Identical vectors are deduplicated first. Vectors within half
the radius of a pivot form its core. They are all within the radius of each other, so they are
counted without pairwise comparison.

Pruning efficiency depends on the data. Clustered vectors need little replication, whereas
high-dimensional isotropic vectors lie near many cell boundaries, as in any exact metric index.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.llm.arrays import Ragged, lengths_to_offsets
from cloud_estate.llm.batches import (
    Columns,
    batch_to_columns,
    map_groups,
    map_partitions,
)
from cloud_estate.llm.components import (
    connected_components,
    merge_labels,
    with_component,
)
from cloud_estate.llm.ordering import is_sampled
from cloud_estate.operators.keyed import keep_first_per_key, lookup
from cloud_estate.settings import Threshold
from cloud_estate.sources.scratch import materialize

MIN_COSINE = 0.95
MAX_PIVOTS = 2048

# Target number of vectors per pivot cell and per side of a tile. This setting does not affect the
# results.
CELL_VECTORS = Threshold("spark.cloud_estate.cellVectors", 4096)

_SAMPLE_PER_PIVOT = 4
_EPSILON = 1e-6
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class Pivots:
    """Unit vectors of equal dimension. Pivot p's cell has zones 2p (outer) and 2p + 1 (core)."""

    vectors: np.ndarray
    radius: float

    @classmethod
    def choose(cls, sample: np.ndarray, max_pivots: int, radius: float) -> "Pivots":
        """Select sampled pivots more than `radius` apart to avoid splitting duplicate clusters."""
        pivots = []
        while len(sample) and len(pivots) < max_pivots:
            is_near = (
                _cosines_to_distances(sample @ sample[0]) <= radius + 1000 * _EPSILON
            )
            pivots.append(sample[0])
            sample = sample[~is_near]
        return cls(np.array(pivots), radius)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return each vector's assigned zone and the zones it must probe.

        Let x be nearest to pivot i and y to pivot j. By the triangle inequality, their margins
        d(x, j) - d(x, i) and d(y, i) - d(y, j) sum to at most 2 d(x, y). If they match, one of them
        has a margin of at most the radius, and only that one needs to be replicated. In Euclidean
        space this still holds after scaling the margin by (d(x, j) + d(x, i)) / d(i, j), which is
        at least 1.
        """
        distances = _cosines_to_distances(vectors @ self.vectors.T)
        nearest_pivot = distances.argmin(axis=1)
        rows = np.arange(len(vectors))
        min_distance = distances.min(axis=1, keepdims=True)
        pivot_distances = _cosines_to_distances(
            self.vectors[nearest_pivot] @ self.vectors.T
        )
        probe_outer = (distances - min_distance) * (
            distances + min_distance
        ) <= self.radius * pivot_distances + _EPSILON

        in_core = min_distance[:, 0] <= self.radius / 2 - _EPSILON
        probe_outer[rows, nearest_pivot] = ~in_core
        probe_core = probe_outer & (distances <= 1.5 * self.radius + _EPSILON)
        is_probed = np.stack([probe_outer, probe_core], axis=2).reshape(
            len(vectors), -1
        )
        return 2 * nearest_pivot + in_core, Ragged(
            is_probed.nonzero()[1], lengths_to_offsets(is_probed.sum(axis=1))
        )


def cosine_components(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each id in `vectors` (vec_id, embedding).

    Vectors of equal dimension are linked when their double-precision cosine similarity is at least
    `min_cosine`. component_id is the smallest id in the connected component, and that vector is
    marked as kept. Null, empty and zero vectors, and those with a null or non-finite element, have
    no links. Rows with a null id are dropped. For duplicate ids, the embedding that sorts first is
    used.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    keyed = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL"
    )
    deduplicated = keep_first_per_key(keyed, ["vec_id"], F.asc_nulls_last("embedding"))
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = deduplicated.where(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    distinct_vectors = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    points = materialize(
        _assign_zones(materialize(distinct_vectors, "vectors"), min_cosine), "cells"
    )

    schema = "node long, other long, links long"
    tile_edges = map_groups(
        _build_tiles(points), "tile", partial(_join_tile, min_cosine), schema
    )
    edges = materialize(tile_edges.unionByName(_core_links(points)), "neighbours")
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = points.select("embedding", "node", "copies").join(degrees, "node", "left")
    members = lookup(
        deduplicated, with_component(nodes, connected_components(edges)), ["embedding"]
    )
    return members.selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component, vec_id) = vec_id AS kept",
    )


def _assign_zones(points: DataFrame, min_cosine: float) -> DataFrame:
    """Add the columns `length` (vector dimension), `zone` and `probes` (zones to probe)."""
    num_points = points.count()
    radius = float(_cosines_to_distances(min_cosine))
    max_pivots = min(
        num_points // CELL_VECTORS.get(points.sparkSession) + 8, MAX_PIVOTS
    )
    sample_size = max_pivots * _SAMPLE_PER_PIVOT
    candidates = points.where(is_sampled("node", 2 * sample_size / max(num_points, 1)))
    sample = (
        candidates.orderBy(F.xxhash64("node"))
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    pivots_by_length = {
        vectors.shape[1]: Pivots.choose(vectors, max_pivots, radius)
        for _, vectors in _group_by_length(sample)
    }
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots_by_length)

    def assign_partition_zones(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                chunk = batch[start : start + _ROW_BATCH_SIZE]
                yield from _assign_batch_zones(broadcast_pivots.value, radius, chunk)

    schema = f"{points.schema.toDDL()}, length int, zone int, probes array<int>"
    return map_partitions(points, assign_partition_zones, schema)


def _assign_batch_zones(
    pivots_by_length: Mapping[int, Pivots], radius: float, points: pa.RecordBatch
) -> Iterator[Columns]:
    for rows, vectors in _group_by_length(points["embedding"]):
        length = vectors.shape[1]
        # Fall back to a single cell for vector lengths too rare to appear in the sample.
        pivots = pivots_by_length.get(length) or Pivots(np.eye(1, length), radius)
        zones, probes = pivots.place(vectors)
        zone_columns = {
            "length": [length] * len(rows),
            "zone": zones,
            "probes": probes.to_lists(),
        }
        yield batch_to_columns(points.take(rows)) | zone_columns


def _build_tiles(points: DataFrame) -> DataFrame:
    """Hash each zone's build (`resident`) and probe rows into blocks; a tile pairs one of each."""
    block_size = CELL_VECTORS.get(points.sparkSession)
    zones = F.posexplode(F.array_prepend("probes", F.col("zone"))).alias(
        "visit", "place"
    )
    exploded = points.select("*", zones).withColumn("resident", F.col("visit") == 0)
    grid = exploded.groupBy("length", "place").agg(
        F.ceil(F.count_if("resident") / block_size).alias("rows"),
        F.ceil(F.count_if(~F.col("resident")) / block_size).alias("columns"),
    )
    with_grid = lookup(
        exploded, grid.where("rows > 0 AND columns > 0"), ["length", "place"], "inner"
    )
    other_block_id = F.explode(
        F.expr("sequence(0, if(resident, columns, rows) - 1)")
    ).alias("across")
    block_id = "pmod(xxhash64(node), if(resident, rows, columns))"
    return with_grid.select("*", other_block_id).selectExpr(
        f"xxhash64(length, place, if(resident, array({block_id}, across), array(across, {block_id}))) tile",
        "if(resident, probes, NULL) AS probes",
        *("resident", "node", "copies", "zone", "embedding"),
    )


def _join_tile(min_cosine: float, tile: pa.RecordBatch) -> Columns:
    """Return each matched vector's link count and component representative within the tile."""
    [(_, vectors)] = _group_by_length(tile["embedding"])
    nodes, copies, zones = (
        tile[name].to_numpy() for name in ("node", "copies", "zone")
    )
    is_build_side = tile["resident"].to_numpy(zero_copy_only=False)
    build_rows = np.flatnonzero(is_build_side)
    probe_rows = np.flatnonzero(~is_build_side)
    probes = Ragged.from_lists(tile["probes"])
    is_probed = np.zeros(
        (tile.num_rows, max(zones.max(), probes.values.max(initial=0)) + 1), bool
    )
    is_probed[probes.row_numbers(), probes.values] = True

    degrees = np.zeros_like(nodes)
    labels = np.arange(tile.num_rows)
    build_matrix = vectors[build_rows].T
    for start in range(0, len(probe_rows), _ROW_BATCH_SIZE):
        chunk = probe_rows[start : start + _ROW_BATCH_SIZE]
        matches = np.flatnonzero(vectors[chunk] @ build_matrix >= min_cosine)
        probe_idx = chunk[matches // len(build_rows)]
        build_idx = build_rows[matches % len(build_rows)]
        # If a pair is compared in both directions, count it only when the smaller id is probing.
        should_count = ~is_probed[build_idx, zones[probe_idx]] | (
            nodes[probe_idx] < nodes[build_idx]
        )
        probe_idx = probe_idx[should_count]
        build_idx = build_idx[should_count]
        np.add.at(degrees, probe_idx, copies[build_idx])
        np.add.at(degrees, build_idx, copies[probe_idx])
        labels = merge_labels(labels, probe_idx, build_idx)
    linked = np.flatnonzero(degrees)
    return {
        "node": nodes[linked],
        "other": nodes[labels[linked]],
        "links": degrees[linked],
    }


def _core_links(points: DataFrame) -> DataFrame:
    members = points.where("zone % 2 = 1").select("length", "zone", "node", "copies")
    aggregates = F.min("node").alias("other"), F.sum("copies").alias("in_core")
    cores = lookup(
        members, members.groupBy("length", "zone").agg(*aggregates), ["length", "zone"]
    )
    return cores.selectExpr("node", "other", "in_core - copies AS links")


def _group_by_length(embeddings: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and L2-normalised float64 vectors for each embedding length."""
    lists, groups = Ragged.from_lists(embeddings), []
    for length in np.unique(lists.lengths):
        rows = np.flatnonzero(lists.lengths == length)
        vectors = (
            embeddings.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        groups.append((rows, vectors))
    return groups


def _cosines_to_distances(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
