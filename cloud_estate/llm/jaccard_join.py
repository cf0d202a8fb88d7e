"""An exact self-join of documents on the Jaccard similarity of their word shingles.

PartEnum signatures put every similar pair into a common bucket (`signature_buckets`). A bucket may
hold a third of the corpus, so its pairs are never materialized. They are verified in tiles of
bounded size, skipping pairs already known to be in the same connected component:

1. Sets are grouped by anchor (the smallest node they share a bucket with) and compared within
   blocks of each group. This connects a cluster of near-duplicates in time linear in its size.
2. The few buckets that still span multiple components are compared block against block, which makes
   the result exact. Blocks of the same component are not compared with each other.

Shingles are compared by 64-bit hash and whole sets by 128-bit digest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.llm.arrays import Ragged
from cloud_estate.llm.batches import Columns, map_groups
from cloud_estate.llm.components import connected_components, with_component
from cloud_estate.llm.partenum import PartEnum
from cloud_estate.llm.signature_buckets import candidate_buckets, compute_set_signatures
from cloud_estate.llm.words import SHINGLE_WORDS, shingle_sets
from cloud_estate.operators.keyed import lookup, anti_join
from cloud_estate.settings import Threshold
from cloud_estate.sources.scratch import materialize

SIMILARITY_PERCENT = 75

# Target number of shingles per block of sets; a task holds two blocks. Does not affect results.
BLOCK_SHINGLES = Threshold("spark.cloud_estate.blockShingles", 250_000)

_SET_OVERHEAD_SHINGLES = 256
_BUNDLE_BYTES = 1 << 18


def jaccard_components(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Two documents share an edge when their shingle sets (see `words.shingle_sets`) have a Jaccard
    similarity of at least `percent`. component_id is the smallest id in the document's connected
    component, including its own. Null or blank texts match nothing. Duplicate rows are preserved,
    and rows with a null id are dropped. An id is assumed to identify one document: different texts
    with the same id may have their components merged.
    """
    scheme = PartEnum(percent)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    signatures = materialize(
        compute_set_signatures(docs, scheme, width), "shingle-sets"
    )
    representative = F.min(
        F.struct(F.col("doc_id").alias("node"), "n_shingles", "entries")
    ).alias("first")
    deduplicated = (
        signatures.where("n_shingles > 0").groupBy("content").agg(representative)
    )
    sets = materialize(deduplicated.select("content", "first.*"), "distinct-sets")

    postings = materialize(candidate_buckets(docs, sets, scheme, width), "buckets")
    labels = _compute_components(
        postings, docs.toDF("node", "text"), partial(_link_tile, scheme, width)
    )

    set_components = with_component(sets.select("content", "node"), labels)
    members = lookup(signatures.drop("entries"), set_components, ["content"])
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return members.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row per component, choosing the smallest doc_id and preserving all columns."""
    return deduplicate_by_component(docs, jaccard_components(docs, percent))


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Deduplicate like `drop_near_duplicates`, using precomputed `components`."""
    representative_ids = components.where("doc_id = component_id").select("doc_id")
    return docs.join(representative_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )


def _compute_components(postings: DataFrame, texts: DataFrame, link_tile) -> DataFrame:
    def cluster_tiles(tiles):
        members = tiles.select("tile", "component", "buckets", "text")
        edges = map_groups(
            members, "tile", link_tile, "node long, other long", _BUNDLE_BYTES
        )
        return connected_components(edges)

    singletons = _find_unresolved_sets(postings.withColumn("component", F.col("node")))
    candidates = materialize(singletons.join(texts, "node"), "suspects")
    labels = cluster_tiles(_build_neighbourhood_tiles(candidates))

    unresolved = materialize(
        _find_unresolved_sets(with_component(postings, labels)), "unsettled"
    )
    if not unresolved.count():
        return labels
    merges = cluster_tiles(
        lookup(
            _build_cross_component_tiles(unresolved),
            candidates.select("node", "text"),
            ["node"],
            "inner",
        )
    )
    return with_component(labels, merges, "component").unionByName(merges).distinct()


def _find_unresolved_sets(postings: DataFrame) -> DataFrame:
    """Return sets in buckets spanning multiple components, with the minimum id as `anchor`."""
    bounds = F.min("component").alias("anchor"), F.max("component").alias("last")
    unresolved_buckets = postings.groupBy("bucket").agg(*bounds).where("anchor != last")
    members = lookup(postings, unresolved_buckets, ["bucket"], "inner").groupBy(
        "node", "component"
    )
    return members.agg(
        (F.max("n_shingles") + _SET_OVERHEAD_SHINGLES).alias("weight"),
        F.min("anchor").alias("anchor"),
        F.collect_set("bucket").alias("buckets"),
    )


def _with_block_count(sets: DataFrame, group_col: str) -> DataFrame:
    n_blocks = F.ceil(F.sum("weight") / BLOCK_SHINGLES.get(sets.sparkSession)).alias(
        "blocks"
    )
    return lookup(
        sets.drop("blocks"), sets.groupBy(group_col).agg(n_blocks), [group_col]
    )


def _block_id(group_col: str, seed: int = 0) -> Column:
    return F.xxhash64(
        group_col, F.pmod(F.xxhash64(F.lit(seed), "node"), F.col("blocks"))
    )


def _build_neighbourhood_tiles(sets: DataFrame) -> DataFrame:
    """Hash each anchor's sets into blocks with two seeds, so the blocks overlap and connect."""
    tile_ids = F.array_distinct(F.array(_block_id("anchor", 0), _block_id("anchor", 1)))
    return _with_block_count(sets, "anchor").withColumn("tile", F.explode(tile_ids))


def _build_cross_component_tiles(sets: DataFrame) -> DataFrame:
    """Build tiles covering every pair of sets that share a bucket but are in different components.

    A component that needs multiple blocks forms its own group (`family`). Other sets are grouped by
    anchor.
    """
    sized = _with_block_count(sets, "component").withColumn(
        "connected", F.col("blocks") > 1
    )
    group_key = F.xxhash64("connected", F.expr("if(connected, component, anchor)"))
    blocked_sets = _with_block_count(sized.withColumn("family", group_key), "family")
    blocked_sets = materialize(
        blocked_sets.withColumn("block", _block_id("family")), "blocks"
    )

    bucket = F.explode("buckets").alias("bucket")
    bucket_blocks = blocked_sets.select(
        bucket, "block", "family", "connected", "blocks"
    ).distinct()
    # Keep each bucket's largest component on the right side of the join only, so its internal
    # block pairs are never enumerated.
    largest_group = F.max_by("family", F.struct("blocks", "family")).alias("family")
    largest_components = (
        bucket_blocks.where("connected").groupBy("bucket").agg(largest_group)
    )
    left_blocks = anti_join(bucket_blocks, largest_components, ["bucket", "family"])
    right_blocks = bucket_blocks.selectExpr(
        "bucket", "block AS other_block", "family AS other_family"
    )
    pairs = lookup(
        left_blocks,
        right_blocks,
        ["bucket"],
        "inner",
        F.expr("NOT connected OR family != other_family"),
    )

    block_ids = F.sort_array(F.array_distinct(F.array("block", "other_block")))
    tile_blocks = pairs.select(
        "bucket",
        F.xxhash64(block_ids).alias("tile"),
        F.explode(block_ids).alias("block"),
    )
    tiles = tile_blocks.groupBy("tile", "block").agg(
        F.collect_set("bucket").alias("wanted")
    )
    return lookup(
        blocked_sets, tiles, ["block"], "inner", F.arrays_overlap("buckets", "wanted")
    )


def _link_tile(scheme: PartEnum, width: int, tile: pa.RecordBatch) -> Columns:
    """Return component edges that give the same connectivity as all similar pairs in the tile."""
    sets = shingle_sets(tile["text"], width)
    shingles = _IntersectionCounter(sets)
    buckets = _IntersectionCounter(Ragged.from_lists(tile["buckets"]))
    sizes = sets.lengths
    shared_counts = shingles.rows.lengths
    components, initial_labels = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    labels = initial_labels.copy()
    for row in range(tile.num_rows):
        candidates = np.flatnonzero(labels[row:] != labels[row]) + row
        max_overlap = np.minimum(shared_counts[candidates], shared_counts[row])
        candidates = candidates[
            scheme.is_similar(max_overlap, sizes[candidates] + sizes[row])
        ]
        if len(candidates) and len(
            candidates := candidates[buckets.common(row, candidates) > 0]
        ):
            matches = candidates[
                scheme.is_similar(
                    shingles.common(row, candidates), sizes[candidates] + sizes[row]
                )
            ]
            labels[np.isin(labels, labels[matches])] = labels[row]
    changed = labels != initial_labels
    return {
        "node": components[initial_labels[changed]],
        "other": components[labels[changed]],
    }


class _IntersectionCounter:
    """Compute set intersection sizes. Values that occur in only one set are pruned up front."""

    def __init__(self, sets: Ragged):
        codes = pa.array(sets.values).dictionary_encode().indices.to_numpy()
        self.rows = Ragged(codes, sets.offsets).where(np.bincount(codes)[codes] > 1)
        self._is_held = np.zeros(len(codes), bool)

    def common(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        other_sets = self.rows.take(other_rows)
        self._is_held[self.rows.row(row)] = True
        counts = Ragged(self._is_held[other_sets.values], other_sets.offsets).sums()
        self._is_held[self.rows.row(row)] = False
        return counts.view(np.int64)
