"""Pack documents into training sequences with little padding and no unnecessary splits.

Pieces longer than a third of the capacity are large: at most two fit in a sequence. They are paired
greedily, the longest with the longest that still fits. The remaining pieces are placed by best-fit
decreasing bin packing.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, whose
size depends only on the capacity. Each piece is then assigned a position by rank. The result is
equivalent to a single global packing, regardless of the number of pieces or their partitioning.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.llm.arrays import Ragged, lengths_to_offsets, span_indices
from cloud_estate.llm.batches import map_batches
from cloud_estate.llm.ordering import with_total_before
from cloud_estate.llm.tokens import TextEncoder
from cloud_estate.sources.scratch import materialize

SEQUENCE_CAPACITY = 1024


class Placement(NamedTuple):
    """An assignment of `per_sequence` equal-length pieces, at `offset`, to a range of sequences."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def chunk_documents(
    docs_df: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize `docs_df` (doc_id, text) into pieces (doc_id, piece, start, length, ids).

    Only documents longer than `capacity` are split. The first piece holds the remainder, so every
    later piece fills a sequence. Null or empty text yields one piece containing the EOS token id.
    Every row is encoded, including duplicates and rows with a null doc_id.
    """

    def chunk_batch(batch):
        token_ids = encoder.encode(batch["text"])
        piece_counts = -(-token_ids.lengths // capacity)
        piece_indices = span_indices(0, piece_counts)
        ends = (
            np.repeat(token_ids.lengths - (piece_counts - 1) * capacity, piece_counts)
            + piece_indices * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(
                np.repeat(np.arange(len(piece_counts)), piece_counts)
            ),
            "piece": piece_indices,
            "start": starts,
            "length": ends - starts,
            "ids": Ragged(
                token_ids.values, lengths_to_offsets(ends - starts)
            ).to_binary(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs_df.select("doc_id", "text"), chunk_batch, schema, encoder.batch_bytes
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces_df` (doc_id, piece, length, and any other columns).

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are ordered by doc_id and
    piece, and duplicate rows each get their own position. Raises ValueError if a length is null or
    outside 1 to `capacity`.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    keys = F.col("length").cast("long"), "doc_id", "piece"
    keyed_df = input_df.select(*keys, F.struct("*").alias("columns"))
    indexed_df = materialize(
        keyed_df.withColumn("row", F.monotonically_increasing_id()), "pieces"
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(indexed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")

    order_cols = ["length", "doc_id", "piece", "row"]
    ranked_df = with_total_before(
        indexed_df.select(order_cols), order_cols, F.lit(1), "rank"
    )
    plan_df = pieces_df.sparkSession.createDataFrame(
        _rank_placements(plan_sequences(histogram, capacity))
    )
    # Safe to broadcast: the plan's size depends on the capacity, not on the number of pieces.
    matched_df = ranked_df.join(F.broadcast(plan_df), "length").where(
        "rank BETWEEN first_rank AND last_rank"
    )
    assignments_df = matched_df.selectExpr(
        "row",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return indexed_df.join(assignments_df, "row").select(
        "columns.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Combine pieces into one row per sequence (sequence_id, n_tokens, ids, doc_ids, offsets)."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a length histogram, grouping sequences with identical layouts."""
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    plan, bins, next_sequence = [], [], 0
    for length, paired_length, num_sequences in _pair_large_pieces(
        large_counts, capacity
    ):
        plan.append(Placement(length, next_sequence, num_sequences, 1, 0))
        if paired_length:
            plan.append(
                Placement(paired_length, next_sequence, num_sequences, 1, length)
            )
        insort(bins, (capacity - length - paired_length, next_sequence, num_sequences))
        next_sequence += num_sequences

    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        remaining = histogram[length]
        while remaining:
            if (best_fit_index := bisect_left(bins, (length,))) == len(bins):
                bins.append(
                    (capacity, next_sequence, -(-remaining // (capacity // length)))
                )
                next_sequence += bins[-1][2]
            free_space, first_sequence, group_size = bins.pop(best_fit_index)
            per_sequence = min(free_space // length, remaining)
            num_filled = min(group_size, remaining // per_sequence)
            plan.append(
                Placement(
                    length,
                    first_sequence,
                    num_filled,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= num_filled * per_sequence
            insort(
                bins, (free_space - per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < group_size:
                insort(
                    bins,
                    (free_space, first_sequence + num_filled, group_size - num_filled),
                )
    return plan


def _pair_large_pieces(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[int, int, int]]:
    """Greedily pair large pieces, returning (length, paired length or 0, sequence count) tuples."""
    remaining, pairs = Counter(histogram), []
    while remaining := +remaining:
        length = max(remaining)
        candidates = (
            other for other in remaining if other != length or remaining[other] > 1
        )
        paired_length = max(
            (other for other in candidates if length + other <= capacity), default=0
        )
        if paired_length == length:
            num_sequences = remaining[length] // 2
        else:
            num_sequences = min(remaining[length], remaining[paired_length or length])
        remaining[length] -= num_sequences
        remaining[paired_length] -= num_sequences
        pairs.append((length, paired_length, num_sequences))
    return pairs


def _rank_placements(plan: list[Placement]) -> pa.Table:
    """Return a table of placements and their rank ranges, with pieces ranked by length."""
    values = np.array(sorted(plan), np.int64).reshape(-1, len(Placement._fields))
    columns = dict(zip(Placement._fields, values.T))
    ranks = lengths_to_offsets(columns["sequences"] * columns["per_sequence"])
    return pa.table(columns | {"first_rank": ranks[:-1], "last_rank": ranks[1:] - 1})
