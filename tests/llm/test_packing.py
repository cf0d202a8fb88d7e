from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cloud_estate.llm import queries
from cloud_estate.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_sequences,
)
from cloud_estate.llm.tokens import END_ID, ID_TYPE
from tests.llm.support import documents, prose, tokenizer, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop(0))
        if paired_length := next(
            (
                length
                for length in large_lengths
                if sequence_lengths[-1] + length <= capacity
            ),
            None,
        ):
            large_lengths.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        ):
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_plan_matches_sequential_packing(histogram):
    sequence_lengths = Counter()
    packed_counts = Counter()
    for step in plan_sequences(histogram, 30):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.sequences
        ):
            assert sequence_lengths[sequence_id] == step.offset
            sequence_lengths[sequence_id] += step.per_sequence * step.length
            packed_counts[step.length] += step.per_sequence
    assert packed_counts == histogram
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(sequence_lengths.values()) == pack_sequentially(
        list(packed_counts.elements()), 30
    )


def test_plan_stays_small_for_a_trillion_chunks():
    rng = Random(1)
    histogram = {length: rng.randint(1, 2 * 10**9) for length in range(1, 1025)}
    assert len(plan_sequences(histogram, 1024)) < 20_000


def test_large_chunks_are_paired_and_small_chunks_use_best_fit(spark):
    lengths = [7, 6, 5, 5, 9, 3, 1]
    chunks_df = make_dataframe(spark, "doc_id long, size long", *enumerate(lengths))
    chunks_df = (
        with_conflicting_columns(chunks_df)
        .drop("length")
        .withColumnRenamed("size", "length")
    )
    assert collect_sorted_rows(
        pack_pieces(chunks_df, 12), "sequence_id", "offset", "doc_id", "rank"
    ) == [
        (0, 0, 4, "extra"),
        (0, 9, 5, "extra"),
        (1, 0, 0, "extra"),
        (1, 7, 2, "extra"),
        (2, 0, 1, "extra"),
        (2, 6, 3, "extra"),
        (2, 11, 6, "extra"),
    ]


def test_documents_round_trip_through_packed_sequences(spark, encoder):
    rng, reference_tokenizer = Random(3), tokenizer()
    rows = [(doc_id, prose(rng, rng.randint(1, 50))) for doc_id in range(150)]
    rows += [(-1, None), (-2, ""), (None, "no id"), (-3, prose(rng, 20_000))]
    rows += [(-4, " a" * 63), (-5, " a" * 64), (-6, " a" * 127)]
    packed_df = pack_pieces(chunk_documents(documents(spark, rows), encoder, 64), 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        assert chunk.length == 64 or chunk.piece == 0
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, ID_TYPE)
        tokens_by_doc[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_ID,
        ]
        for doc_id, text in rows
    }
    assert max(row.n_tokens for row in sequences.values()) == 64
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        map(len, tokens_by_doc.values())
    )


def test_packing_preserves_duplicate_rows_and_handles_empty_input(spark, encoder):
    packed_df = pack_pieces(
        chunk_documents(documents(spark, [(1, "one")] * 3), encoder)
    )
    assert collect_sorted_rows(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (0, 2),
        (0, 4),
    ]
    assert pack_pieces(chunk_documents(documents(spark, []), encoder)).count() == 0


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_dataframe(
                spark, "doc_id long, piece int, length long", (1, 0, 9), (2, 0, None)
            ),
            8,
        )


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    totals_df = queries.packed_pieces(spark, sample_dir).selectExpr(
        "sum(length)", "max(sequence_id) + 1"
    )
    n_tokens, n_sequences = totals_df.first()
    assert n_tokens / 1024 <= n_sequences <= 1.01 * n_tokens / 1024
