from itertools import combinations
from random import Random

import numpy as np
import pytest

from cloud_estate.llm import queries, signature_buckets
from cloud_estate.llm.arrays import Ragged, lengths_to_offsets
from cloud_estate.llm.definitions import NEAR_DUPLICATE_DOCUMENTS
from cloud_estate.llm.jaccard_join import BLOCK_SHINGLES, jaccard_components
from cloud_estate.llm.partenum import PartEnum
from cloud_estate.llm.signature_buckets import candidate_buckets, compute_set_signatures
from cloud_estate.session import configured
from tests.llm.support import (
    documents,
    mutate_text,
    prose,
    find_connected_components,
    fetch_sql_rows,
)
from tests.support import collect_sorted_rows


def cluster_brute_force(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles_by_doc = {doc_id: build_shingles(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingles_by_doc.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    components = find_connected_components(shingles_by_doc, edges)
    return sorted(
        (doc_id, len(shingles_by_doc[doc_id]), components[doc_id]) for doc_id, _ in rows
    )


def make_near_threshold_corpus(seed: int) -> list[tuple]:
    """Build near-duplicate clusters, chains and shared passages, with many pairs near the Jaccard threshold."""
    rng = Random(seed)
    texts = [
        None,
        "",
        " \n",
        "a",
        "A",
        "a b c d",
        "a  b\tc d",
        "a b c d e",
        "É",
        "é",
        "x " * 500,
        "x " * 5,
    ]
    for size in (30, 37, 70, 130, 400):
        base_text = prose(rng, size)
        texts += [
            mutate_text(rng, base_text, rng.randint(0, size // 25 + 1))
            for _ in range(40)
        ]
        texts += [
            f"{base_text} {prose(rng, rng.randint(1, size // 2))}" for _ in range(25)
        ]
    words = prose(rng, 700).split()
    texts += [" ".join(words[i : i + 74]) for i in range(0, 600, 10)]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_sets_at_threshold_share_required_signature_count(percent):
    rng = np.random.default_rng(percent)
    scheme = PartEnum(percent)
    for n_common in [*range(1, 140), 1000, 3072] * 3:
        n_different = n_common * (100 - percent) // percent
        features = rng.integers(2**64, size=n_common + n_different, dtype=np.uint64)
        # Worst case: evenly spaced differences cause the most signature mismatches.
        features[n_common:] = (
            (np.arange(n_different) + 0.5) / max(n_different, 1) * 2**64
        )
        split = n_common + rng.choice([0, n_different // 2])
        pair = features[:split], np.append(features[:n_common], features[split:])
        signatures = scheme.signatures(
            Ragged(np.concatenate(pair), lengths_to_offsets([len(s) for s in pair]))
        )

        band = min(signatures.bands[signatures.sets == side].max() for side in (0, 1))
        left, right = np.flatnonzero(signatures.bands == band)
        shared_hashes = np.intersect1d(
            signatures.hashes.row(left), signatures.hashes.row(right)
        )
        assert (
            len(shared_hashes)
            >= max(signatures.needed[left], signatures.needed[right])
            >= 1
        )


@pytest.mark.parametrize(
    ("percent", "block_shingles"), [(75, 250_000), (75, 1_500), (85, 4_000)]
)
def test_components_match_brute_force(spark, monkeypatch, percent, block_shingles):
    monkeypatch.setattr(signature_buckets, "_SIGNATURES_PER_RANGE", 5_000)
    rows = make_near_threshold_corpus(seed=block_shingles)
    with configured(spark, {BLOCK_SHINGLES.key: str(block_shingles)}):
        actual = collect_sorted_rows(
            jaccard_components(documents(spark, rows), percent)
        )
    assert actual == cluster_brute_force(rows, percent)


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    rng = Random(1)
    words = prose(rng, 14).split()
    long_text = prose(rng, 60_000)
    rows = [
        (1, " ".join(words[:10])),
        (2, " ".join(words[:12])),
        (3, " ".join(words[2:])),
    ]
    rows += [
        (4, None),
        (4, None),
        (5, None),
        (None, "no id"),
        (6, long_text),
        (7, long_text + " end"),
    ]
    assert collect_sorted_rows(jaccard_components(documents(spark, rows))) == [
        (1, 6, 1),
        (2, 8, 1),
        (3, 8, 3),
        (4, 0, 4),
        (4, 0, 4),
        (5, 0, 5),
        (6, 59_996, 6),
        (7, 59_997, 6),
    ]


def test_shared_boilerplate_produces_no_candidates(spark):
    rng, scheme = Random(2), PartEnum(75)
    boilerplate = prose(rng, 60)
    docs_df = documents(
        spark, [(doc_id, f"{prose(rng, 300)} {boilerplate}") for doc_id in range(300)]
    )
    signatures_df = compute_set_signatures(docs_df, scheme, 5).withColumnRenamed(
        "doc_id", "node"
    )
    assert candidate_buckets(docs_df, signatures_df, scheme, 5).count() == 0


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(sample_dir, "documents", NEAR_DUPLICATE_DOCUMENTS)
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, sample_dir))
        == expected
    )
