import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cloud_estate.llm.batches import map_groups
from cloud_estate.llm.components import MAX_LOCAL_EDGES, connected_components
from cloud_estate.llm.files import ensure_empty_dir, publishing
from cloud_estate.llm.ordering import with_total_before
from cloud_estate.llm.words import Words, shingle_sets
from cloud_estate.session import configured
from tests.llm.support import find_connected_components
from tests.support import make_dataframe, collect_sorted_rows

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "\xa0",
    "abcdefgh",
    "x" * 17,
]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts):
    def build_reference_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    hashed = shingle_sets(pa.array(texts, pa.string()))
    hash_sets = [set(hashed.row(row).tolist()) for row in range(len(texts))]
    assert hashed.lengths.tolist() == [
        len(build_reference_shingles(text)) for text in texts
    ]
    assert [len(hash_sets[0] & other) for other in hash_sets] == [
        len(build_reference_shingles(texts[0]) & build_reference_shingles(t))
        for t in texts
    ]


def test_words_without_punctuation_casefolds_and_strips_unicode_punctuation():
    words = Words.without_punctuation(
        pa.array(["“STRASSE”—Straße,\xa0ÉTÉ 42!", None, "…"])
    )
    word_lists = words.lists(words.offsets[:-1], np.diff(words.offsets))
    assert word_lists.to_pylist() == [["strasse", "strasse", "été", "42"], [], []]


@pytest.mark.parametrize("final_links", [20, 1_000_000])
def test_connected_components_handles_chain_star_and_pairs(spark, final_links):
    nodes = Random(1).sample(range(-500, 500), 420)
    edges = [
        *zip(nodes[:200], nodes[1:201]),
        *((nodes[201], node) for node in nodes[202:400]),
    ]
    edges += zip(nodes[400::2], nodes[401::2])
    with configured(spark, {MAX_LOCAL_EDGES.key: str(final_links)}):
        components_df = connected_components(
            make_dataframe(spark, "node long, other long", *edges, *edges[:5])
        )
    assert collect_sorted_rows(components_df) == sorted(
        find_connected_components(nodes, edges).items()
    )


def test_running_total_spans_range_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_total_before(
            spark.range(500).repartition(4), ["id"], F.col("id"), "before"
        )
    assert collect_sorted_rows(totals_df) == [(i, sum(range(i))) for i in range(500)]


@pytest.mark.parametrize("bundle_bytes", [0, 200])
def test_map_groups_never_splits_group_across_batches(spark, bundle_bytes):
    def count_rows_by_key(batch):
        return dict(zip(["key", "rows"], np.unique(batch["key"], return_counts=True)))

    df = spark.range(100).selectExpr("floor(sqrt(id)) AS key")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_sorted_rows(
            map_groups(
                df, "key", count_rows_by_key, "key long, rows long", bundle_bytes
            )
        )
    assert actual == [(key, 2 * key + 1) for key in range(10)]


def test_interrupted_write_does_not_publish_partial_file(spark, tmp_path):
    output_dir = ensure_empty_dir(spark, str(tmp_path))
    with pytest.raises(InterruptedError), publishing(output_dir, "part") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "part").exists()
    for content in (b"first attempt", b"second attempt"):
        with publishing(output_dir, "part") as stream:
            stream.write(content)
    assert (tmp_path / "part").read_bytes() == b"second attempt"
    with pytest.raises(FileExistsError):
        ensure_empty_dir(spark, str(tmp_path))
