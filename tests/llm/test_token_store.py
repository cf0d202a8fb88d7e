import io
import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from cloud_estate.llm import batches, tokens
from cloud_estate.llm.arrays import Ragged
from cloud_estate.llm.token_store import TokenStore
from cloud_estate.llm.tokens import END_ID, ID_TYPE, TextEncoder
from cloud_estate.llm.wavelet import BLOCK_BITS, Shard, write_shard
from tests.llm.support import documents, prose, tokenizer
from tests.support import make_dataframe, collect_sorted_rows

TOKENIZER = tokenizer()
TEXT_FRAGMENTS = [*"aZ7.,'s é\n\t\x1c\x85\xa0   　語🙂", " ", "'ll", "<|endoftext|>"]


def encode_reference_ids(text, reference_tokenizer=TOKENIZER) -> list[int]:
    return [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def serialize_shard(token_ids: np.ndarray) -> bytes:
    stream = io.BytesIO()
    write_shard(
        stream,
        pa.array([1]),
        Ragged(token_ids.astype(ID_TYPE), np.array([0, len(token_ids)])),
    )
    return stream.getvalue()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.row(row).tolist() for row in range(len(texts))] == [
        encode_reference_ids(t) for t in texts
    ]


def test_encoding_is_correct_when_word_cache_overflows(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    monkeypatch.setattr(batches, "_from_this_task", {})
    for text in (prose(Random(seed), 200) for seed in range(4)):
        assert encoder.encode(pa.array([text])).values.tolist() == encode_reference_ids(
            text
        )


def test_other_tokenizer_type_falls_back_to_full_text_encoding(spark):
    word_bpe_encoder = TextEncoder.load(
        spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    text = "Two  Words, and more."
    expected = encode_reference_ids(text, tokenizer("word_bpe_49k.json")) + [END_ID]
    assert word_bpe_encoder.encode(pa.array([text, None])).values.tolist() == expected


@pytest.mark.parametrize("size", [1, 9, BLOCK_BITS, 2 * BLOCK_BITS + 5])
@pytest.mark.parametrize("vocabulary", [1, 256, 100_000])
def test_rank_and_select_match_numpy_reference(size, vocabulary):
    rng = np.random.default_rng(size)
    token_ids = rng.integers(vocabulary, size=size)
    shard = Shard(pa.BufferReader(serialize_shard(token_ids)))
    positions = np.append(rng.integers(size, size=50), [0, size - 1])

    assert np.array_equal(shard.documents().values, token_ids)
    assert np.array_equal(shard.access(positions), token_ids[positions])
    for token in (*token_ids[positions[-5:]], vocabulary + 1):
        assert np.array_equal(
            shard.occurrences(token), np.flatnonzero(token_ids == token)
        )
        assert shard.count(token) == np.sum(token_ids == token)
        assert shard.count(token, size // 3, size // 2) == np.sum(
            token_ids[size // 3 : size // 2] == token
        )


def test_shard_compresses_skewed_ids_and_detects_corruption():
    token_ids = np.random.default_rng(1).zipf(1.3, 200_000) % 50_000
    shard_bytes = bytearray(serialize_shard(token_ids))
    assert len(shard_bytes) < 0.75 * 2 * len(token_ids)
    # Flip one bit to simulate file corruption.
    shard_bytes[-100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard(pa.BufferReader(bytes(shard_bytes))).documents()
    with pytest.raises(ValueError, match="not a token shard"):
        Shard(pa.BufferReader(b"something else"))


def test_multi_shard_queries_match_flat_token_array(spark, encoder, tmp_path):
    rng = Random(2)
    rows = [
        (None, "no id"),
        (-5, None),
        (-4, ""),
        (-3, "twice"),
        (-3, "twice"),
        (-2, prose(rng, 40_000)),
    ]
    rows += [(doc_id, prose(rng, rng.randint(1, 80))) for doc_id in range(60)]
    shuffled_df = documents(spark, rng.sample(rows, len(rows)))
    store = TokenStore.write(
        shuffled_df, str(tmp_path / "a store"), encoder, shard_tokens=1500
    )

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert store.manifest.count() > 3
    assert [
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in stored_rows
    ] == [(doc_id, encode_reference_ids(text)) for doc_id, text in rows]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]

    flat_tokens = [
        (doc_id, offset, token)
        for doc_id, text in rows
        for offset, token in enumerate(encode_reference_ids(text))
    ]
    assert collect_sorted_rows(store.counts([END_ID, 50_001])) == [
        (END_ID, len(rows)),
        (50_001, 0),
    ]
    assert sorted(
        store.occurrences(END_ID).collect(), key=lambda row: row.position
    ) == [
        (doc_id, offset, position)
        for position, (doc_id, offset, token) in enumerate(flat_tokens)
        if token == END_ID
    ]
    valid_positions = [
        0,
        *sorted(rng.sample(range(len(flat_tokens)), 200)),
        len(flat_tokens) - 1,
    ]
    positions_df = make_dataframe(
        spark,
        "position long",
        *((position,) for position in [*valid_positions, -1, len(flat_tokens), None]),
    )
    assert collect_sorted_rows(store.tokens_at(positions_df)) == [
        (position, flat_tokens[position][2]) for position in valid_positions
    ]


def test_empty_input_produces_empty_store(spark, encoder, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), encoder)
        .documents()
        .count()
        == 0
    )
