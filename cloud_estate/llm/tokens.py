"""Tokenize text. In tables, token ids are stored as binary (little-endian uint32)."""

import os
from dataclasses import dataclass
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from cloud_estate.llm.arrays import Ragged, lengths_to_offsets
from cloud_estate.llm.batches import get_worker_cached

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# These limits keep each worker's word cache to about 100 MB.
_REMEMBERED_WORDS = 690_000
_MAX_CACHED_IDS = 1 << 22
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    end_id: int
    batch_bytes: int = 1 << 22

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> "TextEncoder":
        """Load and broadcast a `tokenizers` file, by default from the TOKENIZER_DIR directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        )
        return cls(
            spark.sparkContext.broadcast(file.read_text(encoding="utf-8")), end_id
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Tokenize each text without truncation and append `end_id`. Nulls are treated as empty."""
        ids = get_worker_cached(_load_worker_tokenizer, self.definition.value).encode(
            texts
        )
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1))


class _TextTokenizer:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        rows = [
            np.array(
                self.tokenizer.encode(text or "", add_special_tokens=False).ids, ID_TYPE
            )
            for text in texts.to_pylist()
        ]
        return Ragged(
            np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
        )


class _CachedWordTokenizer(_TextTokenizer):
    """Caches token ids per word to match `_TextTokenizer` output several times faster."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.rows: dict[str, int] = {}
        self.ids = Ragged(np.empty(0, ID_TYPE), np.zeros(1, np.int64))
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Ragged:
        data = Ragged.from_binary(texts)
        boundaries = _find_safe_token_boundaries(data)
        dict_array = Ragged(data.values, boundaries).to_binary().dictionary_encode()
        words = dict_array.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        is_new, cache_size = rows < 0, len(self.rows)
        new_words = words[is_new].tolist()
        rows[is_new] = np.arange(cache_size, cache_size + len(new_words))
        table = self._extended(
            new_words, Ragged.from_binary(dict_array.dictionary).lengths[is_new]
        )
        ids = table.take(rows).take(dict_array.indices.to_numpy())

        new_size = min(
            np.searchsorted(table.offsets, _MAX_CACHED_IDS) - 1, _REMEMBERED_WORDS
        )
        if new_size > cache_size:
            self.rows.update(zip(new_words, range(cache_size, new_size)))
            self.ids = Ragged(
                table.values[: table.offsets[new_size]], table.offsets[: new_size + 1]
            )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def _extended(self, words: list[str], word_bytes: np.ndarray) -> Ragged:
        """Return the token ids of the cached words, followed by those of `words`."""
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            [encoded] = self.tokenizer.encode_batch_fast(
                [words[start : start + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoded.ids
        ids = np.array(ids, ID_TYPE)
        ends = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), np.cumsum(word_bytes)
        )
        offsets = np.append(self.ids.offsets, len(self.ids.values) + ends)
        return Ragged(np.append(self.ids.values, ids), offsets)


def _load_worker_tokenizer(definition: str) -> _TextTokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachedWordTokenizer(tokenizer)
        if _respects_word_boundaries(tokenizer)
        else _TextTokenizer(tokenizer)
    )


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether `_find_safe_token_boundaries` is valid for this tokenizer."""

    def is_safe_added_token(token):
        boundaries = _find_safe_token_boundaries(
            Ragged.from_binary(pa.array([token.content]))
        )
        is_context_sensitive = token.lstrip or token.rstrip or token.single_word
        return (
            len(boundaries) == 2
            and token.content.isascii()
            and not is_context_sensitive
        )

    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, ByteLevel.alphabet())
        and all(map(is_safe_added_token, tokenizer.get_added_tokens_decoder().values()))
    )


def _find_safe_token_boundaries(texts: Ragged) -> np.ndarray:
    """Return byte offsets that no byte-level BPE token can span, regardless of vocabulary.

    These are text boundaries, the start of whitespace, and a period or comma after a letter.
    """
    data = texts.values
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two bytes long) or E1 to E3 (three bytes).
    may_end_space = data <= 0x20
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= data[:-2] - np.uint8(0xE1) <= 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    next_byte = data[1:]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    ) & ~may_end_space[:-1]
    is_boundary[1:-1] |= (
        (next_byte == ord(".")) | (next_byte == ord(","))
    ) & is_letter[:-1]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
