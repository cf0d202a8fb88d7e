"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cloud_estate.llm.arrays import Ragged, splitmix64, lengths_to_offsets, span_indices

SHINGLE_WORDS = 5

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Word i is `data[starts[i]:ends[i]]`, and text t has words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls._split(
            pc.ascii_lower(texts), lambda data: (data != 32) & ~_in_range(data, 9, 13)
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Case-fold the texts and extract runs of letters and digits."""
        return cls._split(
            fold_case(texts), lambda data: is_letter(data) | _in_range(data, 48, 57)
        )

    @classmethod
    def _split(
        cls, texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        # Padding separates adjacent texts and allows every word to be read in full chunks.
        data = Ragged.from_binary(padded(texts, " " * _CHUNK_BYTES))
        word_mask = is_word_byte(data.values)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(data.values, starts, ends, np.searchsorted(starts, data.offsets))

    def hashes(self) -> Ragged:
        """Return each text's word hashes, computed over the full length of each word."""
        chunk_view = np.ndarray(
            max(len(self.data) - _CHUNK_BYTES + 1, 0), "<u8", self.data, strides=1
        )

        def hash_chunks(starts, ends):
            remaining = ends - starts
            content = chunk_view[starts] & _CHUNK_MASKS.take(remaining, mode="clip")
            return splitmix64(content + remaining.view(np.uint64) * _MULTIPLIER)

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > _CHUNK_BYTES)
        n_tail_chunks = (
            self.ends[long_words] - self.starts[long_words] - 1
        ) // _CHUNK_BYTES
        word_indices = np.repeat(long_words, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + span_indices(1, n_tail_chunks) * _CHUNK_BYTES,
            self.ends[word_indices],
        )
        hashes[long_words] += Ragged(
            tail_hashes, lengths_to_offsets(n_tail_chunks)
        ).sums()
        return Ragged(hashes, self.offsets)

    def lists(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """Return spans of consecutive words as lists of strings."""
        indices = span_indices(start_indices, counts)
        lengths = self.ends[indices] - self.starts[indices]
        words = Ragged(
            self.data[span_indices(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )
        return Ragged(
            words.to_binary().cast(pa.string()), lengths_to_offsets(counts)
        ).to_lists()


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Return the shingle hashes for each row of word hashes.

    A row with fewer than `width` words produces one shingle, or none if it is empty.
    """
    counts = np.maximum(
        word_hashes.lengths - width + 1, np.minimum(word_hashes.lengths, 1)
    )
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded_hashes = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], width), 0
    )
    rolling_hashes = padded_hashes[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= _MULTIPLIER
        rolling_hashes += padded_hashes[step : step - width]
    starts = word_hashes.offsets[:-1] + width * np.arange(len(counts))
    return Ragged(
        splitmix64(rolling_hashes[span_indices(starts, counts)]),
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Ragged:
    """Return each text's distinct shingle hashes.

    A text with fewer than `width` words produces one shingle, or none if it has no words.
    """
    shingles = hash_shingles(Words.between_spaces(texts).hashes(), width)
    for text_index in range(len(texts)):
        shingles.row(text_index).sort()
    is_first_occurrence = np.ones(len(shingles.values), bool)
    is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)


def fold_case(texts: pa.Array) -> pa.Array:
    """Case-fold the texts so that a text and its uppercase form compare equal."""
    lower = pc.utf8_lower(texts)
    return pc.replace_substring(pc.replace_substring(lower, "ß", "ss"), "ς", "σ")


def padded(texts: pa.Array, padding: str) -> pa.Array:
    """Add `padding` to both sides of each text. Nulls are treated as empty."""
    return pc.binary_join_element_wise(
        padding, texts.cast(pa.string()).fill_null(""), padding, ""
    )


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters in lowercase UTF-8.

    All non-ASCII characters count as letters except Latin-1 symbols (lead byte C2), the punctuation
    and symbol blocks (E2) and CJK punctuation (E3 80).
    """
    letter_mask = _in_range(data, ord("a"), ord("z")) | (data >= 0x80)
    is_cjk_punctuation = (data[:-1] == 0xE3) & (data[1:] == 0x80)
    for is_lead_byte, size in (
        (data == 0xC2, 2),
        (data == 0xE2, 3),
        (is_cjk_punctuation, 3),
    ):
        letter_mask[np.flatnonzero(is_lead_byte)[:, None] + np.arange(size)] = False
    return letter_mask


def _in_range(data: np.ndarray, lower: int, upper: int) -> np.ndarray:
    return data - np.uint8(lower) <= upper - lower
