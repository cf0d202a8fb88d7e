"""SimHash fingerprints of sliding word windows, with exact Hamming distance search."""

from collections.abc import Iterator, Sequence

import numpy as np

from cloud_estate.llm.arrays import Ragged, lengths_to_offsets

_BITS = 64
_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << _BITS // _BLOCKS, dtype=np.uint16)
_CANDIDATE_BATCH_SIZE = 1 << 20


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (size, sliding-window fingerprints) for each window size that fits the input.

    A bit is set if it is set in a majority of the window's word hashes (Charikar, 2002). The 64
    counters are packed into a few integers, and one prefix sum is reused for all window sizes.
    """
    if not (window_sizes := [size for size in window_sizes if size <= len(hashes)]):
        return
    counter_dtype = np.min_scalar_type(max(window_sizes))
    bits = np.unpackbits(hashes.view(np.uint8)).astype(counter_dtype, copy=False)
    packed_counters = bits.reshape(-1, _BITS).view(np.uint64)
    prefix_sums = np.zeros(
        (len(packed_counters) + 1, packed_counters.shape[1]), np.uint64
    )
    np.cumsum(packed_counters, axis=0, out=prefix_sums[1:])
    for size in window_sizes:
        counts = (prefix_sums[size:] - prefix_sums[:-size]).view(counter_dtype)
        yield size, np.packbits(counts > size // 2).view(np.uint64)


class HammingIndex:
    """Hamming distance index using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within `radius` differ by at most `radius // 4` bits in one of their four
    blocks. Each block's table indexes a fingerprint under every value within that distance of its
    block value, so four lookups find every fingerprint within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // _BLOCKS]
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            counts = np.bincount(keys, minlength=len(_BLOCK_VALUES))
            self._tables.append(
                (
                    counts > 0,
                    Ragged(entries, lengths_to_offsets(counts).astype(np.int32)),
                )
            )
        max_bucket_size = max(table.lengths.max() for _, table in self._tables)
        self._queries_at_once = max(
            1, _CANDIDATE_BATCH_SIZE // max(int(max_bucket_size), 1)
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, fingerprint) indices of all distinct pairs within the radius."""
        stride = max(len(self._fingerprints), 1)
        pairs = [np.empty(0, np.int64)]
        for start in range(0, len(queries), self._queries_at_once):
            batch = queries[start : start + self._queries_at_once]
            for block, (has_entries, table) in zip(_blocks(batch), self._tables):
                query_idx = np.flatnonzero(has_entries.take(block))
                candidates = table.take(block[query_idx].astype(np.intp))
                query_idx = np.repeat(query_idx, candidates.lengths)
                distances = np.bitwise_count(
                    batch[query_idx] ^ self._fingerprints[candidates.values]
                )
                is_match = distances <= self._radius
                pairs.append(
                    (start + query_idx[is_match]) * stride + candidates.values[is_match]
                )
        return np.divmod(np.unique(np.concatenate(pairs)), stride)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
