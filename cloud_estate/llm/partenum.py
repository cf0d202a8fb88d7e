"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Sets are grouped into bands of doubling size. A pair belongs to the band of its smaller set, where
a Jaccard threshold allows at most k differing features. The feature domain is split into n
partitions of three cells, with n > k / 2. Each two-cell subset of a partition yields one signature:
a hash of the set's features in those cells.

A partition with no differences matches on all three signatures, and one with a single difference
matches on one. Similar sets therefore share at least max(3n - 2k, 2n - k) signatures. This bound is
well above one, which allows each set to prune its empty and most frequent signatures.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from cloud_estate.llm.arrays import Ragged, splitmix64, lengths_to_offsets, span_indices

_CELLS = 3
_SUBSETS = list(combinations(range(_CELLS), _CELLS - 1))
_BAND_UPPER_BOUNDS = 32 << np.arange(32)


class Signatures(NamedTuple):
    """Signatures for a batch of sets, with one entry per (set, size band) pair.

    `hashes` holds each entry's signatures. A similar set shares at least `needed` of them.
    """

    sets: np.ndarray
    bands: np.ndarray
    needed: np.ndarray
    hashes: Ragged


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity of at least `percent`.

    The scheme is exact at any threshold, but loses selectivity below about 70 percent.
    """

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be 1 to 100 percent")

    def is_similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def signatures(self, sets: Ragged) -> Signatures:
        """Compute signatures for sets of well-mixed 64-bit features. Empty sets are skipped."""
        sizes = sets.lengths
        min_bands = np.searchsorted(_BAND_UPPER_BOUNDS, -(-sizes * self.percent // 100))
        num_bands = np.where(
            sizes > 0, np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_bands + 1, 0
        )
        rows = np.repeat(np.arange(len(sizes)), num_bands)
        bands = span_indices(min_bands, num_bands)

        band_max_diffs = self._most_differences(_BAND_UPPER_BOUNDS[bands])
        num_partitions = (0.6 * band_max_diffs + 3 * np.sqrt(band_max_diffs)).astype(
            np.int64
        ) + 1
        projections = _projections(sets.take(rows), num_partitions)
        salts = np.repeat(bands, num_partitions)[:, None] * len(_SUBSETS) + np.arange(
            len(_SUBSETS)
        )
        salted = (projections + salts.view(np.uint64)).ravel()
        non_empty = Ragged(
            salted, lengths_to_offsets(num_partitions * len(_SUBSETS))
        ).where(projections.ravel() != 0)

        max_diffs = self._most_differences(
            np.minimum(sizes[rows], _BAND_UPPER_BOUNDS[bands])
        )
        min_shared = np.maximum(
            3 * num_partitions - 2 * max_diffs, 2 * num_partitions - max_diffs
        )
        min_matches = min_shared - (3 * num_partitions - non_empty.lengths)
        # Add a placeholder signature for the rare sets that might share only empty signatures.
        is_sparse = min_matches < 1
        values = np.insert(
            non_empty.values, non_empty.offsets[1:][is_sparse], bands[is_sparse]
        )
        hashes = Ragged(
            splitmix64(values), lengths_to_offsets(non_empty.lengths + is_sparse)
        )
        return Signatures(rows, bands, np.maximum(min_matches, 1), hashes)

    def _most_differences(self, overlap: np.ndarray) -> np.ndarray:
        return overlap * (100 - self.percent) // self.percent


def _projections(sets: Ragged, num_partitions: np.ndarray) -> np.ndarray:
    """Sum each set's features by partition and cell subset."""
    num_cells = num_partitions * _CELLS
    cell_offsets = lengths_to_offsets(num_cells)
    high_bits = (sets.values >> 33).view(np.int64)
    cell_ids = (high_bits * np.repeat(num_cells, sets.lengths) >> 31) + np.repeat(
        cell_offsets[:-1], sets.lengths
    )
    sums = np.zeros(cell_offsets[-1], np.uint64)
    np.add.at(sums, cell_ids, sets.values)
    return np.column_stack(
        [sum(sums[cell::_CELLS] for cell in subset) for subset in _SUBSETS]
    )
