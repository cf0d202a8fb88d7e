"""Token shard file format: a compressed wavelet matrix that is queried in place.

Token ids are mapped to codes in descending order of frequency, which keeps the high bits nearly
constant. Bit plane 0 holds each code's most significant bit. The codes are then stably partitioned,
zeros first, and plane 1 holds their next bit in that order, and so on (Claude, Navarro and Ordonez,
"The wavelet matrix", 2015). Planes are split into independently compressed blocks, and a directory
stores the number of ones before each block, so a rank or select query reads only one block.

    header     magic, tokens, documents, distinct ids, planes, directory bytes
    directory  zstd-compressed int64: document ids, their null flags, document offsets, the id of
               each code, ones before each block of each plane, byte offset of each block
    blocks     65,536 bits each, zstd-compressed with a checksum, ordered by plane
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from cloud_estate.llm.arrays import Ragged, lengths_to_offsets, run_offsets
from cloud_estate.llm.tokens import ID_TYPE

BLOCK_BITS = 1 << 16

_MAGIC = b"WAVEMAT1"
_HEADER = struct.Struct("<8s5q")


def write_shard(stream, doc_ids: pa.Array, ids: Ragged) -> None:
    """Write tokenized documents to a binary stream. The shard must contain at least one token."""
    blocks = [
        slice(start, start + BLOCK_BITS)
        for start in range(0, len(ids.values), BLOCK_BITS)
    ]
    vocab_size = int(ids.values.max()) + 1
    counts = sum(
        np.bincount(ids.values[block], minlength=vocab_size) for block in blocks
    )
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(vocab_size, np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    codes = np.concatenate([id_to_code[ids.values[block]] for block in blocks])

    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    n_planes = max(1, (len(alphabet) - 1).bit_length())
    frames, ones_before = [], []
    for shift in reversed(range(n_planes)):
        zeros, ones = [], []
        for block in blocks:
            bits = codes[block] & (1 << shift) != 0
            frames.append(compress(np.packbits(bits)))
            zeros.append(codes[block].compress(~bits))
            ones.append(codes[block].compress(bits))
        ones_before.append(lengths_to_offsets([len(part) for part in ones]))
        codes = np.concatenate(zeros + ones)

    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    frame_offsets = lengths_to_offsets([len(frame) for frame in frames])
    tables = [
        doc_ids.fill_null(0),
        is_null,
        ids.offsets,
        alphabet,
        *ones_before,
        frame_offsets,
    ]
    directory = compress(np.concatenate(tables, dtype="<i8"))
    sizes = len(codes), len(doc_ids), len(alphabet), n_planes, len(directory)
    stream.write(b"".join([_HEADER.pack(_MAGIC, *sizes), directory, *frames]))


class Shard:
    """Reader for a token shard file. Positions are zero-based token indices."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(_HEADER.size, 0)
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("not a token shard")
        _, self.n_tokens, n_docs, alphabet_size, n_planes, directory_bytes = (
            _HEADER.unpack(header)
        )
        self._file = file
        self._data_start = _HEADER.size + directory_bytes
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._planes, self._blocks = range(n_planes), -(-self.n_tokens // BLOCK_BITS)

        directory = self._decompress(file.read_at(directory_bytes, _HEADER.size))
        sizes = [
            n_docs,
            n_docs,
            n_docs + 1,
            alphabet_size,
            n_planes * (self._blocks + 1),
        ]
        tables = np.split(np.frombuffer(directory, "<i8"), np.cumsum(sizes))
        (
            doc_ids,
            is_null,
            self.doc_offsets,
            alphabet,
            ones_before,
            self._frame_offsets,
        ) = tables
        self.doc_ids = pa.array(doc_ids, mask=is_null != 0)
        self._alphabet = alphabet.astype(ID_TYPE)
        self._ones_before = ones_before.reshape(n_planes, -1)
        self._zeros = self.n_tokens - self._ones_before[:, -1]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count occurrences of a token id from `start` (inclusive) to `end` (exclusive)."""
        lower, upper = self._descend(
            token_id, start, self.n_tokens if end is None else end
        )
        return upper - lower

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        positions = np.arange(*self._descend(token_id, 0, self.n_tokens))
        for plane, bit in reversed(self._path(token_id)):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def documents(self) -> Ragged:
        """Decode every document's token ids by reversing the partitioning, last plane first."""
        codes = np.zeros(self.n_tokens, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            partitioned, codes = codes, np.empty_like(codes)
            zeros, ones = np.split(partitioned, [self._zeros[plane]])
            ones |= 1 << shift
            for block, ones_before in enumerate(self._ones_before[plane, :-1]):
                bits = self._bits(plane, block)
                start = block * BLOCK_BITS
                one_indices = np.flatnonzero(bits)
                zero_indices = np.flatnonzero(~bits)
                codes[start:][one_indices] = ones[ones_before:][: len(one_indices)]
                codes[start:][zero_indices] = zeros[start - ones_before :][
                    : len(zero_indices)
                ]
        return Ragged(self._alphabet[codes], self.doc_offsets)

    def _path(self, token_id: int) -> list[tuple[int, int]]:
        """Return the (plane, bit) pairs of a token's code, or an empty list if it is absent."""
        codes = np.flatnonzero(self._alphabet == token_id).tolist()
        last_plane = self._planes[-1]
        return [
            (plane, code >> (last_plane - plane) & 1)
            for code in codes
            for plane in self._planes
        ]

    def _descend(self, token_id: int, start: int, end: int) -> list[int]:
        """Map a token's occurrences in `start:end` to their range in the final partition order."""
        path = self._path(token_id)
        bounds = np.array([start, end if path else start])
        for plane, bit in path:
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return bounds.tolist()

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        ranks = np.empty(len(positions), np.int64)
        for block, rows in _group_by_block(
            np.minimum(positions // BLOCK_BITS, self._blocks - 1)
        ):
            local_ranks = lengths_to_offsets(self._bits(plane, block))[
                positions[rows] - block * BLOCK_BITS
            ]
            ranks[rows] = self._ones_before[plane, block] + local_ranks
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based ranks."""
        ones_before = self._ones_before[plane, :-1]
        block_ranks = (
            ones_before if bit else np.arange(self._blocks) * BLOCK_BITS - ones_before
        )
        positions = np.empty(len(ranks), np.int64)
        for block, rows in _group_by_block(
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ):
            offsets = np.flatnonzero(self._bits(plane, block) == bit)[
                ranks[rows] - block_ranks[block]
            ]
            positions[rows] = block * BLOCK_BITS + offsets
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._frame_offsets[plane * self._blocks + block :][:2].tolist()
        packed = self._decompress(
            self._file.read_at(end - start, self._data_start + start)
        )
        n_bits = min(BLOCK_BITS, self.n_tokens - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=n_bits).view(bool)


def _group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(blocks, kind="stable")
    offsets = run_offsets(blocks[order])
    return (
        (int(blocks[order[start]]), order[start:end])
        for start, end in zip(offsets, offsets[1:])
    )
