"""Candidate generation from PartEnum signatures: every similar document pair shares a bucket.

There is about one signature per word in the corpus, and nearly all are unique. They are therefore
shuffled once, packed into arrays by hash range, and only shared signatures are expanded into rows.

An `owner` is a 64-bit id for one distinct shingle set in one size band. Duplicate documents have
the same owners, so they are deduplicated here at no extra cost.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.llm.arrays import Ragged, splitmix64, run_offsets
from cloud_estate.llm.batches import Columns, map_batches, map_groups, map_partitions
from cloud_estate.llm.partenum import PartEnum, Signatures
from cloud_estate.llm.words import shingle_sets
from cloud_estate.operators.keyed import lookup, prevent_broadcast
from cloud_estate.sources.scratch import materialize

_SIGNATURES_PER_RANGE = 1 << 20
_PACKED_TEXT_BYTES = 1 << 21
# A signature is hot if at least this many sets in a batch have it. Its owners skip its hash range.
_HOT_SIGNATURE_THRESHOLD = 4
_HOT_SIGNATURE_MARKER = 0
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def compute_set_signatures(docs: DataFrame, scheme: PartEnum, width: int) -> DataFrame:
    """Return doc_id, n_shingles, `content` (a 128-bit set digest) and `entries` per document."""

    def summarise_batch(batch):
        sets = shingle_sets(batch["text"], width)
        signatures = scheme.signatures(sets)
        digests = np.column_stack(
            [sets.sums(), Ragged(splitmix64(sets.values), sets.offsets).sums()]
        )
        fields = [
            _owners(sets, signatures),
            signatures.needed,
            signatures.hashes.lengths,
        ]
        entries = pa.StructArray.from_arrays(fields, ["owner", "needed", "signatures"])
        rows = np.arange(batch.num_rows + 1)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "content": Ragged(digests.ravel(), 2 * rows).to_binary(),
            "entries": Ragged(
                entries, np.searchsorted(signatures.sets, rows)
            ).to_lists(),
        }

    entry_type = "struct<owner: long, needed: long, signatures: long>"
    schema = (
        f"doc_id long, n_shingles long, content binary, entries array<{entry_type}>"
    )
    return map_batches(docs.select("doc_id", "text"), summarise_batch, schema)


def candidate_buckets(
    docs: DataFrame, sets: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return (node, n_shingles, bucket) rows such that any two similar `sets` share a bucket.

    `sets` has one row (node, n_shingles, entries) per distinct set. Prefix filtering drops each
    set's `needed - 1` most frequent signatures. The rarest signature shared by a similar pair is
    retained on both sides, whereas sets that share only boilerplate end up in no bucket.
    """
    entries = sets.select("node", "n_shingles", F.inline("entries"))
    num_ranges = (
        entries.agg(F.sum("signatures")).first()[0] or 0
    ) // _SIGNATURES_PER_RANGE + 1

    def pack_partition(batches):
        for batch in batches:
            yield from _pack_signatures(
                shingle_sets(batch["text"], width), scheme, num_ranges
            )

    schema = (
        "route long, owners array<long>, signatures array<int>, crowded array<long>"
    )
    packed = map_partitions(
        docs.select("text"), pack_partition, schema, _PACKED_TEXT_BYTES
    )
    matches = map_groups(
        packed, "route", _shared, "owner long, bucket long, signatures long"
    )
    shared_count = F.greatest(F.sum("signatures"), F.lit(1)).alias("shared")
    memberships = materialize(
        matches.groupBy("owner", "bucket").agg(shared_count), "shared-signatures"
    )

    with_bucket_size = lookup(
        memberships,
        memberships.groupBy("bucket").agg(F.count("*").alias("members")),
        ["bucket"],
    )
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("members"), "bucket")
    ranked = with_bucket_size.withColumn(
        "as_common", F.sum("shared").over(frequency_window)
    )
    candidates = ranked.join(prevent_broadcast(entries), "owner").where(
        "as_common >= needed"
    )
    return candidates.select("node", "n_shingles", "bucket")


def _owners(sets: Ragged, signatures: Signatures) -> np.ndarray:
    return splitmix64(
        sets.sums()[signatures.sets] + signatures.bands.view(np.uint64)
    ).view(np.int64)


def _pack_signatures(sets: Ragged, scheme: PartEnum, num_ranges: int) -> list[Columns]:
    """Pack signatures into one row per hash range, plus a negative-route row for any hot ones."""
    digests, unique_indices = np.unique(sets.sums(), return_index=True)
    sets = sets.take(unique_indices)
    signatures = scheme.signatures(sets)
    owners = np.repeat(_owners(sets, signatures), signatures.hashes.lengths)
    # The upper 32 bits become the range id, so only the lower 32 bits need to be shuffled.
    hashes = signatures.hashes.values
    codes = (
        (hashes >> 32) * np.uint64(num_ranges) & ~_LOW_32_BITS_MASK
        | hashes & _LOW_32_BITS_MASK
    ).view(np.int64)

    sorted_codes = np.sort(codes)
    hot_codes = np.unique(
        sorted_codes[_HOT_SIGNATURE_THRESHOLD - 1 :][
            sorted_codes[_HOT_SIGNATURE_THRESHOLD - 1 :]
            == sorted_codes[: 1 - _HOT_SIGNATURE_THRESHOLD]
        ]
    )
    is_hot = pc.is_in(codes, pa.array(hot_codes)).to_numpy(zero_copy_only=False)
    hot_row = {
        "route": [-1 - int(digests.sum()) % num_ranges],
        "owners": [owners[is_hot]],
        "signatures": [None],
        "crowded": [codes[is_hot]],
    }

    codes = np.append(codes[~is_hot], hot_codes)
    owners = np.append(owners[~is_hot], np.full(len(hot_codes), _HOT_SIGNATURE_MARKER))
    order = np.argsort(
        (codes >> 32).astype(np.min_scalar_type(num_ranges)), kind="stable"
    )
    codes, owners = codes[order], owners[order]
    offsets = run_offsets(codes >> 32)
    range_rows = {
        "route": codes[offsets[:-1]] >> 32,
        "owners": Ragged(owners, offsets).to_lists(),
        "signatures": Ragged(codes.astype(np.int32), offsets).to_lists(),
        "crowded": [None] * (len(offsets) - 1),
    }
    return [range_rows, hot_row] if len(hot_codes) else [range_rows]


def _shared(packed: pa.RecordBatch) -> Columns:
    """Return the owners and buckets of the shared signatures in one hash range.

    Signatures with the same owners form one bucket, so two near-duplicates produce a row or two
    rather than hundreds. Each hot signature gets its own bucket. It may be emitted more than once,
    so it is emitted with a count of 0 and counted as 1 downstream.
    """
    route = packed["route"][0].as_py()
    owners = packed["owners"].flatten()
    if route < 0:
        zero_counts = np.zeros(len(owners), np.int64)
        return {
            "owner": owners,
            "bucket": packed["crowded"].flatten(),
            "signatures": zero_counts,
        }

    encoded_owners = owners.dictionary_encode()
    low_bits = packed["signatures"].flatten().to_numpy().astype(np.int64)
    pairs = np.sort(low_bits << 32 | encoded_owners.indices.to_numpy())
    pairs = pairs[run_offsets(pairs)[:-1]]
    groups = Ragged(pairs, run_offsets(pairs >> 32))
    groups = groups.take(np.flatnonzero(groups.lengths > 1))

    members = Ragged(
        encoded_owners.dictionary.to_numpy()[groups.values & 0xFFFFFFFF], groups.offsets
    )
    is_marker = members.values == _HOT_SIGNATURE_MARKER
    is_hot = Ragged(is_marker, members.offsets).sums() > 0
    codes = route << 32 | groups.values[groups.offsets[:-1]] >> 32 & 0xFFFFFFFF
    buckets = np.where(is_hot, codes, members.sums().view(np.int64))

    group_ids = members.row_numbers()[~is_marker]
    rows = {
        "owner": members.values[~is_marker],
        "bucket": buckets[group_ids],
        "own": ~is_hot[group_ids],
    }
    counts = (
        pa.table(rows)
        .group_by(["owner", "bucket"], use_threads=False)
        .aggregate([("own", "sum")])
    )
    column_mapping = {"owner": "owner", "bucket": "bucket", "signatures": "own_sum"}
    return {
        name: counts[column].combine_chunks() for name, column in column_mapping.items()
    }
