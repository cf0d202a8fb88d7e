"""Detect benchmark items in training documents, including re-cased, truncated or edited copies.

A sliding window moves over each document with a stride of one word. A document is a candidate for
an item if the SimHash of one of its windows is within a Hamming radius of one of the item's window
fingerprints. The search finds every candidate, and each is then verified exactly against the words
of the full document.

An item's window size is chosen so that fragments shorter than the window cannot together reach the
required fraction of its shingle weight, and all of its windows are indexed. A copy that meets the
threshold therefore has a window at distance 0, however many words were inserted, replaced or
deleted. Only copies with overlapping fragments depend on the radius. Window sizes grow in 25% steps
so that a few sizes cover all items.

For a small benchmark, the index is broadcast. A larger benchmark stays distributed: each document
is joined to the items for which it could meet the threshold, and its task indexes only those items.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_offsets,
    span_indices,
)
from cloud_estate.llm.batches import Columns, map_batches, map_partitions
from cloud_estate.llm.simhash import HammingIndex, window_fingerprints
from cloud_estate.llm.tables import exclude_doc_ids
from cloud_estate.llm.words import SHINGLE_WORDS, Words, hash_shingles
from cloud_estate.operators.keyed import lookup, prevent_broadcast
from cloud_estate.settings import Threshold
from cloud_estate.sources.scratch import materialize

HAMMING_RADIUS = 7
MIN_SIMILARITY = 0.75

# A benchmark with more item text than this is joined to the corpus instead of being broadcast.
MAX_INDEXED_BYTES = Threshold("spark.cloud_estate.indexedItemBytes", 8 << 20)

_WINDOW_BATCH_SIZE = 1 << 14
_JOINED_FINGERPRINT_BATCH_SIZE = 1 << 14
# Tolerance for similarity bounds, since similarities are rounded to nine decimal places.
_EPSILON = 1e-9
_PASSAGE_SCHEMA = (
    "doc_id long, item string, first_word long, n_words int, held array<string>"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return (doc_id, item_id, similarity, first_word, n_words) for each item found in a document.

    `docs` has columns (doc_id, text) and `items` has (item_id, text). Words are case-insensitive
    runs of letters and digits. Similarity is the IDF-weighted fraction of the item's shingles that
    occur in the document. The shortest passage containing all matched shingles is reported, with
    ties going to the earliest. An item shorter than one shingle must match in full. Texts that are
    null or have no words never match, duplicate rows count once, and null ids are reported like any
    other id.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    keyed_items = items.select("item_id", "text", F.sha2("text", 256).alias("item"))
    texts = materialize(keyed_items.select("item", "text").dropna().distinct(), "items")
    weights = materialize(_shingle_weights(texts, width), "item-shingles")
    fingerprinted = _with_window_fingerprints(
        lookup(texts, weights, ["item"], "inner"), min_similarity, width
    )
    item_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = ceil(item_bytes / MAX_INDEXED_BYTES.get(docs.sparkSession))
    if n_blocks > 1:
        candidates = _find_candidates_by_join(
            docs, fingerprinted, n_blocks, min_similarity, radius
        )
    else:
        candidates = _find_candidates(
            docs, _ItemIndex(fingerprinted.toArrow(), min_similarity, radius)
        )

    passages = _with_exact_similarity(candidates, weights)
    matches = passages.where(F.col("similarity") >= min_similarity)
    leaks = lookup(matches, keyed_items.select("item", "item_id").distinct(), ["item"])
    sort_key = F.struct(-F.col("similarity"), "first_word", "n_words")
    best_match = F.min_by(
        F.struct("similarity", "first_word", "n_words"), sort_key
    ).alias("best")
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop rows whose doc_id is null or has a benchmark leak, preserving all columns."""
    return exclude_doc_ids(docs, find_leaks(docs, items))


def window_size(weights: Sequence[float], min_similarity: float, width: int) -> int:
    """Return the largest window size at which any copy meeting the threshold has an intact window.

    `weights` holds the normalized weight of each of the item's shingles, in text order.
    """
    size, n_words = width, len(weights) + width - 1
    while (next_size := size + max(1, size // 4)) <= n_words:
        if (
            _max_retained_weight(weights, next_size - 1, width)
            >= min_similarity - _EPSILON
        ):
            break
        size = next_size
    return size


def _max_retained_weight(weights: Sequence[float], max_words: int, width: int) -> float:
    """Return the maximum weight an item retains when split into fragments of up to `max_words`."""
    prefix_sums = [0.0, *accumulate(weights)]
    # `best[n]` is the optimum for the first n words; `bases[n]` is the base score of a fragment
    # starting at word n, to which the prefix sum at its end is added.
    best, bases = [0.0] * width, []
    for i in range(len(weights)):
        bases.append(best[i] - prefix_sums[i])
        best.append(
            max(best[-1], max(bases[width - max_words - 1 :]) + prefix_sums[i + 1])
        )
    return best[-1]


def _with_window_fingerprints(
    items: DataFrame, min_similarity: float, width: int
) -> DataFrame:
    """Compute each item's window size, fingerprints, shingle hashes and normalized weights.

    Items with no words are dropped.
    """

    def fingerprint_item(item, words, hashes):
        item_width = min(width, len(words))
        weights = {
            text: level["weight"]
            for level in item["levels"]
            for text in level["shingles"]
        }
        texts = (
            " ".join(words[i : i + item_width])
            for i in range(len(words) - item_width + 1)
        )
        normalized_weights = [weights[text] / item["total_weight"] for text in texts]
        size = window_size(normalized_weights, min_similarity, item_width)
        shingles, first_indices = np.unique(
            _hashed_shingles(hashes, item_width), return_index=True
        )
        return {
            "item": item["item"],
            "size": size,
            "prints": np.unique(next(window_fingerprints(hashes, [size]))[1]).view(
                np.int64
            ),
            "width": item_width,
            "shingles": shingles.view(np.int64),
            "shares": np.array(normalized_weights)[first_indices],
        }

    def fingerprint_partition(batches):
        for batch in batches:
            words = Words.without_punctuation(batch["text"])
            hashes = words.hashes()
            word_lists = words.lists(words.offsets[:-1], hashes.lengths).to_pylist()
            indexed_items = enumerate(batch.to_pylist())
            if rows := [
                fingerprint_item(item, word_lists[i], hashes.row(i))
                for i, item in indexed_items
                if word_lists[i]
            ]:
                yield {column: [row[column] for row in rows] for column in rows[0]}

    schema = (
        "item string, size long, prints array<long>, "
        "width long, shingles array<long>, shares array<double>"
    )
    return map_partitions(items, fingerprint_partition, schema)


class _ItemIndex:
    """Inverted index from fingerprints to items for each window size, plus each item's shingles."""

    def __init__(self, items: pa.Table, min_similarity: float, radius: int):
        self._keys = items["item"].combine_chunks()
        self._widths = items["width"].to_numpy()
        fingerprints, self._shingles, self._shares = (
            Ragged.from_lists(items[column].combine_chunks())
            for column in ("prints", "shingles", "shares")
        )
        self._min_similarity = min_similarity
        self._by_size = {}
        sizes, entry_offset = items["size"].to_numpy(), 0
        postings = [np.empty(0, np.int64)]
        counts = [np.empty(0, np.int64)]
        for size in np.unique(sizes).tolist():
            item_indices = np.flatnonzero(sizes == size)
            size_group = fingerprints.take(item_indices)
            distinct, frequencies = np.unique(size_group.values, return_counts=True)
            self._by_size[size] = (
                HammingIndex(distinct.view(np.uint64), radius),
                entry_offset,
            )
            postings.append(
                item_indices[size_group.row_numbers()[np.argsort(size_group.values)]]
            )
            counts.append(frequencies)
            entry_offset += len(distinct)
        self._owners = Ragged(
            np.concatenate(postings), lengths_to_offsets(np.concatenate(counts))
        )

    def passages(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the shingles each candidate shares with its item, and the passage covering them.

        Equal shingles have equal hashes, so candidates with too little hash overlap can be pruned.
        """
        words = Words.without_punctuation(docs["text"])
        hashes = words.hashes()
        for doc, items in self._near_items(hashes):
            for width in np.unique(self._widths[items]).tolist():
                shingles = _hashed_shingles(hashes.row(doc), width)
                for item, positions in self._shared(
                    shingles, items[self._widths[items] == width]
                ):
                    positions = _min_covering_window(
                        positions, shingles[positions].tolist()
                    )
                    matched = words.lists(
                        words.offsets[doc] + positions, np.full(len(positions), width)
                    )
                    yield {
                        "doc_id": docs["doc_id"].take([doc]),
                        "item": self._keys.take([item]),
                        "first_word": [positions[0]],
                        "n_words": [positions[-1] + width - positions[0]],
                        "held": [pc.binary_join(matched, " ").unique().to_pylist()],
                    }

    def _near_items(self, docs: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate document and the items it matches within the Hamming radius."""
        hits = [np.empty((0, 2), np.int64)]
        max_size = max(self._by_size, default=0)
        for start in range(0, len(docs.values), _WINDOW_BATCH_SIZE):
            hashes = docs.values[start : start + _WINDOW_BATCH_SIZE + max_size]
            for size, fingerprints in window_fingerprints(hashes, self._by_size):
                index, entry_offset = self._by_size[size]
                windows, entries = index.search(fingerprints[:_WINDOW_BATCH_SIZE])
                windows += start
                doc_indices = np.searchsorted(docs.offsets, windows, side="right") - 1
                pairs = np.column_stack([doc_indices, entry_offset + entries])
                hits.append(
                    np.unique(
                        pairs[windows + size <= docs.offsets[doc_indices + 1]], axis=0
                    )
                )
        doc_indices, entries = np.unique(np.concatenate(hits), axis=0).T
        bounds = run_offsets(doc_indices).tolist()
        for first, end in zip(bounds, bounds[1:]):
            yield doc_indices[first], np.unique(
                self._owners.take(entries[first:end]).values
            )

    def _shared(
        self, shingles: np.ndarray, items: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item whose weighted overlap meets the threshold, with its match positions."""
        order = np.argsort(shingles)
        sorted_shingles = shingles[order]
        item_shingles = self._shingles.take(items)
        starts = np.searchsorted(sorted_shingles, item_shingles.values.view(np.uint64))
        counts = (
            np.searchsorted(
                sorted_shingles, item_shingles.values.view(np.uint64), side="right"
            )
            - starts
        )
        overlap = np.add.reduceat(
            self._shares.take(items).values * (counts > 0), item_shingles.offsets[:-1]
        )
        for i in np.flatnonzero(overlap >= self._min_similarity - _EPSILON):
            item_slice = slice(*item_shingles.offsets[i : i + 2])
            yield items[i], np.sort(
                order[span_indices(starts[item_slice], counts[item_slice])]
            )


def _hashed_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    return hash_shingles(
        Ragged(word_hashes, np.array([0, len(word_hashes)])), width
    ).values


def _min_covering_window(positions: np.ndarray, values: Sequence[int]) -> np.ndarray:
    """Return the positions in the earliest shortest window that covers every distinct value."""
    n_distinct = len(set(values))
    window_counts = Counter()
    left, best = 0, positions
    for right, value in enumerate(values):
        window_counts[value] += 1
        while window_counts[values[left]] > 1:
            window_counts[values[left]] -= 1
            left += 1
        if (
            len(window_counts) == n_distinct
            and positions[right] - positions[left] < best[-1] - best[0]
        ):
            best = positions[left : right + 1]
    return best


def _find_candidates(docs: DataFrame, item_index: _ItemIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(item_index)

    def search_partition(batches):
        for batch in batches:
            yield from broadcast_index.value.passages(batch)

    return map_partitions(
        docs.select("doc_id", "text"), search_partition, _PASSAGE_SCHEMA
    )


def _find_candidates_by_join(
    docs: DataFrame, items: DataFrame, n_blocks: int, min_similarity: float, radius: int
) -> DataFrame:
    """Find the same candidates as `_find_candidates` in two corpus scans, for any number of items.

    Each document's items are split across `n_blocks` rows, as it may contain the whole benchmark.
    """

    def search_partition(batches):
        for batch in batches:
            offsets = lengths_to_offsets(batch["n_prints"].to_numpy())[:-1]
            bounds = run_offsets(offsets // _JOINED_FINGERPRINT_BATCH_SIZE).tolist()
            for chunk in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
                chunk_items = pa.Table.from_struct_array(chunk["items"].flatten())
                _, first_indices = np.unique(
                    chunk_items["item"].to_numpy(), return_index=True
                )
                yield from _ItemIndex(
                    chunk_items.take(first_indices), min_similarity, radius
                ).passages(chunk)

    items = materialize(items, "item-windows")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    shingles = _document_shingles(docs, items.agg(F.collect_set("width")).first()[0])
    prefix_matches = lookup(
        prevent_broadcast(shingles),
        _select_prefix_shingles(items, min_similarity),
        ["shingle"],
        "inner",
    )
    pairs = lookup(
        prefix_matches.select("content", "item").distinct(), items, ["item"], "inner"
    )
    item_blocks = pairs.groupBy(
        "content", F.pmod(F.xxhash64("item"), F.lit(n_blocks)).alias("block")
    ).agg(
        F.collect_list(F.struct(*items.columns)).alias("items"),
        F.sum(F.size("prints")).alias("n_prints"),
    )
    return map_partitions(
        lookup(docs, item_blocks, ["content"], "inner"),
        search_partition,
        _PASSAGE_SCHEMA,
    )


def _select_prefix_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """Select each item's highest-weight shingles until the rest sum to less than the threshold."""
    exploded = items.select("item", F.inline(F.arrays_zip("shingles", "shares")))
    exploded = exploded.toDF("item", "shingle", "share")
    cumulative_weight = F.sum("share").over(
        Window.partitionBy("item").orderBy("share", "shingle")
    )
    prefix = exploded.withColumn("reach", cumulative_weight).where(
        F.col("reach") >= min_similarity - _EPSILON
    )
    return prefix.select("item", "shingle")


def _document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    def shingle_partition(batches):
        for batch in batches:
            hashes = Words.without_punctuation(batch["text"]).hashes()
            for width in widths:
                shingles = hash_shingles(hashes, width)
                content_hashes = batch["content"].take(shingles.row_numbers())
                yield {
                    "content": content_hashes,
                    "shingle": shingles.values.view(np.int64),
                }

    return map_partitions(
        docs.select("content", "text"), shingle_partition, "content long, shingle long"
    )


def _with_exact_similarity(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the exact `similarity` between each candidate passage and its item."""

    def add_matched_weight(acc, level):
        return acc + level["weight"] * F.size(
            F.array_intersect("held", level["shingles"])
        )

    joined = lookup(candidates, weights, ["item"], "inner")
    matched_weight = F.aggregate("levels", F.lit(0.0), add_matched_weight)
    return joined.withColumn(
        "similarity", F.round(matched_weight / F.col("total_weight"), 9)
    )


def _shingle_weights(items: DataFrame, width: int) -> DataFrame:
    """Group each item's shingles into `levels` by IDF weight and compute their `total_weight`."""

    def tokenize_batch(batch):
        words = Words.without_punctuation(batch["text"])
        return {
            "item": batch["item"],
            "words": words.lists(words.offsets[:-1], np.diff(words.offsets)),
        }

    tokenized = map_batches(
        items.select("item", "text"), tokenize_batch, "item string, words array<string>"
    )
    shingles = tokenized.select(
        "item", F.explode(_shingles(F.col("words"), width)).alias("shingle")
    )
    idf = shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    weighted = lookup(shingles, idf, ["shingle"])
    levels = weighted.groupBy("item", "weight").agg(
        F.collect_list("shingle").alias("shingles")
    )
    return levels.groupBy("item").agg(
        F.collect_list(F.struct("weight", "shingles")).alias("levels"),
        F.sum(F.col("weight") * F.size("shingles")).alias("total_weight"),
    )


def _shingles(words: Column, width: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        )
    )
