from collections import Counter
from math import ceil, log1p
from random import Random

import numpy as np
import pytest

from cloud_estate.llm import queries
from cloud_estate.llm.decontamination import MAX_INDEXED_BYTES, find_leaks
from cloud_estate.llm.simhash import HammingIndex, window_fingerprints
from cloud_estate.session import configured
from tests.llm.support import (
    documents,
    mutate_text,
    prose,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows


def benchmark(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "item_id long, text string", *rows)
    )


@pytest.mark.parametrize("sizes", [[1, 2, 15, 255], [7, 256, 300, 900]])
def test_window_fingerprints_match_bitwise_majority(sizes):
    hashes = np.random.default_rng(1).integers(2**64, size=700, dtype=np.uint64)
    hashes[100:500] = 2**64 - 1
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    actual = dict(window_fingerprints(hashes, sizes))
    assert list(actual) == [size for size in sizes if size <= 700]
    for size, fingerprints in actual.items():
        majority = [
            2 * bits[i : i + size].sum(axis=0) > size for i in range(701 - size)
        ]
        assert np.array_equal(fingerprints, np.packbits(majority).view(np.uint64))


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = Random(radius)
    indexed_hashes = [rng.getrandbits(64) for _ in range(200)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 13)))
        for _ in range(5000)
    )
    query_hashes = np.array(
        [rng.choice(indexed_hashes) ^ mask for mask in flip_masks], np.uint64
    )
    indexed_hashes = np.array(indexed_hashes, np.uint64)
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert np.array_equal(
        HammingIndex(indexed_hashes, radius).search(query_hashes), expected
    )


@pytest.mark.parametrize("indexed_bytes", [1 << 20, 6_000])
def test_detects_items_at_any_offset_and_ignores_clean_documents(spark, indexed_bytes):
    rng = Random(1)
    items = [prose(rng, size) for size in (3, 8, 13, 14, 15, 29, 41, 59, 120, 300, 700)]
    rows, expected = [], []
    for item_id, item in enumerate(items):
        for prefix_len, suffix_len in ((0, 0), (0, 30), (30, 0), (16_380, 5)):
            formatted_item = item.upper().replace(" ", ",\n") if prefix_len else item
            rows.append(
                (
                    len(rows),
                    f"{prose(rng, prefix_len)} {formatted_item}!! {prose(rng, suffix_len)}",
                )
            )
            expected.append((rows[-1][0], item_id, 1.0, prefix_len, len(item.split())))
    words = items[7].split()
    rows += [
        (100, " ".join(words[:30])),
        (101, " ".join(words[30:])),
        (102, " ".join(reversed(words))),
    ]
    rows += [(103, None), (104, ""), rows[0]]
    item_rows = [*enumerate(items), (0, items[0]), (50, None), (51, "?!")]
    with configured(spark, {MAX_INDEXED_BYTES.key: str(indexed_bytes)}):
        assert (
            collect_sorted_rows(
                find_leaks(documents(spark, rows), benchmark(spark, item_rows))
            )
            == expected
        )


def test_detects_nearly_all_items_with_one_changed_word(spark):
    rng = Random(2)
    items = [prose(rng, rng.randint(25, 80)) for _ in range(200)]
    texts = [
        f"{prose(rng, 40)} {mutate_text(rng, item, 1)} {prose(rng, 40)}"
        for item in items
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    ).collect()
    assert all(
        row.doc_id == row.item_id and 0.75 <= row.similarity < 1 for row in leaks
    )
    assert len(leaks) >= 190


@pytest.mark.parametrize("min_similarity", [0.5, 0.75])
def test_detects_excerpts_at_threshold_but_not_below(spark, min_similarity):
    rng = Random(4)
    items = [prose(rng, size) for size in range(6, 130)]
    rows = []
    for item_id, item in enumerate(items):
        words = item.split()
        min_words = ceil(min_similarity * (len(words) - 4)) + 4
        start = rng.randint(0, len(words) - min_words)
        for doc_id, size in ((item_id, min_words), (1000 + item_id, min_words - 1)):
            prefix, suffix = (prose(rng, rng.choice([0, 40]), "de") for _ in range(2))
            rows.append(
                (doc_id, " ".join([prefix, *words[start : start + size], suffix]))
            )
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, enumerate(items)), min_similarity
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (n, n) for n in range(len(items))
    ]


def find_contamination_brute_force(texts, items):
    def get_shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def sum_idf(shingles):
        return sum(log1p(len(items) / item_frequency[shingle]) for shingle in shingles)

    item_shingle_sets = list(map(get_shingles, items))
    item_frequency = Counter(
        shingle for item_set in item_shingle_sets for shingle in item_set
    )
    return {
        (doc_id, item_id): similarity
        for doc_id, doc_set in enumerate(map(get_shingles, texts))
        for item_id, item_set in enumerate(item_shingle_sets)
        if doc_set & item_set
        and (similarity := round(sum_idf(doc_set & item_set) / sum_idf(item_set), 9))
        >= 0.75
    }


def assert_matches_brute_force(spark, texts, items):
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks_df.collect()}
    expected = find_contamination_brute_force(texts, items)
    assert len(actual) == len(expected) > 50
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("places", "length"), [(1, 1), (1, 5), (1, 8), (1, 500), (3, 3)]
)
def test_detects_items_meeting_threshold_despite_inserted_words(spark, places, length):
    rng = Random(5)
    items = [prose(rng, rng.randint(25, 80)) for _ in range(200)]
    texts = []
    for item in items:
        words = item.split()
        for _ in range(places):
            words.insert(rng.randrange(1, len(words)), prose(rng, length, "de"))
        texts.append(" ".join([prose(rng, 40), *words, prose(rng, 40)]))
    assert_matches_brute_force(spark, texts, items)


def test_reports_shortest_span_covering_all_shared_shingles(spark):
    first, second = (" ".join(f"{letter}{n}" for n in range(20)) for letter in "ab")
    split_item = f"{first} {'aside ' * 30} {second}"
    item = f"{first} {second}"
    docs = documents(
        spark, [(1, f"x {split_item} x"), (2, f"{split_item} {item} {item}")]
    )
    leaks_df = find_leaks(docs, benchmark(spark, [(1, item)]))
    assert collect_sorted_rows(leaks_df, "doc_id", "first_word", "n_words") == [
        (1, 1, 70),
        (2, 70, 40),
    ]


@pytest.mark.parametrize("prompt_words", [20, 40])
def test_detects_questions_without_shared_prompt(spark, prompt_words):
    rng = Random(6)
    prompt = prose(rng, prompt_words)
    questions = [prose(rng, rng.randint(15, 60)) for _ in range(200)]
    texts = [
        f"{prose(rng, 40, 'de')} {question} {prose(rng, 40, 'de')}"
        for question in questions
    ]
    assert_matches_brute_force(
        spark, texts, [f"{prompt} {question}" for question in questions]
    )


@pytest.mark.parametrize("min_similarity", [0.5, 0.75, 1.0])
def test_large_benchmark_yields_same_leaks_in_two_scans_without_collect(
    spark, monkeypatch, min_similarity
):
    rng = Random(7)
    prompt = prose(rng, 20)
    questions = [prose(rng, size) for size in range(1, 120)]
    items = [
        f"{prompt} {question}" if n % 3 == 2 else question
        for n, question in enumerate(questions)
    ]
    texts = [*questions, prompt, None, ""]
    for item in items:
        words = item.split()
        words.insert(rng.randrange(len(words)), prose(rng, 5, "de"))
        texts += [" ".join(words), " ".join(words[len(words) // 5 :])]
    docs = documents(spark, [*enumerate(texts), (None, items[30]), (0, items[31])])
    benchmark_df = benchmark(spark, enumerate(items))
    expected = Counter(find_leaks(docs, benchmark_df, min_similarity).collect())

    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = docs.mapInArrow(count_rows, docs.schema)
    monkeypatch.setattr(
        type(docs), "toArrow", lambda _: pytest.fail("the items were collected")
    )
    with configured(spark, {MAX_INDEXED_BYTES.key: "5000"}):
        actual = Counter(
            find_leaks(instrumented_df, benchmark_df, min_similarity).collect()
        )
    assert actual == expected and len(actual) > 50
    assert rows_read.value <= 2 * docs.count()


def test_downweights_text_shared_by_many_items(spark):
    rng = Random(3)
    template = prose(rng, 40)
    items = [f"{template} {prose(rng, 4)}" for _ in range(50)]
    docs = documents(spark, [(1, f"{template} {prose(rng, 4)}"), (None, items[7])])
    assert collect_sorted_rows(
        find_leaks(docs, benchmark(spark, enumerate(items))), "doc_id", "item_id"
    ) == [(None, 7)]


def test_returns_no_leaks_when_either_input_is_empty(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "some text")])).count()
        == 0
    )
    assert (
        find_leaks(documents(spark, [(1, "some text")]), benchmark(spark, [])).count()
        == 0
    )


def test_sample_corpus_leaks_equal_verbatim_matches(spark, sample_dir):
    items = fetch_sql_rows(
        sample_dir, "benchmark", "SELECT item_id, lower(text) FROM benchmark"
    )
    docs = fetch_sql_rows(
        sample_dir, "documents", "SELECT doc_id, lower(text) FROM documents"
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
        )
        == expected
    )
