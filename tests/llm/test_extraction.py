"""Tests for main text extraction. The inline pages are synthetic, some deliberately malformed."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cloud_estate.llm import queries
from cloud_estate.llm.extraction import (
    Feature,
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from cloud_estate.llm.markup import blocks, tokenize
from cloud_estate.llm.tables import read_table
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_weights(
        label_by_markup(read_table(spark, sample_dir, "pages").where("page_id % 2 = 0"))
    )


def extract_page_texts(spark, weights, *pages) -> list[str]:
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "page_id long, html string", *enumerate(pages))
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", F.lit(1)), weights)
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def get_article_text(page: str) -> str:
    parts = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[position] for position in find_max_subarray(scores)) == max(sums)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&#;!-", "<p", "</p>", "<script", "<!--", "<article>", "<a"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(parts):
    assert all(
        text == text.strip() != "" for _, _, text in blocks(tokenize("".join(parts)))
    )


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_extracts_article_and_removes_boilerplate(spark, weights, container):
    rng = Random(1)
    first = prose(rng, 60)
    second = prose(rng, 60)
    boilerplate = prose(rng, 150)
    page = f"""<!doctype html><html><head><title>Title</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header><p>{boilerplate}</header><div class="cookie-notice">{
            boilerplate
        }</div>
        <ul><li><a href="/a>b">Home</a><li><a href=/>About us</a></ul>
        <{container}><h1>Fish &amp;amp; chips&nbsp;&#233;</h1><p>{
            first
        } un<b>usual</b>\n <a href=x>link</a>.
        <div class="adSlot">{boilerplate}</div><script>var p = "</p>";</script><!-- <p>no</p> -->
        <P>{second}<br>1 < 2<p hidden>no<p>End.</p></{container}>
        <aside><p>{boilerplate}</p></aside><section id="comments"><article><p>{
            boilerplate
        }</p></article></section>
        <form><p>{boilerplate}</p></form><footer>{boilerplate}</footer>"""
    expected = f"Fish &amp; chips é\n{first} unusual link.\n{second}\n1 < 2\nEnd."
    assert extract_page_texts(spark, weights, page) == [expected]


def test_training_labels_determine_which_text_is_extracted(spark):
    rng = Random(2)
    text_pairs = [(prose(rng, 30), prose(rng, 60)) for _ in range(21)]
    pages = [
        f"<table><td>{td_text}</td></table><div></div><pre>{pre_text}</pre>"
        for td_text, pre_text in text_pairs
    ]
    for label_index in (0, 1):
        labelled_rows = [
            (page, pair[label_index]) for page, pair in zip(pages[1:], text_pairs[1:])
        ]
        invalid_rows = [(None, "text"), (pages[1], None), (pages[1], "not on the page")]
        fitted_weights = fit_weights(
            make_dataframe(
                spark, "html string, main_text string", *labelled_rows, *invalid_rows
            )
        )
        assert extract_page_texts(spark, fitted_weights, pages[0]) == [
            text_pairs[0][label_index]
        ]


def test_only_word_features_have_positive_scores(weights):
    features = [*weights.counts, Feature(True, "td", "link", "unmarked")]
    assert all((weights.score(feature) > 0) == feature.is_word for feature in features)


def test_handles_malformed_and_adversarial_pages_in_linear_time(spark):
    long_text = prose(Random(3), 100_000)
    cases = [
        (None, ""),
        ("", ""),
        ("no markup", "no markup"),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut off<script>never closed", "cut off"),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
        ("<a b='" * 50_000, ""),
        ("<!--" * 50_000, ""),
        (f"<p>&#{'9' * 5000};&#0000000065;", "�A"),
        (f"<article>{long_text}", long_text),
    ]
    assert extract_page_texts(spark, TokenWeights(), *(page for page, _ in cases)) == [
        text for _, text in cases
    ]


def test_empty_input_yields_default_weights_and_no_rows(spark):
    fitted_weights = fit_weights(
        label_by_markup(make_dataframe(spark, "page_id long, html string"))
    )
    assert (
        fitted_weights == TokenWeights()
        and extract_page_texts(spark, fitted_weights) == []
    )


def test_extracts_held_out_pages_without_semantic_markup(spark, sample_dir, weights):
    pages = [
        row.html
        for row in read_table(spark, sample_dir, "pages")
        .where("page_id % 2 = 1")
        .collect()
    ]
    non_semantic_pages = [
        re.sub(r'<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", page)
        for page in pages
    ]
    actual_lines = [
        set(text.split("\n"))
        for text in extract_page_texts(spark, weights, *non_semantic_pages)
    ]
    expected_lines = [set(get_article_text(page).split("\n")) for page in pages]
    matched_chars = sum(
        len(line)
        for actual, expected in zip(actual_lines, expected_lines)
        for line in actual & expected
    )
    assert matched_chars >= 0.99 * sum(
        len(line) for expected in expected_lines for line in expected
    )
    assert matched_chars >= 0.95 * sum(
        len(line) for actual in actual_lines for line in actual
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages = collect_sorted_rows(read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.main_texts(spark, sample_dir)) == expected
