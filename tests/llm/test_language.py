from random import Random

import pytest
from pyspark.sql import functions as F

from cloud_estate.llm import queries
from cloud_estate.llm.language import (
    declared_language,
    fit_language_model,
    identify_languages,
)
from cloud_estate.llm.tables import read_table
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_dataframe

# This word is equally frequent in every synthetic language, so it has no predictive value.
COMMON_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (
            doc_id,
            f"{prose(rng, 60, lang).encode()[:300].decode(errors='ignore')} {COMMON_WORD}",
            lang,
        )
        for doc_id, lang in enumerate(["de", "en", "fr"] * 40)
    ]
    rows += [(200, None, "en"), (201, "unlabelled", None)]
    return fit_language_model(
        make_dataframe(spark, "doc_id long, text string, lang string", *rows)
    )


def predict_languages(spark, model, rows) -> dict:
    docs_df = make_dataframe(
        spark, "doc_id long, text string, url string, declared string", *rows
    )
    predictions_df = identify_languages(
        with_conflicting_columns(docs_df), model, address="url", declared="declared"
    )
    assert predictions_df.count() == len(rows)
    return {
        row.doc_id: row.language if row.accepted else None
        for row in predictions_df.collect()
    }


def test_each_metadata_signal_resolves_ambiguous_text(spark, model):
    rng = Random(2)
    rows = [
        (100 + n, prose(rng, 50, "fr"), "https://www.one.example.com/a", None)
        for n in range(40)
    ]
    rows += [
        (200 + n, prose(rng, 50, "de"), "http://shop.two.co.test:80/", None)
        for n in range(40)
    ]
    rows += [(300 + n, prose(rng, 50, "en"), f"site{n}.org", None) for n in range(40)]
    cases = {
        1: (COMMON_WORD, None, None, None),
        2: (COMMON_WORD, None, "DE-ch", "de"),
        3: (COMMON_WORD, "https://new.example.fr/", None, "fr"),
        4: (COMMON_WORD, "HTTPS://www.one.example.com/b", None, "fr"),
        5: (COMMON_WORD, "https://blog.two.co.test/", None, "de"),
        6: (COMMON_WORD, "https://unseen.org/", None, "en"),
        7: (COMMON_WORD, "https://unseen.invalid/", "xx", None),
        8: (prose(rng, 50, "en"), "https://www.one.example.com/c", "fr", "en"),
    }
    predictions = predict_languages(
        spark, model, rows + [(doc_id, *case[:3]) for doc_id, case in cases.items()]
    )
    assert {doc_id: predictions[doc_id] for doc_id in cases} == {
        doc_id: case[3] for doc_id, case in cases.items()
    }


def test_unrecognised_text_is_rejected_regardless_of_declared_language(spark, model):
    texts = [None, "", "12345 !!! …", "совершенно другой язык", "qxzj vvkk bbpp jjqq"]
    rows = [
        (doc_id, text, "https://a.example.de/", "de")
        for doc_id, text in enumerate(texts)
    ]
    long_text = prose(Random(3), 100_000, "de")
    predictions = predict_languages(
        spark, model, [*rows, rows[0], (None, long_text, "::", "")]
    )
    assert predictions == dict.fromkeys(range(5)) | {None: "de"}


def test_empty_training_set_or_input_yields_no_accepted_predictions(spark, model):
    empty_model = fit_language_model(
        make_dataframe(spark, "doc_id long, text string, lang string")
    )
    assert predict_languages(spark, empty_model, [(1, "some text", "host", "en")]) == {
        1: None
    }
    assert predict_languages(spark, model, []) == {}


def test_declared_language_is_read_from_html_element(spark):
    markup = [
        "<HTML class=a LANG='pt-BR'>",
        "<html xml:lang=de>",
        "<html><p lang='fr'>",
        None,
    ]
    pages_df = make_dataframe(spark, "html string", *((html,) for html in markup))
    assert [row[0] for row in pages_df.select(declared_language("html")).collect()] == [
        "pt",
        "de",
        None,
        None,
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    is_training = F.xxhash64("text") % 2 == 0
    trained_model = fit_language_model(docs_df.where(is_training))
    predictions_df = identify_languages(
        docs_df.where(~is_training), trained_model, ("doc_id", "lang"), "source"
    )
    assert (
        predictions_df.selectExpr("avg(int(accepted AND language = lang))").first()[0]
        >= 0.99
    )


def test_predicted_page_language_matches_url_path(spark, sample_dir):
    predictions_df = queries.corpus_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "pages"), "page_id"
    )
    assert (
        predictions_df.selectExpr("avg(int(language = split(url, '/')[3]))").first()[0]
        >= 0.98
    )
