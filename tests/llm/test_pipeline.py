from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cloud_estate.llm.tables import SCHEMAS
from cloud_estate.sources.scratch import materialize
from tests.llm.support import mutate_text, prose, with_conflicting_columns
from tests.support import make_arrow_table, make_dataframe, collect_sorted_rows

BENCHMARK_ITEM = prose(Random(0), 30)


@pytest.fixture
def folder(tmp_path) -> str:
    """Return an input directory with one benchmark item and an empty documents table."""
    for name, rows in {
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
        "documents": [],
    }.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    rng = Random(1)
    valid_cases = [(prose(rng, 200, lang), lang) for lang in ["en", "de", "fr"] * 6]
    valid_cases += [(prose(rng, 200), None), (prose(rng, 30_000), "en")]
    rejected_by_stage = {
        "language_id": [
            (None, None),
            ("", "en"),
            ("1234 5678", "en"),
            ("другой язык", None),
        ],
        "near_duplicates": [
            valid_cases[0],
            (mutate_text(rng, valid_cases[1][0], 2), "de"),
        ],
        "decontamination": [(f"{prose(rng, 100)}\n{BENCHMARK_ITEM}", "en")],
    }
    cases = valid_cases + [
        case for name in reversed(rejected_by_stage) for case in rejected_by_stage[name]
    ]
    rows = [
        (doc_id, text, lang, rng.choice(["a", "b", None]), None)
        for doc_id, (text, lang) in enumerate(cases)
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(
            spark, SCHEMAS["documents"], *rows, rows[2], (None, *rows[3][1:])
        )
    )

    expected_columns, expected_count = docs_df.columns, len(rows)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == expected_columns
        docs_df = materialize(stage(spark, docs_df, folder), name)
        expected_count -= len(rejected_by_stage.get(name, []))
        assert set(collect_sorted_rows(docs_df, "doc_id")) == {
            (doc_id,) for doc_id in range(expected_count)
        }
    assert docs_df.where("piece = 0").count() == len(valid_cases)


def test_empty_corpus_produces_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, crash_before_publishing, capsys
):
    rng = Random(2)
    texts = [prose(rng, 200) for _ in range(5)]
    texts += [texts[0], f"{prose(rng, 100)} {BENCHMARK_ITEM}", None]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], rows), tmp_path / "documents.parquet"
    )
    output_dir = str(tmp_path / "corpus")
    stages = corpus_pipeline.STAGES

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.write_stages(spark, folder, output_dir)
    completed_stage_stubs = [
        (name, lambda *_: pytest.fail("ran again")) for name, _ in stages[:2]
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stage_stubs + stages[2:])
    with crash_before_publishing():
        corpus_pipeline.write_stages(spark, folder, output_dir)
    corpus_pipeline.main(["--input", folder, "--output", output_dir])

    assert capsys.readouterr().out.splitlines()[:3] == [
        "language_id: 7 rows",
        "near_duplicates: 6 rows",
        "decontamination: 5 rows",
    ]
    first_chunks_df = spark.read.parquet(f"{output_dir}/packing").where("piece = 0")
    assert collect_sorted_rows(first_chunks_df, "doc_id") == [
        (doc_id,) for doc_id in range(5)
    ]
