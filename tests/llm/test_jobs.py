"""End-to-end tests of the CLI jobs on synthetic pages and documents."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cloud_estate.llm.cli import main
from tests.llm.support import mutate_text, prose, tokenizer


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def read_parquet_rows(path, *columns: str) -> list[tuple]:
    return sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def test_corrupt_crawl_produces_clean_documents_and_audit_tables(run, tmp_path):
    rng = Random(1)
    benchmark_text, texts = prose(rng, 40), [prose(rng, 200, "de") for _ in range(2)]
    texts += [
        texts[0],
        mutate_text(rng, texts[1], 2),
        f"{prose(rng, 100)} {benchmark_text}",
    ]
    html = [f"<nav><a>Home</a></nav><article><p>{text}</p></article>" for text in texts]
    pages = {"page_id": range(5), "url": ["https://a.example/"] * 5, "html": html}
    pq.write_table(pa.table(pages), tmp_path / "pages")
    pq.write_table(
        pa.table({"item_id": [7], "text": [benchmark_text]}), tmp_path / "items"
    )

    run("archive --source @pages --output @crawl/segments/first")
    [archive] = (tmp_path / "crawl/segments/first").iterdir()
    archive.write_bytes(b"noise" + archive.read_bytes())
    run("salvage --source @crawl --output @salvaged")
    run("extract --source @salvaged/pages --output @texts")
    run("deduplicate --source @texts --output @unique")
    run("decontaminate --source @unique/documents --benchmark @items --output @clean")

    assert read_parquet_rows(tmp_path / "salvaged/gaps", "offset", "length") == [(0, 5)]
    groups = read_parquet_rows(tmp_path / "unique/groups", "doc_id", "component_id")
    assert groups == list(enumerate([0, 1, 0, 1, 4]))
    assert read_parquet_rows(tmp_path / "clean/leaks", "doc_id", "item_id") == [(4, 7)]
    assert read_parquet_rows(tmp_path / "clean/documents", "doc_id", "text") == list(
        enumerate(texts[:2])
    )


def test_pack_store_tokens_and_shard_jobs_preserve_full_corpus(run, tmp_path):
    texts = [prose(Random(size), size) for size in (3, 10, 40, 100)]
    pq.write_table(pa.table({"doc_id": range(4), "text": texts}), tmp_path / "docs")
    n_tokens = sum(
        len(tokenizer().encode(text, add_special_tokens=False)) + 1 for text in texts
    )

    run("pack --source @docs --output @sequences --capacity 64")
    run("store-tokens --source @docs --output @tokens")
    run("shard --source @docs --output @shards --dimensions doc_id --shards 2")

    sequence_lengths = [
        len(ids) // 4 for (ids,) in read_parquet_rows(tmp_path / "sequences", "ids")
    ]
    assert (sum(sequence_lengths), max(sequence_lengths)) == (n_tokens, 64)
    assert (
        sum(
            size
            for (size,) in read_parquet_rows(tmp_path / "tokens/manifest", "tokens")
        )
        == n_tokens
    )
    assert read_parquet_rows(tmp_path / "shards/rows", "doc_id", "shard") == list(
        enumerate([0, 0, 1, 1])
    )


def test_report_jobs_label_every_row(run, tmp_path):
    notice = f"{prose(Random(1), 99)}\nReleased under the MIT License"
    data = {
        "doc_id": [0, 1],
        "text": [notice, prose(Random(1), 99, "de")],
        "lang": ["en", "de"],
        "repo": ["r", "r"],
        "path": ["LICENSE", "notes/a.txt"],
        "vec_id": [0, 1],
        "embedding": [[1.0, 0.0], [0.8, 0.6]],
    }
    pq.write_table(pa.table(data), tmp_path / "rows")

    run("languages --source @rows --labelled @rows --output @languages")
    run("licenses --source @rows --output @licenses")
    run("group-embeddings --source @rows --output @groups --min-cosine 0.7")

    assert read_parquet_rows(tmp_path / "languages", "doc_id", "language") == [
        (0, "en"),
        (1, "de"),
    ]
    assert read_parquet_rows(tmp_path / "licenses", "doc_id", "license") == [
        (0, "MIT"),
        (1, "MIT"),
    ]
    assert read_parquet_rows(tmp_path / "groups", "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
    ]
