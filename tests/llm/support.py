"""Synthetic corpora and plain Python reference implementations for testing the operators."""

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_dataframe

# Column names that the operators use internally, which may collide with a caller's extra columns.
CONFLICTING_COLUMN_NAMES = """node component component_id content bucket tile owner n_shingles item words host
    scores language accepted length piece row rank start ids offset sequence_id file payload weight
    key term license cosine directory zone copies first_slot count value _range""".split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly wh sh".split(),
    "de": "sch ung keit ein ver ü ß tz ch au ge lich ö".split(),
    "fr": "eau é è ou ai oi eux que ment ç ier elle ê".split(),
}


def prose(rng: Random, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words that resemble the given language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def mutate_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = prose(rng, 1) + "x"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding extra columns with conflicting names."""
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", *rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def tokenizer(file_name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / file_name))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def fetch_sql_rows(input_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(sql).fetchall())
