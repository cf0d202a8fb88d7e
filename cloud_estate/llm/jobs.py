"""Jobs that run the corpus operators on a Parquet table at `source` and write to `output`.

Jobs never overwrite existing output. Any job that drops rows or bytes also records what it dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.llm import decontamination, extraction, language, packing, warc
from cloud_estate.llm.jaccard_join import (
    SIMILARITY_PERCENT,
    jaccard_components,
    deduplicate_by_component,
)
from cloud_estate.llm.licenses import scan_licenses
from cloud_estate.llm.range_join import MIN_COSINE, cosine_components
from cloud_estate.llm.sharding import HilbertShards
from cloud_estate.llm.tables import exclude_doc_ids
from cloud_estate.llm.token_store import TokenStore
from cloud_estate.llm.tokens import END_ID, TextEncoder
from cloud_estate.sources.tables import STRICT_READ, write_table


def archive_pages(spark: SparkSession, source: str, output: str) -> None:
    """Write pages (page_id, url, html) to WARC files, storing duplicates as revisit records."""
    warc.write_archives(_read_parquet(spark, source), output)


def salvage_pages(spark: SparkSession, source: str, output: str) -> None:
    """Recover a `pages` table from a directory of WARC files and record corrupt ranges in `gaps`.

    Payloads are decoded as UTF-8. A missing page id falls back to a hash of the record id, and html
    is null for a revisit whose original response is missing.
    """
    records = warc.quarantine_gaps(warc.scan_archives(spark, source), f"{output}/gaps")
    captures = warc.resolve_revisits(
        records.where("record_type IN ('response', 'revisit')")
    )
    pages = captures.select(
        F.coalesce("page_id", F.xxhash64("record_id")).alias("page_id"),
        "url",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
    )
    write_table(pages, f"{output}/pages")


def extract_texts(spark: SparkSession, source: str, output: str) -> None:
    """Extract documents (doc_id, text) from pages (page_id, html), preserving other columns."""
    pages = _read_parquet(spark, source)
    weights = extraction.fit_weights(extraction.label_by_markup(pages))
    texts = extraction.extract_main_text(pages, weights)
    write_table(texts.drop("doc_id").withColumnRenamed("page_id", "doc_id"), output)


def report_languages(
    spark: SparkSession, source: str, output: str, labelled: str, address: str = ""
) -> None:
    """Report each document's language using a model trained on `labelled` (doc_id, text, lang)."""
    model = language.fit_language_model(_read_parquet(spark, labelled))
    write_table(
        language.identify_languages(
            _read_parquet(spark, source), model, address=address
        ),
        output,
    )


def report_licenses(spark: SparkSession, source: str, output: str) -> None:
    """Report the license of each source file (doc_id, repo, path, text)."""
    write_table(scan_licenses(_read_parquet(spark, source)), output)


def deduplicate_documents(
    spark: SparkSession, source: str, output: str, percent: int = SIMILARITY_PERCENT
) -> None:
    """Write near-duplicate clusters to `groups` and the lowest-id row of each to `documents`."""
    docs = _read_parquet(spark, source)
    components = write_table(jaccard_components(docs, percent), f"{output}/groups")
    write_table(deduplicate_by_component(docs, components), f"{output}/documents")


def group_embeddings(
    spark: SparkSession, source: str, output: str, min_cosine: float = MIN_COSINE
) -> None:
    """Report the near-duplicate cluster of each vector (vec_id, embedding)."""
    write_table(cosine_components(_read_parquet(spark, source), min_cosine), output)


def decontaminate_documents(
    spark: SparkSession,
    source: str,
    output: str,
    benchmark: str,
    min_similarity: float = decontamination.MIN_SIMILARITY,
    radius: int = decontamination.HAMMING_RADIUS,
) -> None:
    """Write benchmark (item_id, text) matches to `leaks` and uncontaminated rows to `documents`."""
    docs = _read_parquet(spark, source)
    leaks = decontamination.find_leaks(
        docs, _read_parquet(spark, benchmark), min_similarity, radius
    )
    write_table(
        exclude_doc_ids(docs, write_table(leaks, f"{output}/leaks")),
        f"{output}/documents",
    )


def shard_documents(
    spark: SparkSession,
    source: str,
    output: str,
    dimensions: Sequence[str],
    shards: int,
) -> None:
    """Write the documents as Hilbert-clustered shards for data skipping on any of `dimensions`."""
    HilbertShards.write(_read_parquet(spark, source), output, dimensions, shards)


def pack_documents(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: str = "",
    end_id: int = END_ID,
    capacity: int = packing.SEQUENCE_CAPACITY,
) -> None:
    """Pack the documents into training sequences and write one row per sequence."""
    encoder = TextEncoder.load(spark, tokenizer, end_id)
    chunks = packing.chunk_documents(_read_parquet(spark, source), encoder, capacity)
    write_table(
        packing.assemble_sequences(packing.pack_pieces(chunks, capacity)), output
    )


def store_tokens(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: str = "",
    end_id: int = END_ID,
) -> None:
    """Write the documents as searchable token shards."""
    TokenStore.write(
        _read_parquet(spark, source), output, TextEncoder.load(spark, tokenizer, end_id)
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**STRICT_READ).parquet(path)
