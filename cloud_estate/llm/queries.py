"""Queries that run each operator on a full input table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.llm import extraction, language, packing, warc
from cloud_estate.llm.decontamination import find_leaks
from cloud_estate.llm.jaccard_join import jaccard_components
from cloud_estate.llm.range_join import cosine_components
from cloud_estate.llm.sharding import HilbertShards
from cloud_estate.llm.tables import read_table
from cloud_estate.llm.token_store import TokenStore
from cloud_estate.llm.tokens import TextEncoder
from cloud_estate.sources.scratch import create_scratch_folder

SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
ROW_OVERHEAD_BYTES = 16


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = packing.chunk_documents(
        read_table(spark, folder, "documents"), TextEncoder.load(spark)
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token shards, then read back and summarise each document."""
    docs = read_table(spark, folder, "documents")
    store = TokenStore.write(
        docs, create_scratch_folder(spark, "tokens"), TextEncoder.load(spark)
    )
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC files and list the records the corruption-tolerant reader finds."""
    output_dir = create_scratch_folder(spark, "crawl")
    warc.write_archives(read_table(spark, folder, "pages"), f"{output_dir}/archives")
    scanned = warc.scan_archives(spark, f"{output_dir}/archives").drop("payload")
    records = warc.resolve_revisits(warc.quarantine_gaps(scanned, f"{output_dir}/gaps"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, folder, "documents"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and page. Each row has a doc_id or a page_id.

    The text model is trained on the labelled documents. A document's source is used as its host.
    Pages also provide their URL suffix and declared language.
    """
    docs = read_table(spark, folder, "documents")
    pages = read_table(spark, folder, "pages")
    pages_with_lang = pages.withColumn("declared", language.declared_language("html"))
    articles = extraction.extract_main_text(pages_with_lang, extraction.TokenWeights())
    texts = docs.selectExpr("doc_id", "text", "source AS url").unionByName(
        articles, allowMissingColumns=True
    )
    model = language.fit_language_model(docs)
    return language.identify_languages(
        texts, model, ("doc_id", "page_id"), "url", "declared"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at a cosine threshold of 0.95."""
    return cosine_components(read_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with the location of the match."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards with equal row counts and return each document's location."""
    docs = read_table(spark, folder, "documents")
    shards = HilbertShards.write(
        docs, create_scratch_folder(spark, "shards"), SHARD_DIMENSIONS, SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shards.read().select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup labels it."""
    pages = read_table(spark, folder, "pages")
    weights = extraction.fit_weights(extraction.label_by_markup(pages))
    texts = extraction.extract_main_text(pages, weights)
    return texts.withColumn("n_chars", F.length("text").cast("long"))
