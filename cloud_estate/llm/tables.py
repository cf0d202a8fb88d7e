"""Corpus table schemas, and helpers for reading tables and excluding documents."""

from pyspark.sql import DataFrame, SparkSession

from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.tables import STRICT_READ, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns in its files."""
    reader = spark.read.schema(SCHEMAS[table_name]).options(**STRICT_READ)
    return reader.parquet(table_path(folder, table_name))


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows whose doc_id is non-null and not in `rejected`.

    The rejected ids are materialized first so that Spark knows their size. The documents are then
    shuffled only if the id table is too large to broadcast.
    """
    rejected_ids = materialize(rejected.select("doc_id"), "rejected")
    return docs.where("doc_id IS NOT NULL").join(rejected_ids, "doc_id", "left_anti")
