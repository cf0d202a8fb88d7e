"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The
first three filter rows and leave the columns unchanged. The last one returns the chunks of the
packed sequences with their token ids.

To run as a job and save the results: spark-submit corpus_pipeline.py --input tables --output corpus
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cloud_estate.llm.decontamination import drop_contaminated
from cloud_estate.llm.jaccard_join import drop_near_duplicates
from cloud_estate.llm.language import drop_unidentified, fit_language_model
from cloud_estate.llm.packing import chunk_documents, pack_pieces
from cloud_estate.llm.tables import read_table
from cloud_estate.llm.tokens import TextEncoder
from cloud_estate.session import build_session
from cloud_estate.sources.folders import Folder
from cloud_estate.sources.scratch import materialize, scratch_scope
from cloud_estate.sources.tables import STRICT_READ


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in `docs`.

    A document does not need its own label. Documents without an id or without letters are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs), address="source")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the document with the smallest id in each near-duplicate cluster.

    Texts without words never count as near-duplicates and are kept. Rows without an id are dropped.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`, and rows without an id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and pack the chunks into sequences."""
    return pack_pieces(chunk_documents(docs, TextEncoder.load(spark)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Like `run`, but save each stage's result in `output` under the stage's name.

    A result is renamed to its final path only once complete, and completed stages are skipped. An
    interrupted job therefore resumes when rerun, and changed input needs a new output folder.
    """
    output_folder, results = Folder(spark, output), {}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_folder.exists(name):
            staging_name = f"_{name}-{uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output_folder.path}/{staging_name}"
                )
            output_folder.rename(staging_name, name)
        docs = results[name] = spark.read.options(**STRICT_READ).parquet(
            f"{output_folder.path}/{name}"
        )
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output and print its row count."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    args = parser.parse_args(argv)
    results = write_stages(build_session("corpus-pipeline"), args.input, args.output)
    for name, df in results.items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
