"""Storage for a corpus's token ids in searchable shard files (see `wavelet`), sorted by doc_id.

A Parquet manifest is written after the shards, so an incomplete store cannot be read. Positions
are zero-based token offsets across the whole store.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.llm.arrays import Ragged, lengths_to_offsets
from cloud_estate.llm.batches import Columns, map_partitions
from cloud_estate.llm.files import (
    ensure_empty_dir,
    open_file,
    publishing,
    repartition_by_file,
)
from cloud_estate.llm.ordering import with_total_before
from cloud_estate.llm.tokens import TextEncoder
from cloud_estate.llm.wavelet import Shard, write_shard
from cloud_estate.operators.keyed import lookup, prevent_broadcast
from cloud_estate.sources.folders import Folder
from cloud_estate.sources.scratch import materialize

SHARD_TOKENS = 1 << 22

_DOCUMENTS_PER_BATCH = 512
_POSITIONS_PER_KEY = 1 << 22


class TokenStore:
    """A folder of token shards. Each method runs as a Spark job over all shards."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path).uri()
        self.manifest = spark.read.parquet(f"{path}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: TextEncoder,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize `docs` (doc_id, text) and write the shards to a new or empty folder.

        A shard is closed after the document that brings it to `shard_tokens`, so no document is
        split. Null or empty text is encoded as just the end-of-text token. Every row is stored:
        null doc_ids sort first, and rows with the same doc_id are ordered by text.
        """
        folder = ensure_empty_dir(docs.sparkSession, path)

        def write_partition(batches):
            encoded = (
                (batch["doc_id"], encoder.encode(batch["text"])) for batch in batches
            )
            for shard_index, (doc_ids, token_ids) in enumerate(
                _iter_shards(encoded, shard_tokens)
            ):
                file_name = (
                    f"shard-{TaskContext.get().partitionId():08}-{shard_index:06}.wm"
                )
                with publishing(folder, file_name) as stream:
                    write_shard(stream, doc_ids, token_ids)
                yield {
                    "file": [file_name],
                    "documents": [len(doc_ids)],
                    "tokens": [len(token_ids.values)],
                }

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        sorted_docs = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        schema = "file string, documents long, tokens long"
        files = materialize(
            map_partitions(sorted_docs, write_partition, schema, encoder.batch_bytes),
            "files",
        )
        manifest = with_total_before(files, ["file"], F.col("tokens"), "first_position")
        manifest.write.parquet(f"{path}/manifest")
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return doc_id, start (first token position), n_tokens and ids for every document."""

        def read_documents(shard, first_position):
            token_ids = shard.documents()
            columns = {
                "doc_id": shard.doc_ids,
                "start": first_position + token_ids.offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }
            for row in range(0, len(shard.doc_ids), _DOCUMENTS_PER_BATCH):
                yield {
                    name: values[row : row + _DOCUMENTS_PER_BATCH]
                    for name, values in columns.items()
                }

        return self._per_shard(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return (token, occurrences) for each given token id, using only rank queries."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard, _):
            yield {
                "token": unique_tokens,
                "occurrences": [shard.count(token) for token in unique_tokens],
            }

        shard_counts = self._per_shard(count_tokens, "token long, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return (doc_id, offset in document, position) per occurrence, using select queries."""

        def find_occurrences(shard, first_position):
            positions = shard.occurrences(token)
            doc_indices = (
                np.searchsorted(shard.doc_offsets, positions, side="right") - 1
            )
            yield {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.doc_offsets[doc_indices],
                "position": first_position + positions,
            }

        return self._per_shard(
            find_occurrences, "doc_id long, offset long, position long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return (position, token) for each row of `positions` whose `position` is in range."""
        folder = self._folder

        def read_tokens(batches):
            for batch in batches:
                for file_name in batch["file"].unique().to_pylist():
                    rows = batch.filter(pc.equal(batch["file"], file_name))
                    with open_file(f"{folder}/{file_name}") as file:
                        tokens = Shard(file).access(rows["within"].to_numpy())
                    yield {"position": rows["position"], "token": tokens}

        def to_join_key(position_expr):
            return F.expr(f"({position_expr}) div {_POSITIONS_PER_KEY}")

        join_keys = F.explode(
            F.sequence(
                to_join_key("first_position"),
                to_join_key("first_position + tokens - 1"),
            )
        )
        files = prevent_broadcast(self.manifest.withColumn("key", join_keys))
        keyed_positions = positions.select(
            F.col("position").cast("long"), to_join_key("position").alias("key")
        )
        in_shard = F.expr(
            "position BETWEEN first_position AND first_position + tokens - 1"
        )
        matched = lookup(keyed_positions, files, ["key"], "inner", in_shard)
        shard_offsets = matched.selectExpr(
            "file", "position", "position - first_position AS within"
        )
        return map_partitions(shard_offsets, read_tokens, "position long, token long")

    def _per_shard(
        self, func: Callable[[Shard, int], Iterable[Columns]], schema: str
    ) -> DataFrame:
        folder = self._folder

        def process_shards(batches):
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_file(f"{folder}/{entry['file']}") as file:
                    yield from func(Shard(file), entry["first_position"])

        return map_partitions(
            repartition_by_file(self.manifest), process_shards, schema
        )


def _iter_shards(
    encoded_batches: Iterable[tuple[pa.Array, Ragged]], shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Regroup batches of documents into shards."""
    doc_ids, rows, num_tokens = [], [], 0

    def build_shard():
        offsets = lengths_to_offsets([len(row) for row in rows])
        return pa.array(doc_ids, pa.int64()), Ragged(np.concatenate(rows), offsets)

    for batch_doc_ids, token_ids in encoded_batches:
        for row_index, doc_id in enumerate(batch_doc_ids.to_pylist()):
            doc_ids.append(doc_id)
            rows.append(token_ids.row(row_index))
            num_tokens += len(rows[-1])
            if num_tokens >= shard_tokens:
                yield build_shard()
                doc_ids, rows, num_tokens = [], [], 0
    if rows:
        yield build_shard()
