"""Write pages as WARC web archives and recover valid records from corrupt archives."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.llm.batches import BATCH_BYTES, Columns, map_partitions
from cloud_estate.llm.files import (
    ensure_empty_dir,
    open_file,
    publishing,
    repartition_by_file,
)
from cloud_estate.llm.warc_records import (
    MAX_RECORD_BYTES,
    CorruptRange,
    Record,
    digest,
    serialize_record,
    salvage,
)
from cloud_estate.operators.keyed import lookup
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.tables import write_table

ARCHIVE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SCAN_COLUMNS = {
    "file": "string",
    "offset": "long",
    "length": "long",
    "problem": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "page_id": "long",
    "url": "string",
    "date": "string",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
}


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write `pages_df` (page_id, url, html) as WARC files and return (file, records, bytes).

    `path` must be a new or empty directory. The payload is the UTF-8 html, or empty if it is null.
    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record and the others become revisit records that refer to it. A page with a null id
    is always a response, and duplicate rows produce duplicate records. Whitespace and control
    characters in a url are percent-encoded, and a null url becomes `about:blank`.
    """
    output_dir = ensure_empty_dir(pages_df.sparkSession, path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            serialize_record(*_build_page_record(row, date), compress) for row in rows
        )
        for file_index, first_record in enumerate(records):
            name = f"pages-{TaskContext.get().partitionId():06}-{file_index:04}.warc{'.gz' * compress}"
            with publishing(output_dir, name) as stream:
                bytes_written = 0
                for record_count, record in zip(
                    count(1), chain([first_record], records)
                ):
                    bytes_written += stream.write(record)
                    if bytes_written >= archive_bytes:
                        break
            yield {"file": [name], "records": [record_count], "bytes": [bytes_written]}

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    captures_df = pages_df.select(F.col("page_id").cast("long"), "url", payload)
    captures_df = captures_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    # Payloads are only shuffled with page_id in the key, so duplicate content cannot cause skew.
    joined_df = lookup(
        captures_df,
        _find_revisits(captures_df, min_revisit_bytes),
        ["page_id", "content"],
    )
    sorted_df = joined_df.sortWithinPartitions("page_id", "content", "url")
    files_df = map_partitions(
        sorted_df, write_partition, "file string, records long, bytes long"
    )
    return materialize(files_df, "archives")


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per valid record and per corrupt range in the WARC files under `path`.

    Files may be plain or gzipped, and subdirectories are scanned recursively.

    Every row has a file, offset and length, and together the rows cover each file. A corrupt range
    has a `problem`; a record has a record_type, record_id, refers_to_record, page_id, url and date.
    Non-revisit records also have the raw payload and its computed payload_bytes and payload_digest.
    A record larger than `max_record_bytes` is reported as a corrupt range; gzip members have no
    size limit.
    """

    def scan_partition(batches):
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            with open_file(uri) as file:
                yield from _batch_rows(
                    _to_scan_row(uri, item) for item in salvage(file, max_record_bytes)
                )

    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = reader.format("binaryFile").load(path)
    paths_df = repartition_by_file(
        files_df.select(F.col("_metadata.file_path").alias("file"))
    )
    return map_partitions(
        paths_df, scan_partition, ", ".join(map(" ".join, _SCAN_COLUMNS.items()))
    )


def quarantine_gaps(scan_df: DataFrame, log_path: str) -> DataFrame:
    """Write corrupt ranges (file, offset, length, problem) to a table and return valid records."""
    materialized_df = materialize(scan_df, "scan")
    corrupt_df = materialized_df.where("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )
    write_table(corrupt_df, log_path)
    return materialized_df.where("problem IS NULL").drop("problem")


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the response record it refers to.

    The response's page id is added as `refers_to`. All of these columns stay null if the response
    is missing. Unneeded payload columns may be omitted from the input.
    """
    payload_columns = [
        column for column in records_df.columns if column.startswith("payload")
    ]
    responses_by_id = records_df.where("record_type = 'response'").groupBy("record_id")
    originals_df = responses_by_id.agg(F.min(F.struct("page_id", *payload_columns)))
    joined_df = lookup(
        records_df,
        originals_df.toDF("refers_to_record", "original"),
        ["refers_to_record"],
    )
    columns = {
        column: F.coalesce(column, f"original.{column}") for column in payload_columns
    }
    return joined_df.withColumns(
        columns | {"refers_to": F.col("original.page_id")}
    ).drop("original")


def _find_revisits(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    eligible_df = captures_df.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests_df = materialize(eligible_df.select("page_id", "content", "url"), "digests")
    originals_df = digests_df.groupBy("content").agg(
        F.min(F.struct("page_id", "url")).alias("original")
    )
    revisits_df = lookup(
        digests_df,
        originals_df,
        ["content"],
        "inner",
        F.expr("page_id > original.page_id"),
    )
    return revisits_df.select("page_id", "content", "original").distinct()


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    original = page["original"]

    def build_target_uri(capture):
        return re.sub(
            r"[\s\x00-\x1f\x7f]",
            lambda match: quote(match[0]),
            capture["url"] or "about:blank",
        )

    def build_record_id(capture):
        name = f"{date} {capture['page_id']} {page['content'].hex()} {build_target_uri(capture)}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = build_target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)


def _to_scan_row(uri: str, item: Record | CorruptRange) -> dict:
    row = {"file": uri, "offset": item.start, "length": item.end - item.start}
    if isinstance(item, CorruptRange):
        return row | {"problem": item.problem}

    fields, payload = item.fields, item.block
    id_match = re.fullmatch("-?[0-9]{1,19}", fields.get("warc-page-id", ""))
    row |= {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": (
            fields.get("warc-refers-to") if fields["warc-type"] == "revisit" else None
        ),
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
    }
    if fields["warc-type"] == "revisit":
        return row
    if fields.get("content-type", "").startswith("application/http"):
        header_end = re.search(rb"\r?\n\r?\n", payload)
        payload = payload[header_end.end() :] if header_end else b""
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
    }


def _batch_rows(rows: Iterator[dict]) -> Iterator[Columns]:
    for first_row in rows:
        batch, size = [], 0
        for row in chain([first_row], rows):
            batch.append(row)
            if (
                size := size + max(row["length"], row.get("payload_bytes", 0))
            ) >= BATCH_BYTES:
                break
        yield {column: [row.get(column) for row in batch] for column in _SCAN_COLUMNS}
