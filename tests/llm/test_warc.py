"""WARC read, write and recovery tests. All corruption in this file is intentional."""

import base64
import gzip
import hashlib
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cloud_estate.llm.warc import (
    quarantine_gaps,
    resolve_revisits,
    scan_archives,
    write_archives,
)
from cloud_estate.llm.warc_records import (
    CorruptRange,
    Record,
    serialize_record,
    salvage,
)
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows


def make_warc_record(
    record_id: int, compress: bool, block: bytes | None = None
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-03-03T00:00:00Z",
    }
    return serialize_record(
        fields, block or prose(Random(record_id), 30).encode(), compress
    )


def scanned(content: bytes, **options) -> list[Record | CorruptRange]:
    return list(salvage(pa.BufferReader(content), **options))


def pages(spark, *rows):
    return with_conflicting_columns(
        make_dataframe(spark, "page_id long, url string, html string", *rows)
    )


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 600), st.binary(max_size=40))
def test_salvage_recovers_all_intact_records(
    compress, relative_offset, num_removed, inserted
):
    records = [make_warc_record(record_id, compress) for record_id in range(8)]
    original = b"".join(records)
    ends = list(accumulate(map(len, records)))
    start = int(relative_offset * len(original))
    corrupted = original[:start] + inserted + original[start + num_removed :]

    items = scanned(corrupted)
    recovered_ids = {
        item.fields["warc-record-id"] for item in items if isinstance(item, Record)
    }
    intact_ids = [
        n
        for n, end in enumerate(ends)
        if end <= start or end - len(records[n]) >= start + num_removed
    ]
    assert recovered_ids >= set(map(str, intact_ids))
    assert [0, *(item.end for item in items)] == [
        *(item.start for item in items),
        len(corrupted),
    ]
    original_blocks = {item.block for item in scanned(original)}
    assert all(
        item.block in original_blocks for item in items if isinstance(item, Record)
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"noise \x1f\x8b\x08 and WARC/1.0\r\n too" * 900, "no_version_line"),
        (make_warc_record(5, True)[:-6] + b"\0" * 6, "bad_compression"),
        (make_warc_record(5, False, b"text").replace(b"text", b"test"), "wrong_digest"),
        (
            make_warc_record(5, False, b"text").replace(b"Length: 4", b"Length: 9"),
            "wrong_length",
        ),
        (
            make_warc_record(5, False, b"text").replace(b"Length: 4", b"Length: 99999"),
            "truncated",
        ),
        (make_warc_record(5, False).replace(b"WARC-Date", b"Other"), "bad_header"),
        (
            make_warc_record(5, False, b"text" + make_warc_record(6, False)).replace(
                b"text", b"test"
            ),
            "wrong_digest",
        ),
        (make_warc_record(5, True, b"x" * 20_000), "too_large"),
    ],
    ids=[
        "noise",
        "checksum",
        "digest",
        "length",
        "overrun",
        "field",
        "nested record",
        "size",
    ],
)
def test_corrupt_range_reports_failed_check_and_exact_offsets(damaged, problem):
    before = make_warc_record(1, True)
    after = make_warc_record(2, False)
    first, corrupt_range, last = scanned(
        before + damaged + after, max_record_bytes=10_000
    )
    assert corrupt_range == CorruptRange(
        len(before), len(before) + len(damaged), problem
    )
    assert (first.fields["warc-record-id"], last.fields["warc-record-id"]) == ("1", "2")


def test_records_after_truncated_record_are_recovered():
    long_record = make_warc_record(0, False, b"x" * 2_000)
    later_records = b"".join(
        make_warc_record(record_id, False) for record_id in (1, 2, 3)
    )
    for num_removed in range(1, 2_000):
        corrupt_range, *recovered = scanned(long_record[:-num_removed] + later_records)
        assert (corrupt_range.start, corrupt_range.end) == (
            0,
            len(long_record) - num_removed,
        )
        assert [item.fields["warc-record-id"] for item in recovered] == ["1", "2", "3"]


def test_reads_multiple_records_from_one_gzip_member():
    items = scanned(
        gzip.compress(make_warc_record(1, False) + make_warc_record(2, False))
    )
    assert [item.fields["warc-record-id"] for item in items] == ["1", "2"]


@pytest.mark.parametrize("size", [1_000, 500_000])
def test_size_limit_applies_per_record_within_gzip_member(size):
    blocks = [Random(seed).randbytes(size) for seed in range(30)]
    records = [
        make_warc_record(record_id, False, block)
        for record_id, block in enumerate(blocks)
    ]
    member = gzip.compress(b"".join(records), 1)
    items = scanned(member, max_record_bytes=size)
    assert len(items) == len(blocks)
    assert [item.block for item in items] == blocks
    assert {(item.start, item.end) for item in items} == {(0, len(member))}

    records.insert(10, make_warc_record(99, False, b"x" * 3 * size))
    member = gzip.compress(b"".join(records), 1)
    items = scanned(member, max_record_bytes=size)
    assert items.pop(10) == CorruptRange(0, len(member), "too_large")
    assert [item.block for item in items] == blocks


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, compress):
    long_page = prose(Random(1), 200_000)
    expected = [
        (None, "https://a.example/", "<p>é</p>", "response", None),
        (1, "https://a.example/1", "<p>é</p>", "response", None),
        (2, "https://a.example/2", None, "response", None),
        (3, "https://a.example/3", "", "revisit", 2),
        (4, None, "<p>é</p>", "revisit", 1),
        (4, None, "<p>é</p>", "revisit", 1),
        (
            5,
            "https://a.example/\r\nWARC-Type: x",
            "\r\n\r\nWARC/1.1\r\n",
            "response",
            None,
        ),
        (6, "https://a.example/6", long_page, "response", None),
    ]
    archive_dir = str(tmp_path / "a crawl")
    pages_df = pages(spark, *(row[:3] for row in reversed(expected)))
    files = write_archives(pages_df, archive_dir, compress=compress, archive_bytes=900)
    records = resolve_revisits(
        quarantine_gaps(scan_archives(spark, archive_dir), str(tmp_path / "gaps"))
    )

    def get_payload_fields(html):
        payload = (html or "").encode()
        return (
            payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )

    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert collect_sorted_rows(records, *columns) == [
        (row[0], *get_payload_fields(row[2]), *row[3:]) for row in expected
    ]
    assert files.count() > 2 and files.groupBy().sum("records").first()[0] == len(
        expected
    )
    assert spark.read.parquet(str(tmp_path / "gaps")).count() == 0


def test_corrupt_response_is_quarantined_and_its_revisit_stays_unresolved(
    spark, tmp_path
):
    rows = [
        (1, "u", "long enough"),
        (2, "u", "long enough"),
        (3, "u", "tiny"),
        (4, "u", "tiny"),
    ]
    write_archives(
        pages(spark, *rows).coalesce(1), str(tmp_path / "crawl"), min_revisit_bytes=5
    )
    [archive] = (tmp_path / "crawl").iterdir()
    content = bytearray(archive.read_bytes())
    first_record_end = scanned(bytes(content))[0].end
    content[40] ^= 0xFF
    archive.write_bytes(content)

    records = quarantine_gaps(
        scan_archives(spark, str(archive.parent)), str(tmp_path / "gaps")
    )
    assert collect_sorted_rows(
        resolve_revisits(records), "page_id", "record_type", "payload", "refers_to"
    ) == [
        (2, "revisit", None, None),
        (3, "response", b"tiny", None),
        (4, "response", b"tiny", None),
    ]
    gaps = spark.read.parquet(str(tmp_path / "gaps"))
    assert collect_sorted_rows(gaps, "offset", "length", "problem") == [
        (0, first_record_end, "bad_compression")
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(pages(spark), str(tmp_path / "crawl")).count() == 0
    records = quarantine_gaps(
        scan_archives(spark, str(tmp_path / "crawl")), str(tmp_path / "gaps")
    )
    assert resolve_revisits(records).count() == 0
