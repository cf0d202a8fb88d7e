"""Serialize WARC records (ISO 28500) and recover valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 1 << 28

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_RECORD_START_BYTES = len(b"WARC/0.18\r\n")
_FIELD = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_MANDATORY_FIELDS = {"warc-record-id", "content-length", "warc-date", "warc-type"}
_DIGESTS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 1 << 20
_MAX_BUFFERED_MEMBER_BYTES = 1 << 23
_READ_CHUNK_BYTES = 1 << 13
_WINDOW_BYTES = 1 << 20


class Record(NamedTuple):
    """A valid record. Field names are lowercase, and `start` and `end` are file offsets."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range that is not part of a valid record, with its first validation error."""

    start: int
    end: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. `skip` is the record's apparent length in bytes."""

    def __init__(self, problem: str, skip: int = 1):
        self.problem, self.skip = problem, skip


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a record with its length and block digest, as one gzip member if compressed."""
    headers = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS) if compress else record


def salvage(
    file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield valid records and corrupt ranges that together cover every byte of an archive.

    After a validation error, the scan tries each subsequent gzip member or version line until one
    is valid. The skipped bytes are reported as a single corrupt range.

    The size limit applies per record, not per gzip member. Every item in a member gets the member's
    offsets, including the corrupt range for an oversized record among valid ones.
    """
    reader = _SlidingWindowReader(file)
    position, corrupt_range = 0, None
    while position < reader.size:
        try:
            end, records = _read_records_at(reader, position, max_record_bytes)
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(
                position, reader.size, error.problem
            )
            position = _find_resume_offset(
                reader, position, position + error.skip, max_record_bytes
            )
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=position)
        yield from records
        position, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range


class _SlidingWindowReader:
    """Reads a file through a sliding window, so memory use is independent of file size."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._window = b""
        self._window_start = 0

    def read(self, position: int, length: int) -> bytes:
        length = max(0, min(length, self.size - position))
        if not 0 <= position - self._window_start <= len(self._window) - length:
            self._window = (
                self._file.read_at(max(length, _WINDOW_BYTES), position)
                if length
                else b""
            )
            self._window_start = position
        start = position - self._window_start
        return self._window[start : start + length]

    def next_start(self, position: int) -> int:
        """Return the offset of the next candidate gzip member or version line, or the file size."""
        for start in range(position, self.size, _READ_CHUNK_BYTES):
            if match := _RECORD_START.search(
                self.read(start, _READ_CHUNK_BYTES + _MAX_RECORD_START_BYTES)
            ):
                return start + match.start()
        return self.size


class _GzipMemberReader:
    """Forward-only reader for a decompressed gzip member. Discards data before the last read."""

    def __init__(self, chunks: Iterable[bytes], size: int):
        self.size = size
        self._pieces = iter(chunks)
        self._held = bytearray()
        self._end = 0

    def read(self, position: int, length: int) -> bytes:
        while True:
            del self._held[: position - (self._end - len(self._held))]
            if self._end >= min(position + length, self.size):
                return bytes(memoryview(self._held)[:length])
            chunk = next(self._pieces)
            self._held += chunk
            self._end += len(chunk)


def _find_resume_offset(
    reader: _SlidingWindowReader, start: int, end: int, max_bytes: int
) -> int:
    """Return the offset to resume from after a corrupt record apparently spanning `start:end`.

    Records inside that range are treated as its payload, unless they are contiguous up to or past
    `end`. In that case the corrupt record is missing bytes, and its declared length overlaps the
    records that follow it.
    """
    position = resume_offset = reader.next_start(start + 1)
    while position < end:
        try:
            position, _ = _read_records_at(reader, position, max_bytes)
        except _CorruptRecordError:
            position = resume_offset = reader.next_start(position + 1)
    return resume_offset


def _read_records_at(
    reader: _SlidingWindowReader, start: int, max_bytes: int
) -> tuple[int, Iterable[Record | CorruptRange]]:
    """Return the end offset and contents of the gzip member or plain record at `start`."""
    if reader.read(start, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        return _read_member_records(reader, start, max_bytes)
    if isinstance(record := _read_plain_record(reader, start, max_bytes), CorruptRange):
        raise _CorruptRecordError(record.problem)
    return record.end, [record]


def _read_member_records(
    reader: _SlidingWindowReader, start: int, max_bytes: int
) -> tuple[int, Iterable[Record | CorruptRange]]:
    """Validate an entire gzip member, then return its end offset and records.

    A member that is too large to buffer is decompressed again on each pass.
    """
    buffered_chunks, size = [], 0
    for chunk, end in _inflate(reader, start):
        size += len(chunk)
        if is_buffered := size <= _MAX_BUFFERED_MEMBER_BYTES:
            buffered_chunks.append(chunk)

    def parse_records():
        chunks = (
            buffered_chunks
            if is_buffered
            else (chunk for chunk, _ in _inflate(reader, start))
        )
        member_reader = _GzipMemberReader(chunks, size)
        position = 0
        while position < max(size, 1):
            item = _read_plain_record(member_reader, position, max_bytes)
            position = item.end
            yield item._replace(start=start, end=end)

    try:
        items = list(parse_records()) if is_buffered else parse_records()
        if not sum(isinstance(item, Record) for item in items):
            raise _CorruptRecordError("too_large")
    except _CorruptRecordError as error:
        raise _CorruptRecordError(error.problem, skip=end - start) from error
    return end, items if is_buffered else parse_records()


def _inflate(
    reader: _SlidingWindowReader, position: int
) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks, each with the file offset reached so far."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := reader.read(position, _READ_CHUNK_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("bad_compression") from error
        position += len(compressed)
        yield chunk, position - len(decompressor.unused_data)


def _read_plain_record(
    reader: _SlidingWindowReader | _GzipMemberReader, start: int, max_bytes: int
) -> Record | CorruptRange:
    """Return the record at `start`, or a corrupt range of its declared length if oversized."""
    prefix = reader.read(start, _READ_CHUNK_BYTES)
    if not (version := _VERSION_LINE.match(prefix)):
        raise _CorruptRecordError("no_version_line")
    if _BLANK_LINE not in prefix:
        prefix = reader.read(start, _MAX_HEADER_BYTES)
    if (header_end := prefix.find(_BLANK_LINE)) < 0:
        raise _CorruptRecordError(
            "truncated" if len(prefix) < _MAX_HEADER_BYTES else "bad_header"
        )
    fields = _fields(prefix[version.end() : header_end + 2])

    block_start = start + header_end + len(_BLANK_LINE)
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > reader.size:
        raise _CorruptRecordError("truncated")
    if length > max_bytes:
        return CorruptRange(start, end, "too_large")
    block = reader.read(block_start, length)
    if reader.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong_length")
    if not _is_digest_valid(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong_digest", skip=end - start)
    return Record(start, end, fields, block)


def _fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    matches = [_FIELD.fullmatch(line) for line in unfolded.split("\r\n")[:-1]]
    names = [match[1].lower() for match in matches if match]
    # A truncated header that runs into the next header has a duplicate mandatory field.
    if len(names) < len(matches) or any(
        names.count(name) != 1 for name in _MANDATORY_FIELDS
    ):
        raise _CorruptRecordError("bad_header")
    fields = {name: match[2].strip() for name, match in zip(names, matches)}
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad_header")
    return fields


def _is_digest_valid(declared_digest: str, block: bytes) -> bool:
    """Check a block against its declared digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    actual = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
