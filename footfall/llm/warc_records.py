"""Encode and decode WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}

_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\r\ntransfer-encoding:[^\r]*chunked", re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r]*)?\r\n")

# Upper bound on the size of a stored (uncompressed) deflate block. An archive nested in a payload can
# therefore look like consecutive gzip members for at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 2**16

_FIRST_READ, _LARGEST_READ = 2**12, 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a valid record."""


class WarcRecord(NamedTuple):
    """A WARC record and its byte range ``[start, end)`` in the file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block with any HTTP headers stripped and any chunked transfer encoding decoded."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        http_headers, _, body = self.block.partition(_BLANK_LINE)
        return (
            _decode_chunked_body(body)
            if _CHUNKED_ENCODING_PATTERN.search(http_headers)
            else body
        )


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode one gzipped record, omitting None headers and percent-encoding control characters in header values."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                f"{name}: "
                + re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), str(value))
            )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
        )
        + compressor.flush()
    )


def read_records_in_range(
    file: BinaryIO, size: int, start: int, end: int, skip_damage: bool = False
) -> Iterator[WarcRecord]:
    """Yield the records that start in ``[start, end)``, even if they extend past ``end``.

    Corrupt data raises ``CorruptArchiveError`` in at least one of the file's ranges. With ``skip_damage``, reading
    resumes at the next valid gzip member instead, even if it is nested in another record's payload.
    """
    if skip_damage:
        while record := next(_scan_gzip_members(file, start, end), None):
            yield record
            start = record.end
        return

    if start > 0:
        boundaries = (
            record.start
            for record in _scan_gzip_members(file, start, end)
            if _is_record_boundary(file, size, record)
        )
        if (start := next(boundaries, None)) is None:
            return
    for record in _read_consecutive_records(file, size, start):
        if record.start < end:
            yield record
        elif _is_record_boundary(file, size, record):
            return
        else:
            raise CorruptArchiveError(
                f"no valid record shortly after byte {record.end}"
            )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if invalid: some crawlers dechunk it but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_match.end() : size_match.end() + size])
        offset = size_match.end() + len(chunks[-1]) + len(b"\r\n")
    return body


def _scan_gzip_members(file: BinaryIO, start: int, end: int) -> Iterator[WarcRecord]:
    """Scan the range for the gzip magic bytes and yield every match that decodes as a record."""
    while start < end:
        file.seek(start)
        scan_bytes = min(_FIRST_READ, end - start)
        for match in re.finditer(
            GZIP_MAGIC, file.read(scan_bytes + len(GZIP_MAGIC) - 1)
        ):
            if record := _read_record_at(file, start + match.start()):
                yield record
        start += scan_bytes


def _read_consecutive_records(
    file: BinaryIO, size: int, start: int
) -> Iterator[WarcRecord]:
    while start < size:
        if not (record := _read_record_at(file, start)):
            raise CorruptArchiveError(f"no valid record at byte {start}")
        yield record
        start = record.end


def _is_record_boundary(file: BinaryIO, size: int, candidate: WarcRecord) -> bool:
    """Return whether enough consecutive records follow to prove that ``candidate`` is not nested in a payload."""
    record = candidate
    while record and record.end < min(size, candidate.start + _MAX_STORED_BLOCK_BYTES):
        record = _read_record_at(file, record.end)
    return record is not None


def _read_record_at(file: BinaryIO, start: int) -> WarcRecord | None:
    """Read the record at ``start``, or return None if decompression, the checksum or header validation fails."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    end = start
    read_size = _FIRST_READ
    while not decompressor.eof:
        compressed = file.read(read_size)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not _VERSION_PREFIX.startswith(
            content[: len(_VERSION_PREFIX)]
        ):
            return None
        end = end + len(compressed)
        read_size = min(2 * read_size, _LARGEST_READ)

    raw_headers, _, body = bytes(content).partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(_BLANK_LINE)
    if not _MANDATORY_HEADERS <= headers.keys() or not re.fullmatch(
        f"0*{len(block)}", headers["content-length"]
    ):
        return None
    return WarcRecord(start, end - len(decompressor.unused_data), headers, block)
