"""WARC 1.1 (ISO 28500) record serialization, and a parser that recovers from corrupt data."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import BinaryIO

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_OR_MEMBER_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END = re.compile(_BLANK_LINE)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = frozenset(
    ("warc-type", "warc-record-id", "warc-date", "content-length")
)
_MAX_HEADER_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14


@dataclass(frozen=True)
class Record:
    """A valid record. ``start`` and ``end`` are the file offsets of the record or its enclosing gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if any."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class Gap:
    """A corrupt byte range in a file, with the first validation check that failed."""

    start: int
    end: int
    reason: str


class FileBytes:
    """A seekable file wrapper that supports bytes-style slicing. Only the most recently read block is cached."""

    def __init__(self, file: BinaryIO, block_bytes: int = 8 << 20) -> None:
        self._file, self._block_bytes = file, block_bytes
        self._length = file.seek(0, os.SEEK_END)
        self._start, self._block = 0, b""

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, byte_range: slice) -> bytes:
        start, end, _ = byte_range.indices(self._length)
        if start >= end:
            return b""
        if start < self._start or end > self._start + len(self._block):
            self._start = self._file.seek(start)
            self._block = self._file.read(max(end - start, self._block_bytes))
        return self._block[start - self._start : end - self._start]


Archive = bytes | FileBytes


class _CorruptRecordError(Exception):
    pass


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def gzip_member(content: bytes, level: int = 4) -> bytes:
    return zlib.compress(content, level, _GZIP_WBITS)


def recover_records(
    data: Archive, max_member_bytes: int = 1 << 30
) -> Iterator[Record | Gap]:
    """Yield the records of a plain or gzipped archive, and the gaps between them, in file order.

    Validates each record's gzip checksum, version line, header fields, length, terminator and block digest.
    After a failure, parsing resumes at the next gzip member or version line that passes all checks.
    Members that decompress to more than ``max_member_bytes``, and plain records with a larger block, are also gaps.
    """
    return _scan(data, _RECORD_OR_MEMBER_START, max_member_bytes)


def _scan(
    data: Archive, start_pattern: re.Pattern[bytes], max_member_bytes: int
) -> Iterator[Record | Gap]:
    offset, gap = 0, None
    while offset < len(data):
        try:
            if start_pattern is _RECORD_OR_MEMBER_START and _has_marker_at(
                data, offset, _GZIP_MAGIC
            ):
                content, end = _inflate(data, offset, max_member_bytes)
                member_entries = _scan(content, _VERSION_LINE, max_member_bytes)
                entries = [
                    replace(entry, start=offset, end=end) for entry in member_entries
                ]
            else:
                entries = [_parse_record(data, offset, max_member_bytes)]
                end = entries[0].end
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, len(data), str(error))
            offset = _find_marker(data, start_pattern, offset + 1, len(data)) or len(
                data
            )
            continue
        if gap:
            yield replace(gap, end=offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap


def _has_marker_at(data: Archive, offset: int, marker: bytes) -> bool:
    return data[offset : offset + len(marker)] == marker


def _find_marker(
    data: Archive, pattern: re.Pattern[bytes], start: int, end: int
) -> int | None:
    """Return the offset of the first match in the range, or None. Chunks overlap so no marker is split."""
    for offset in range(start, min(end, len(data)), _READ_BYTES):
        if match := pattern.search(
            data[offset : min(offset + _READ_BYTES + _MAX_MARKER_BYTES, end)]
        ):
            return offset + match.start()
    return None


def _inflate(data: Archive, start: int, max_bytes: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``start`` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    offset = start
    while not decompressor.eof:
        chunk = data[offset : offset + _READ_BYTES]
        if not chunk:
            raise _CorruptRecordError("cut gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("oversized gzip member")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(data: Archive, start: int, max_bytes: int) -> Record:
    version = _VERSION_LINE.match(data[start : start + _MAX_MARKER_BYTES])
    if not version:
        raise _CorruptRecordError("no version line")
    header_start = start + version.end()
    header_end = _find_marker(
        data, _HEADER_END, header_start, header_start + _MAX_HEADER_BYTES
    )
    if header_end is None:
        raise _CorruptRecordError("cut header")
    fields = _parse_fields(data[header_start : header_end + 2])
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not _has_marker_at(data, block_end, _BLANK_LINE):
        raise _CorruptRecordError("wrong length")
    if block_end - block_start > max_bytes:
        raise _CorruptRecordError("oversized record")
    block = data[block_start:block_end]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong digest")
    return Record(start, block_end + len(_BLANK_LINE), fields, block)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. A duplicate required field indicates two concatenated headers."""
    lines = [
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")[:-1]
    ]
    names = [name.lower() for name, _, _ in lines]
    fields = {
        name: value.strip(" \t")
        for name, (_, _, value) in zip(names, lines, strict=True)
    }
    is_well_formed = all(colon for _, colon, _ in lines) and all(
        names.count(name) == 1 for name in _REQUIRED_FIELDS
    )
    if not is_well_formed or not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    return fields


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check a block against a base32 or hex digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
