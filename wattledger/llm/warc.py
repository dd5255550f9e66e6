"""Write web pages to WARC archives and recover records from potentially corrupt archives.

I/O goes through Spark's built-in writer and reader, so any Spark-supported file system works, and
failed or retried tasks leave no partial or duplicate archives. Only large archives are read through
Arrow, because Spark loads each binary file into memory in full.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.filesystem import HadoopPath
from wattledger.llm.arrays import split_by_size
from wattledger.llm.cluster import checkpoint_to_storage, ship_library
from wattledger.llm.texts import byte_lengths
from wattledger.llm.warc_format import (
    Archive,
    FileBytes,
    Gap,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
    sha1_base32,
)
from wattledger.operators.joins import join_summary
from wattledger.sources.file_contents import open_folder

GAP_RECORD_TYPE = "gap"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_MEBIBYTE = 1 << 20
_HEADER_BYTES = 512
_MAX_GAP_ROW_BYTES = 4 * _MEBIBYTE
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_mebibytes: int = 32,
) -> None:
    """Write one gzipped WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    (ID, URL) is written as a response and the rest as revisits of it. The ``Page-ID`` field holds the page
    ID. Each archive holds about ``archive_mebibytes`` before compression; pages are never split.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A null ID sorts lowest and is
    omitted from its record. Spaces and control characters in URLs are percent-encoded. Duplicate rows produce
    duplicate records, extra columns are ignored, and an empty DataFrame produces an empty archive.
    """
    ship_library(pages.sparkSession)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    page = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
    )
    payloads = pages.select(
        page.alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("content_key", F.sha2("payload", 256))
    by_content = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content_key"
    )
    duplicates = (
        by_content.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_size(
                byte_lengths(batch["payload"]) + _HEADER_BYTES, _MEBIBYTE
            ):
                members = b"".join(
                    gzip_member(_serialize_page_record(row, warc_date))
                    for row in batch[chunk].to_pylist()
                )
                yield pa.record_batch({"members": [_strip_trailing_zero(members)]})

    compressed = payloads.join(
        checkpoint_to_storage(duplicates), "content_key", "left"
    ).mapInArrow(compress_batches, "members binary")
    writer = compressed.select(F.col("members").cast("string")).write.option(
        "maxRecordsPerFile", archive_mebibytes
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    output_path = HadoopPath(pages.sparkSession, output_dir)
    for name in output_path.child_names():
        if name.endswith(".txt"):
            output_path.move(name, output_path, name.removesuffix(".txt") + ".warc.gz")


def read_archives(
    spark: SparkSession,
    path: str,
    max_member_bytes: int = 1 << 30,
    in_memory_bytes: int = 64 * _MEBIBYTE,
) -> DataFrame:
    """Read all valid records, and the gaps between them, from the plain or gzipped archives at ``path``.

    Every row has the file ``path`` and the ``start`` and ``end`` byte offsets. Record rows have ``record_type``,
    ``record_id``, ``url``, all header ``fields`` keyed by lowercase name, the ``payload`` and its base32
    SHA-1 in ``payload_digest``. Gap rows have the type ``gap``, the failed check in ``damage``, and the
    quarantined bytes in ``payload``. Large gaps are split into one row per 4 MiB. An empty file produces no
    rows, and a non-WARC file produces only gap rows.

    Archives larger than ``in_memory_bytes`` are streamed in blocks with the same result, so a task only needs
    memory for its largest gzip member. They must be on a file system Arrow supports: a mount, HDFS, S3 or GCS.
    """
    ship_library(spark)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                with _open_archive(file_path.as_py(), content.as_py()) as data:
                    yield from _entry_batches(file_path.as_py(), data, max_member_bytes)

    files = spark.read.format("binaryFile").load(path)
    small_files = files.where(F.col("length") <= in_memory_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > in_memory_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    return small_files.union(large_files).mapInArrow(
        parse_archives, from_arrow_schema(_ENTRY_SCHEMA)
    )


def build_catalogue(entries: DataFrame) -> DataFrame:
    """Build a catalogue from ``read_archives`` output, dropping payloads and resolving revisits.

    Adds ``page_id``, ``payload_bytes`` and ``refers_to``. A revisit takes its payload size, digest and
    ``refers_to`` page ID from the original response; all three are null if that response is missing.
    """
    metadata = checkpoint_to_storage(
        entries.withColumns(
            {
                "page_id": F.col("fields")["page-id"].try_cast("bigint"),
                "original_id": F.when(
                    F.col("record_type") == "revisit", F.col("fields")["warc-refers-to"]
                ),
                "payload_bytes": F.length("payload").cast("bigint"),
            }
        ).drop("fields", "payload")
    )
    is_revisit = F.col("record_type") == "revisit"
    original = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    responses = metadata.where(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("original_id")
    )
    originals = responses.agg(F.max(original).alias("original")).select(
        "original_id", "original.*"
    )
    revisits = metadata.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = join_summary(revisits, originals, ["original_id"], "left")
    return (
        metadata.where(~is_revisit)
        .unionByName(resolved, allowMissingColumns=True)
        .drop("original_id")
    )


def _serialize_page_record(row: dict, warc_date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    is_revisit = original is not None and original != page
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, row["content_key"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["content_key"], warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    return serialize_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(page: dict, content_key: str, warc_date: str) -> str:
    """Derive a deterministic record ID from the capture, so task retries and revisits compute the same ID."""
    name = f"{_target_uri(page)} {page['page_id']} {content_key} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. If that byte is nonzero, an empty member is appended first.
    """
    return (members if members.endswith(b"\0") else members + gzip_member(b""))[:-1]


@contextmanager
def _open_archive(path: str, content: bytes | None) -> Iterator[Archive]:
    if content is not None:
        yield content
        return
    filesystem, file_path = open_folder(path)
    with filesystem.open_input_file(file_path) as file:
        yield FileBytes(file)


def _split_large_gaps(entries: Iterator[Record | Gap]) -> Iterator[Record | Gap]:
    for entry in entries:
        if isinstance(entry, Record):
            yield entry
            continue
        for start in range(entry.start, entry.end, _MAX_GAP_ROW_BYTES):
            yield replace(
                entry, start=start, end=min(start + _MAX_GAP_ROW_BYTES, entry.end)
            )


def _entry_batches(
    path: str, data: Archive, max_member_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for entry in _split_large_gaps(recover_records(data, max_member_bytes)):
        rows.append(
            {
                "path": path,
                "start": entry.start,
                "end": entry.end,
                **_entry_to_row(entry, data),
            }
        )
        n_bytes += len(rows[-1]["payload"]) + _HEADER_BYTES
        if n_bytes >= 4 * _MEBIBYTE:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _entry_to_row(entry: Record | Gap, data: Archive) -> dict[str, object]:
    if isinstance(entry, Gap):
        return {
            "record_type": GAP_RECORD_TYPE,
            "payload": data[entry.start : entry.end],
            "damage": entry.reason,
        }
    payload = entry.payload
    return {
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "url": entry.fields.get("warc-target-uri"),
        "fields": entry.fields,
        "payload": payload,
        "payload_digest": sha1_base32(payload),
    }
