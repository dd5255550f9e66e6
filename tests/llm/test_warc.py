"""Tests for WARC reading and writing. All pages and archive corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest

from tests.llm.corpora import to_multiset, create_df, generate_text, read_table_rows
from wattledger.llm.queries import archived_pages
from wattledger.llm.warc import build_catalogue, read_archives, write_archives
from wattledger.llm.warc_format import (
    FileBytes,
    Gap,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [generate_text(n, 12).encode() for n in range(3)]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(params=[bytes, gzip_member], ids=["plain", "gzip"])
def parts(request):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return [request.param(serialize_record(fields, block)) for block in BLOCKS]


def test_truncated_record_does_not_affect_other_records(parts):
    for length in range(1, len(parts[1])):
        first, gap, last = recover_records(parts[0] + parts[1][:length] + parts[2])
        assert (first.block, last.block) == (BLOCKS[0], BLOCKS[2])
        assert (gap.start, gap.end) == (len(parts[0]), len(parts[0]) + length)


def test_recovery_from_corrupt_byte_returns_only_intact_blocks_and_covers_all_bytes(
    parts,
):
    for offset in range(len(parts[1])):
        data = bytearray(b"".join(parts))
        data[len(parts[0]) + offset] ^= 0x55
        entries = list(recover_records(bytes(data)))
        assert [entry.block for entry in entries if isinstance(entry, Record)] in (
            BLOCKS,
            BLOCKS[::2],
        )
        assert [0] + [entry.end for entry in entries] == [
            entry.start for entry in entries
        ] + [len(data)]


def test_false_record_markers_merge_into_one_gap(parts):
    noise = b"junk\x1f\x8b\x08junkWARC/1.0\r\nnot a header\r\n\r\n"
    entries = list(recover_records(noise + parts[0] + noise))
    assert [type(entry) for entry in entries] == [Gap, Record, Gap]
    assert entries[0] == Gap(0, len(noise), "no version line")


def test_gzip_member_exceeding_decompressed_size_limit_is_quarantined():
    member = gzip_member(bytes(10**6))
    assert list(recover_records(member, 1000)) == [
        Gap(0, len(member), "oversized gzip member")
    ]


def test_oversized_record_is_quarantined(parts):
    (gap,) = recover_records(parts[0], len(BLOCKS[0]) - 1)
    assert (gap.start, gap.end) == (0, len(parts[0]))
    assert gap.reason.startswith("oversized")


def test_finds_record_marker_across_window_and_block_boundaries(parts):
    for n_junk in range(2**14 - 12, 2**14 + 14):
        gap, *records = recover_records(
            FileBytes(io.BytesIO(b"?" * n_junk + b"".join(parts)), block_bytes=7)
        )
        assert (gap.end, [record.block for record in records]) == (n_junk, BLOCKS)


def test_memory_usage_is_bounded_for_large_archives(parts, tmp_path):
    (tmp_path / "large").write_bytes((b"".join(parts) + b"?" * 2**20) * 20)
    tracemalloc.start()
    with (tmp_path / "large").open("rb") as file:
        n_entries = sum(1 for _ in recover_records(FileBytes(file, block_bytes=2**16)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_entries == 20 * (len(parts) + 1)
    assert peak < 2**20


def test_blockwise_read_matches_in_memory_read_and_splits_long_gaps(
    spark, parts, tmp_path
):
    junk = b"?" * (5 << 20)
    (tmp_path / "crawl ä 100%.warc").write_bytes(parts[0] + junk + parts[1])
    (tmp_path / "small.warc").write_bytes(parts[2])
    in_memory_rows, blockwise_rows = (
        read_archives(spark, str(tmp_path), in_memory_bytes=limit)
        .toArrow()
        .drop("fields")
        .to_pylist()
        for limit in (1 << 30, len(parts[2]))
    )
    assert len(in_memory_rows) == len(blockwise_rows) == 5
    assert all(row in blockwise_rows for row in in_memory_rows)
    assert [row["payload"] for row in blockwise_rows if row["damage"]] == [
        junk[: 4 << 20],
        junk[4 << 20 :],
    ]


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    edge_case_html = "ä\0\r\n\r\nWARC/1.1\r\n"
    large_html = "x" * (17 << 20)
    rows = [
        (1, "u", edge_case_html),
        (3, "a b\r\nX: y", edge_case_html),
        (None, None, edge_case_html),
        (4, "u", None),
        (5, "u", ""),
    ]
    rows += [
        (6, "u", large_html),
        (7, "u", "twice"),
        (7, "u", "twice"),
        (2, "u", "twice"),
    ]
    write_archives(
        create_df(spark, [(*row, 0) for row in rows], PAGES_SCHEMA + ", payload int"),
        str(tmp_path / "all"),
    )
    entries_df = read_archives(spark, str(tmp_path / "all"))
    catalogue_df = build_catalogue(entries_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    refers_to = {1: 3, None: 3, 4: 5, 2: 7}
    assert to_multiset(catalogue_df.collect()) == to_multiset(
        (
            i,
            len((html or "").encode()),
            digest(html),
            "revisit" if i in refers_to else "response",
            refers_to.get(i),
        )
        for i, _, html in rows
    )
    assert (
        entries_df.filter("url = 'a%20b%0D%0AX:%20y'").first().payload
        == edge_case_html.encode()
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "all").glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Record-ID") == len(rows)


def test_small_payloads_are_not_deduplicated_and_corrupt_response_is_reported(
    spark, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(
        create_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "all"), min_revisit_bytes=3
    )
    data = bytearray(
        b"".join(file.read_bytes() for file in (tmp_path / "all").glob("*.warc.gz"))
    )
    (response,) = (
        record
        for record in recover_records(bytes(data))
        if record.fields["page-id"] == "4"
    )
    data[response.start + 40] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(data)

    entries_df = read_archives(spark, str(tmp_path / "damaged.warc.gz"))
    assert (
        entries_df.filter("record_type = 'gap'").first().payload
        == data[response.start : response.end]
    )
    assert to_multiset(
        build_catalogue(entries_df)
        .select("page_id", "record_type", "payload_bytes")
        .collect()
    ) == to_multiset(
        [
            (1, "response", 2),
            (2, "response", 2),
            (3, "revisit", None),
            (None, "gap", response.end - response.start),
        ]
    )


def test_empty_table(spark, tmp_path):
    write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert build_catalogue(read_archives(spark, str(tmp_path / "none"))).count() == 0


def test_sample_pages_round_trip(spark, sample_dir):
    pages = read_table_rows(sample_dir, "pages", "page_id", "html")
    archived_df = archived_pages(spark, sample_dir).select(
        "page_id", "payload_bytes", "payload_digest"
    )
    assert to_multiset(archived_df.collect()) == to_multiset(
        (page_id, len(html.encode()), digest(html)) for page_id, html in pages
    )
