from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    to_multiset,
    create_df,
    generate_text,
    read_table_rows,
    generate_overlapping_docs,
)
from wattledger.llm.arrays import lengths_to_offsets
from wattledger.llm.queries import earlier_match_removal
from wattledger.llm.run_length_index import RunLengthIndex, build_suffix_array
from wattledger.llm.suffix_dedup import remove_earlier_matches


def brute_force_dedup(rows, min_length):
    """Yield each row's doc ID, byte count, removed spans and retained bytes."""
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        for pos in range(len(data) - min_length + 1):
            first_seen.setdefault(data[pos : pos + min_length], sort_key)
    for doc_id, sort_key, data in docs:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if first_seen[data[pos : pos + min_length]] < sort_key:
                removal_mask[pos : pos + min_length] = b"x" * min_length
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        ), retained


def outcome(df):
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in df.collect()
    )


@pytest.mark.parametrize("seed", range(20))
def test_index_computes_matching_statistics(seed):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"abc", k=rng.randrange(40))) * rng.randint(1, 4)
    terminated = text + b"\0"
    assert build_suffix_array(np.frombuffer(terminated, np.uint8)).tolist() == sorted(
        range(len(terminated)), key=lambda pos: terminated[pos:]
    )

    patterns = [
        text[3:] + b"z" + text,
        b"",
        *(bytes(rng.choices(b"Aabcd", k=n)) for n in (1, 9, 30)),
    ]
    lengths = np.array([len(pattern) for pattern in patterns])
    index = RunLengthIndex(np.frombuffer(text, np.uint8))
    actual = index.matching_statistics(
        np.frombuffer(b"".join(patterns), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )
    suffixes = [pattern[pos:] for pattern in patterns for pos in range(len(pattern))]
    assert actual.tolist() == [
        max(n for n in range(len(suffix) + 1) if suffix[:n] in text)
        for suffix in suffixes
    ]


def test_repeated_text_adds_few_index_runs():
    text = np.frombuffer(generate_text(1, 200).encode(), np.uint8)
    assert RunLengthIndex(np.tile(text, 50)).n_runs <= RunLengthIndex(text).n_runs + 10


@pytest.mark.parametrize(
    ("length", "crowded"), [(50, 2048), (50, 6), (11, 100), (1, 2048)]
)
def test_matches_brute_force_regardless_of_seed_partitioning(spark, length, crowded):
    rows = generate_overlapping_docs(length + crowded, 150)
    rows += [
        rows[0],
        (rows[2][0], rows[3][1]),
        (None, rows[1][1]),
        (None, generate_text(99, 50)),
        (None, generate_text(99, 50)),
    ]
    result_df = remove_earlier_matches(
        create_df(spark, rows), length, shard_bytes=9000, crowded=crowded
    )
    assert outcome(result_df) == to_multiset(brute_force_dedup(rows, length))


def test_respects_document_boundaries_and_preserves_other_columns(spark):
    rows = [
        (1, "abc", 5, "p"),
        (2, "def", 6, "q"),
        (3, "abc def abcdef", None, "r"),
        (4, "ä c def", 8, None),
    ]
    result_df = remove_earlier_matches(
        create_df(spark, rows, "doc_id bigint, text string, N_BYTES int, shard string"),
        4,
    )
    assert result_df.columns == [
        "doc_id",
        "shard",
        "kept_bytes",
        "n_bytes",
        "removed_spans",
    ]
    assert result_df.filter("doc_id > 2").orderBy("doc_id").collect() == [
        (3, "r", b"abc def abcdef", 14, []),
        (4, None, "ä ".encode(), 8, [(3, 8)]),
    ]


def test_handles_very_long_texts(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        (1, long_text),
        (2, f"new {long_text[:150_000]} end"),
        (3, "a" * 200_000),
        (4, "a" * 100_000),
    ]
    assert outcome(
        remove_earlier_matches(create_df(spark, rows), shard_bytes=200_000)
    ) == to_multiset(brute_force_dedup(rows, 50))


def test_handles_empty_input(spark):
    assert remove_earlier_matches(create_df(spark, [])).count() == 0


def test_digests_match_brute_force_on_sample_data(spark, sample_dir):
    expected = to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_dedup(
            read_table_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    )
    assert to_multiset(earlier_match_removal(spark, sample_dir).collect()) == expected
