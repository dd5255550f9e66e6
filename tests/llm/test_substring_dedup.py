from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    to_multiset,
    create_df,
    generate_text,
    read_table_rows,
    generate_overlapping_docs,
)
from wattledger.llm.queries import repeated_passage_removal
from wattledger.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows, window):
    """Yield each row's doc ID, word count, removed word count and retained words."""
    docs = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    ngram_counts = Counter(
        words[pos : pos + window]
        for _, words in docs
        for pos in range(len(words) - window + 1)
    )
    for doc_id, words in docs:
        starts = [
            pos
            for pos in range(len(words) - window + 1)
            if ngram_counts[words[pos : pos + window]] > 1
        ]
        removed = {pos + offset for pos in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), b" ".join(
            w for pos, w in enumerate(words) if pos not in removed
        )


def outcome(df):
    return to_multiset(
        (r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()))
        for r in df.collect()
    )


@pytest.mark.parametrize(
    ("window", "crowded"), [(35, 256), (12, 256), (7, 5), (1, 100)]
)
def test_matches_brute_force_regardless_of_block_partitioning(spark, window, crowded):
    rows = generate_overlapping_docs(window, 150)
    rows += [rows[0], (None, rows[1][1]), (None, generate_text(99, 50))]
    result_df = remove_repeated_passages(
        create_df(spark, rows), window, shard_bytes=9000, crowded=crowded
    )
    assert outcome(result_df) == to_multiset(brute_force_dedup(rows, window))


def test_removes_window_length_passages_at_any_offset_but_not_shorter_ones(spark):
    rows = []
    for offset in range(36):
        for length in (34, 35):
            passage = generate_text(1000 * length + offset, length)
            rows += [
                (len(rows), passage),
                (
                    len(rows) + 1,
                    f"{generate_text(-len(rows) - 5000, offset)} {passage}",
                ),
            ]
    actual = outcome(remove_repeated_passages(create_df(spark, rows)))
    assert actual == to_multiset(brute_force_dedup(rows, 35))
    assert Counter(n_removed for _, _, n_removed, _ in actual) == {0: 72, 35: 72}


def test_preserves_whitespace_nulls_and_other_columns(spark):
    rows = [
        (1, "a\tb\nx y z\n c ", 7, "p"),
        (2, "d  x\ty z", 8, "q"),
        (3, None, None, None),
    ]
    docs_df = create_df(
        spark, rows, "doc_id bigint, text string, n_words int, shard string"
    )
    result_df = remove_repeated_passages(docs_df, 3).orderBy("doc_id")
    assert result_df.columns == [
        "doc_id",
        "shard",
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert result_df.collect() == [
        (1, "p", "a\tb\nc ", 6, 3, [(2, 5)]),
        (2, "q", "d  ", 4, 3, [(1, 4)]),
        (3, None, None, 0, 0, []),
    ]


def test_handles_very_long_texts(spark):
    long_text = generate_text(1, 60_000)
    rows = [(1, long_text), (2, long_text[-2000:]), (3, "again " * 50_000)]
    assert outcome(
        remove_repeated_passages(create_df(spark, rows), shard_bytes=100_000)
    ) == to_multiset(brute_force_dedup(rows, 35))


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_df(spark, [])).count() == 0


def test_digests_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_dedup(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 35
    )
    expected_digests = to_multiset(
        (*fields, hashlib.sha256(retained).hexdigest())
        for *fields, retained in expected
    )
    assert (
        to_multiset(repeated_passage_removal(spark, sample_dir).collect())
        == expected_digests
    )
