from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    to_multiset,
    create_df,
    generate_text,
    read_table_rows,
    generate_overlapping_docs,
)
from wattledger.llm.jaccard_join import JaccardJoin
from wattledger.llm.queries import near_duplicate_components


def shingles(text, n):
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[pos : pos + n] for pos in range(max(len(words) - n + 1, 1)) if words
    )


def brute_force_links(shingle_sets, threshold_pct):
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        intersection = len(left & right)
        union = len(left) + len(right) - intersection
        if (
            intersection
            and 100 * intersection >= threshold_pct * union
            and None not in (left_id, right_id)
        ):
            yield min(left_id, right_id), max(left_id, right_id), intersection, union


def brute_force_components(rows, threshold_pct=80, n=5):
    shingle_sets = [(doc_id, shingles(text, n)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for left_id, right_id, _, _ in brute_force_links(shingle_sets, threshold_pct):
        min_root, max_root = sorted((roots[left_id], roots[right_id]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    return to_multiset(
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


@pytest.mark.parametrize(("percent", "n"), [(80, 5), (55, 2)])
def test_components_and_links_match_brute_force(spark, percent, n):
    rows = generate_overlapping_docs(percent, 200, 120)
    join = JaccardJoin(create_df(spark, rows), percent / 100, n, shard_bytes=30_000)
    assert to_multiset(join.components().collect()) == brute_force_components(
        rows, percent, n
    )

    min_ids = {
        shingles(text, n): doc_id
        for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    assert to_multiset(join.links().collect()) == to_multiset(
        brute_force_links(
            [(i, shingle_set) for shingle_set, i in min_ids.items()], percent
        )
    )
    expected = [
        (i, len(shingle_set), min_ids[shingle_set] if shingle_set else i)
        for i, text in rows
        for shingle_set in [shingles(text, n)]
    ]
    assert to_multiset(join.membership().collect()) == to_multiset(expected)


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 30_000)
    rows = [
        (5, " ".join(words)),
        (6, " ".join(words[:84])),
        (7, " ".join(words[21:])),
        (None, " ".join(words)),
        *[
            (8, long_text),
            (8, long_text),
            (9, long_text + " more"),
            (10, None),
            (11, None),
            (12, ""),
        ],
        *[
            (20, generate_text(3, 50)),
            (20, generate_text(4, 50)),
            (21, generate_text(4, 50)),
            (19, generate_text(3, 50)),
        ],
    ]
    docs_df = create_df(
        spark,
        [(*row, "x", 1) for row in rows],
        "doc_id bigint, text string, id string, component_id int",
    )
    join = JaccardJoin(docs_df)
    actual = to_multiset(join.components().collect())
    assert actual == brute_force_components(rows)
    assert {(6, 80, 5), (7, 79, 7), (None, 100, None), (21, 46, 19)} <= set(actual)

    deduped_df = join.deduplicated()
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.select("doc_id").collect()) == to_multiset(
        [i] for i in (5, 7, None, 8, 10, 11, 12, 19)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    words = generate_text(1, 150).split()
    rows = [(600, " ".join(words))]
    for doc_id in range(600):
        edit_positions = rng.sample(range(150), 1 + doc_id % 3)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"new{doc_id}" if pos in edit_positions else word
                    for pos, word in enumerate(words)
                ),
            )
        )
    pair_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert JaccardJoin(create_df(spark, rows)).components().select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(pair_counts) < 5 * len(rows)


def test_handles_empty_input(spark):
    assert JaccardJoin(create_df(spark, [])).components().count() == 0


def test_components_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_components(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        to_multiset(near_duplicate_components(spark, sample_dir).collect()) == expected
    )
