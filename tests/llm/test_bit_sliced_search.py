from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpora import to_multiset, create_df, read_table_rows
from wattledger.llm.bit_sliced_search import BitSlicedBlock, top_k
from wattledger.llm.queries import nearest_embeddings

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, candidates, k):
    def quantize(vector):
        return [math.floor(256 * x) for x in vector]

    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(quantize(query), quantize(vector))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("spread", [0, 1, 3, 200, 10**8])
def test_block_returns_top_k_and_breaks_ties_by_id(spread):
    rng = np.random.default_rng(spread)
    ids = rng.permutation(150)
    vectors = rng.integers(-spread, spread + 1, (150, 7))
    block = BitSlicedBlock.of(ids, vectors)
    for query_id, query in zip(ids[:20], vectors, strict=False):
        ranked = sorted(
            zip(ids.tolist(), (vectors @ query).tolist(), strict=True),
            key=lambda row: (-row[1], row[0]),
        )
        assert set(block.best(query, 6, query_id)) == set(
            [row for row in ranked if row[0] != query_id][:6]
        )


def test_top_k_handles_ties_duplicates_and_invalid_vectors_across_blocks(spark):
    rng = np.random.default_rng(0)
    valid = [(i, (rng.integers(-2, 3, 4) / 300).tolist()) for i in range(120)]
    valid += [(200, []), (201, [0.5]), (202, [-1e5, 0, 0, 0, 1, 1])]
    invalid = [
        (300, None),
        (301, [1, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (304, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = create_df(
        spark,
        [(*row, 1) for row in valid + valid[:3] + invalid],
        VECTORS_SCHEMA + ", score int",
    )
    result_df = top_k(vectors_df, vectors_df, 4, block_rows=40, block_queries=50)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_top_k(valid, valid + valid[:3], 4)
    )


def test_top_k_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = create_df(spark, [(1, [1.0]), (2, [-1.0])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert to_multiset(top_k(vectors_df, vectors_df).collect()) == to_multiset(
        [(1, 1, 2, -65536), (2, 1, 1, -65536)]
    )
    assert top_k(vectors_df, vectors_df, exclude_own=False).count() == 4
    assert (
        top_k(vectors_df, empty_df).count() == top_k(empty_df, vectors_df).count() == 0
    )


def test_nearest_embeddings_match_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    result_df = nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    )
