from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpora import to_multiset, create_df, generate_text, read_table_rows
from wattledger.llm.decontamination import (
    SpacedSeeds,
    find_contaminated_documents,
    decontaminate,
    find_overlaps,
)
from wattledger.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def brute_force_overlaps(docs, items):
    for doc_id, text in docs:
        for item_id, passage in items:
            doc, item = tokenize_words(text), tokenize_words(passage)
            for offset in range(-len(item), len(doc)):
                matches = [
                    pos
                    for pos, word in enumerate(item, offset)
                    if 0 <= pos < len(doc) and doc[pos] == word
                ]
                windows = [matches[n : n + 11] for n in range(len(matches) - 10)]
                if overlap := {
                    pos
                    for window in windows
                    if window[-1] - window[0] < 13
                    for pos in window
                }:
                    yield doc_id, item_id, min(overlap), max(overlap) + 1, min(
                        overlap
                    ) - offset, len(overlap)


def test_matches_brute_force_on_passages_with_replaced_words(spark):
    rng = random.Random(0)
    items = [(n, generate_text(n, rng.randint(9, 40))) for n in range(12)] + [
        (20, None),
        (21, ""),
        (None, generate_text(50, 20)),
    ]
    docs = [(1000, None), (1001, ""), (None, items[-1][1])]
    for doc_id in range(150):
        replace_rate = rng.choice((0, 0.1, 0.2, 0.4))
        words = [
            "other" if rng.random() < replace_rate else word
            for word in items[doc_id % 12][1].split()
        ]
        passage = rng.choice((" ", ", ", "\n")).join(words)
        prefix = generate_text(-doc_id - 100, doc_id % 7)
        suffix = generate_text(doc_id + 100, doc_id % 3)
        docs.append((doc_id, f"{prefix} {passage.upper()}. {suffix}"))
    expected = to_multiset(brute_force_overlaps(docs, items))
    assert 50 < len(expected) < 140
    input_dfs = create_df(spark, docs + docs[:9]), create_df(
        spark, items * 2, BENCHMARK_SCHEMA
    )
    assert to_multiset(find_overlaps(*input_dfs).collect()) == expected
    assert {
        row.doc_id for row in find_contaminated_documents(*input_dfs).collect()
    } == {row[0] for row in expected}


def test_prompt_shared_by_many_items_is_counted_once(spark):
    prompt = generate_text(1, 20)
    docs_df = create_df(
        spark, [(n, f"{generate_text(-n - 5000, 3)} {prompt}") for n in range(200)]
    )
    benchmark_df = create_df(
        spark,
        [(n, f"{prompt} {generate_text(n + 2, 9)}") for n in range(200)],
        BENCHMARK_SCHEMA,
    )
    assert to_multiset(
        find_contaminated_documents(docs_df, benchmark_df).collect()
    ) == to_multiset((n, 13, 3, 15) for n in range(200))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("11111111",))
    assert SpacedSeeds(8, 0, ("11111111",)).lead == 0


def test_drops_only_contaminated_documents_and_preserves_columns(spark):
    item = generate_text(1, 15)
    rows = [
        (1, generate_text(2, 50_000) + " " + item, 1, "a"),
        (2, generate_text(3, 40), 2, "b"),
    ]
    rows += [(3, None, 3, None), (None, item, 4, "")]
    docs_df = create_df(
        spark, rows + rows[1:2], "doc_id bigint, text string, item_id int, seed string"
    )
    assert to_multiset(
        decontaminate(
            docs_df, create_df(spark, [(1, item)], BENCHMARK_SCHEMA)
        ).collect()
    ) == to_multiset([rows[1], rows[1], rows[2]])


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        decontaminate(
            create_df(spark, rows), create_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        decontaminate(
            create_df(spark, []), create_df(spark, rows, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )


def test_flags_sample_documents_that_quote_a_benchmark_item(spark, sample_dir):
    items = [
        tokenize_words(text)
        for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    quotes = [" ".join(words[1:-1]) for words in items]
    docs = {
        doc_id: " ".join(tokenize_words(text))
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: any(quote in text for quote in quotes) for doc_id, text in docs.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.is_contaminated
        for row in benchmark_contamination(spark, sample_dir).collect()
    } == expected
