from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import create_df, generate_text
from wattledger.llm.cluster import checkpoint_to_storage

DOCUMENTS_SCHEMA = "doc_id bigint, text string, n_chars bigint, score string, n_removed string, `others.x` int"
PASSAGE = generate_text(500, 60)
ITEM = generate_text(501, 20)
# Synthetic spam for these tests.
SPAM = "WIN $$$ NOW!!! " * 40


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {n: SPAM + str(n) if n % 2 else generate_text(n, 100) for n in range(40)}
    texts |= {
        100: texts[0],
        101: texts[2] + " more",
        102: f"{generate_text(102, 50)} {PASSAGE}",
        103: f"{PASSAGE} {generate_text(103, 50)}",
        104: f"{generate_text(104, 50)} {ITEM}",
        105: PASSAGE,
        106: None,
        107: "",
        108: generate_text(108, 30_000),
        None: generate_text(109, 60),
    }
    rows = [
        (doc_id, text, text and len(text) or None, "a", "b", 1)
        for doc_id, text in texts.items()
    ]
    labels = [(n, 1 - n % 2) for n in range(40)] + [(106, 1), (107, 1)]
    folder = tmp_path_factory.mktemp("corpus")
    create_df(spark, rows + rows[4:5], DOCUMENTS_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    create_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids_by_stage = [set(range(1, 40, 2)), {100, 101}, {105}, {104}]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        ids_before = {row.doc_id for row in docs_df.collect()}
        docs_df = checkpoint_to_storage(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert ids_before - {row.doc_id for row in docs_df.collect()} == expected
    retained_docs = {row.doc_id: row for row in docs_df.collect()}
    assert retained_docs[103] == (
        103,
        generate_text(103, 50),
        len(generate_text(103, 50)),
        "a",
        "b",
        1,
    )
    assert {
        row.doc_id for row in set(retained_docs.values()) - set(input_df.collect())
    } == {102, 103}

    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted((row.doc_id for row in encoded), key=str) == sorted(
        retained_docs, key=str
    )
    assert all(len(row.token_ids) == row.n_tokens for row in encoded)
    assert all(
        bool(row.n_tokens) == bool(retained_docs[row.doc_id].text) for row in encoded
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_df(spark, [], DOCUMENTS_SCHEMA), corpus_dir
        ).collect()
        == []
    )
