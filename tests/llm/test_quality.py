from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_df, generate_text, read_table_rows
from wattledger.llm.byte_cnn import ByteCnn, chunk_texts
from wattledger.llm.quality import QualityClassifier
from wattledger.llm.queries import quality_scores
from wattledger.llm.texts import TextBatch

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("length", [4, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_four_byte_window(length):
    data = generate_text(length, length).encode()[:length]
    chunks, counts = chunk_texts(TextBatch(pa.array([b"before", data, None])))
    doc_chunks = [bytes(chunk[chunk < 256].tolist()) for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(doc_chunks), 1]
    assert all(chunk in data for chunk in doc_chunks)
    assert all(
        any(data[pos : pos + 4] in chunk for chunk in doc_chunks)
        for pos in range(length - 3)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteCnn(
        *(
            rng.normal(0, 0.2, weights.shape)
            for weights in vars(ByteCnn.untrained(rng)).values()
        )
    )
    chunks, counts = chunk_texts(
        TextBatch(pa.array([generate_text(1, 60), "tiny", ""]))
    )
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, delta):
        perturbed_model = ByteCnn(**{**vars(model), name: getattr(model, name) + delta})
        return -np.log(
            np.abs(1 - labels - perturbed_model.probabilities(chunks, counts))
        ).mean()

    for name, gradient in vars(model.gradients(chunks, counts, labels)).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-3
        )


def test_trains_on_edge_case_rows_and_scores_without_truncation(spark):
    # Synthetic spam for this test.
    spam = "WIN $$$ NOW!!! " * 40
    rows = [(n, generate_text(n, 80) + " " + spam * (n % 2)) for n in range(80)] + [
        (90, None),
        (None, spam),
        (2, generate_text(2, 80)),
    ]
    labels = [(n, 1 - n % 2) for n in range(80)] + [
        (0, 1),
        (1, None),
        (3, 7),
        (90, 1),
        (None, 1),
        (555, 0),
    ]
    classifier = QualityClassifier.fit(
        create_df(spark, rows),
        create_df(spark, labels, LABELS_SCHEMA),
        max_examples=60,
        steps=150,
    )

    long_text = generate_text(100, 30_000)
    texts = [long_text, long_text + " " + spam * 200, None, "", long_text]
    docs_df = create_df(
        spark,
        [(n, text, "x") for n, text in enumerate(texts)],
        "doc_id bigint, text string, score string",
    )
    clean_score, spam_score, null_score, empty_score, duplicate_score = (
        row.score for row in classifier.score(docs_df).orderBy("doc_id").collect()
    )
    assert 0 <= spam_score < 0.3 < clean_score <= 1
    assert (null_score, duplicate_score) == pytest.approx((empty_score, clean_score))
    assert classifier.keep(docs_df.filter("doc_id < 2"), 0.3).collect() == [
        (0, long_text, "x")
    ]
    assert classifier.score(create_df(spark, [])).collect() == []


def test_score_is_one_half_without_training_examples(spark):
    docs_df = create_df(spark, [(1, "text")])
    assert (
        QualityClassifier.fit(docs_df, create_df(spark, [], LABELS_SCHEMA))
        .score(docs_df)
        .first()
        .score
        == 0.5
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
