"""Score document quality with a byte-level convolutional network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import lengths_to_offsets, concat_ranges
from wattledger.llm.byte_cnn import CHUNK_BYTES, ByteCnn, chunk_texts
from wattledger.llm.cluster import make_batched_text_udf
from wattledger.llm.texts import TextBatch, byte_lengths, pack_binary, unpack_binary


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts document quality from text alone. Null text is treated as empty in both training and scoring."""

    network: ByteCnn

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = 8192,
        max_chunks: int = 8,
        steps: int = 1000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the documents labelled 0 or 1 in ``labels``.

        Training runs in the calling process on a bounded sample: up to ``max_examples`` documents, selected
        by id hash, with up to ``max_chunks`` evenly spaced chunks from each.

        Rows with a null id or a label other than 0 or 1 are ignored. Multiple labels for an id are averaged,
        and an id with multiple texts contributes one example. With no training examples, all scores are 0.5.
        """
        label = labels[label_column].cast("double")
        mean_labels = (
            labels.filter(label.isin(0, 1))
            .groupBy(labels[id_column].alias("id"))
            .agg(F.avg(label).alias("label"))
        )
        texts = docs.select(
            docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")
        )
        sample = (
            mean_labels.join(texts, "id", "left_semi")
            .orderBy(F.xxhash64("id", F.lit(seed)), "id")
            .limit(max_examples)
        )
        sample_chunks_udf = make_batched_text_udf(
            docs.sparkSession,
            lambda batch: _sample_chunks_evenly(batch, max_chunks),
            "binary",
        )
        chunked = texts.join(F.broadcast(sample), "id").select(
            "id", "label", sample_chunks_udf("text").alias("chunks")
        )
        examples = (
            chunked.groupBy("id", "label")
            .agg(F.min("chunks").alias("chunks"))
            .toArrow()
            .sort_by("id")
        )

        chunks = unpack_binary(examples["chunks"], np.int16).reshape(-1, CHUNK_BYTES)
        chunk_counts = byte_lengths(examples["chunks"]) // (
            CHUNK_BYTES * chunks.itemsize
        )
        return cls(
            ByteCnn.fitted(
                chunks, chunk_counts, examples["label"].to_numpy(), steps, seed
            )
        )

    def score(
        self, docs: DataFrame, text_column: str = "text", score_column: str = "score"
    ) -> DataFrame:
        """Add the probability of label 1 as ``score_column``, replacing any existing column with that name.

        Texts are never truncated. Rows are scored independently, so duplicates are preserved
        and empty input produces an empty result.
        """
        score_udf = make_batched_text_udf(docs.sparkSession, self._scores, "double")
        return docs.withColumn(
            score_column, score_udf(docs[text_column].cast("string"))
        )

    def keep(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, leaving their columns unchanged."""
        score_udf = make_batched_text_udf(docs.sparkSession, self._scores, "double")
        return docs.filter(score_udf(docs[text_column].cast("string")) >= threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.probabilities(*chunk_texts(TextBatch(texts))))


def _sample_chunks_evenly(texts: pa.Array, max_chunks: int) -> pa.Array:
    chunks, chunk_counts = chunk_texts(TextBatch(texts))
    n_sampled = np.minimum(chunk_counts, max_chunks)
    relative_positions = (
        concat_ranges(np.zeros_like(n_sampled), n_sampled) + 0.5
    ) / np.repeat(n_sampled, n_sampled)
    indices = np.repeat(lengths_to_offsets(chunk_counts)[:-1], n_sampled) + (
        relative_positions * np.repeat(chunk_counts, n_sampled)
    ).astype(np.int64)
    return pack_binary(
        chunks[indices].ravel(), lengths_to_offsets(n_sampled) * CHUNK_BYTES
    )
