"""Pipeline stages that turn raw documents into training tokens, and a runner for them.

Each stage takes a session, the previous stage's output and the corpus table directory. All stages
except token encoding preserve the input columns. Nulls, duplicate rows and empty or very long texts
are handled as documented by the underlying operator. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.bpe import BpeCodec
from wattledger.llm.cluster import checkpoint_to_storage
from wattledger.llm.decontamination import decontaminate
from wattledger.llm.jaccard_join import JaccardJoin
from wattledger.llm.queries import QUALITY_THRESHOLD, train_quality_classifier
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.tables import read_corpus_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``data_dir`` and drop the documents it rejects."""
    return train_quality_classifier(spark, data_dir).keep(docs, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates."""
    return JaccardJoin(docs).deduplicated()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` if present, and drop documents that lose every word."""
    other_columns = F.struct("*").dropFields("text").alias("others")
    deduplicated_df = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns)
    )
    is_unchanged = F.col("n_removed") == 0
    columns = {
        name: F.col("text") if name == "text" else F.col("others")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    filtered_df = deduplicated_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*[value.alias(name) for name, value in columns.items()])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``data_dir``."""
    return decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
    encoded_df = BpeCodec.for_corpus(docs).encode(docs.select("doc_id", "text"))
    return encoded_df.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages in order on the documents table, checkpointing each result to shared storage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = checkpoint_to_storage(stage(spark, docs, data_dir))
    return docs
