"""Queries that run the operators on a directory of corpus tables and return compact results for auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.bit_sliced_search import top_k
from wattledger.llm.bpe import BpeCodec
from wattledger.llm.decontamination import find_contaminated_documents
from wattledger.llm.html_extraction import extract_main_text
from wattledger.llm.jaccard_join import JaccardJoin
from wattledger.llm.quality import QualityClassifier
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.suffix_dedup import remove_earlier_matches
from wattledger.llm.tables import read_corpus_table
from wattledger.llm.warc import build_catalogue, read_archives, write_archives
from wattledger.workspace import generate_run_name, get_shared_folder

QUALITY_THRESHOLD = 0.3


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near-duplicates."""
    return JaccardJoin(_read_document_texts(spark, data_dir)).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the word positions where a confirmed seed starts."""
    docs = _read_document_texts(spark, data_dir)
    contaminated = find_contaminated_documents(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select("doc_id", "n_hits")
    by_document = contaminated.union(docs.select("doc_id", F.lit(0))).groupBy("doc_id")
    return by_document.agg(
        (F.max("n_hits") > 0).alias("is_contaminated"), F.max("n_hits").alias("n_hits")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    deduped = remove_repeated_passages(_read_document_texts(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = _read_document_texts(spark, data_dir)
    token_ids = F.col("round_trip.token_ids")
    return (
        BpeCodec.for_corpus(docs, tokenizer_path)
        .round_trip(docs)
        .select(
            "doc_id",
            F.size(token_ids).cast("bigint").alias("n_tokens"),
            F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            F.sha2("round_trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag (null if the id is null)."""
    scored = train_quality_classifier(spark, data_dir).score(
        _read_document_texts(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def earlier_match_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long matches with earlier documents and return removed byte counts and digests of the remaining bytes."""
    return remove_earlier_matches(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in a new directory, read them back and return the record catalogue.

    By default, the directory is created under the shared folder. Corrupt data appears as rows of type ``gap``.
    """
    output_dir = (
        output_dir or (get_shared_folder(spark) / generate_run_name("archives")).uri
    )
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    catalogue = build_catalogue(read_archives(spark, output_dir))
    return catalogue.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on an 80% split of the labelled documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityClassifier.fit(_read_document_texts(spark, data_dir), labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
