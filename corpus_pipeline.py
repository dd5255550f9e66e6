"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm import stages

STAGES = [
    ("quality_filter", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus tables in `sf_dir` and return the token IDs of the remaining documents."""
    return stages.run_stages(spark, sf_dir, STAGES)
