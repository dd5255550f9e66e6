"""Read training corpus tables, stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.tables import resolve_table_location

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all of its columns, raising ``ValueError`` if a required column is missing."""
    df = spark.read.parquet(resolve_table_location(spark, data_dir, name).uri)
    if missing_columns := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(
            f"The table {name} in {data_dir} lacks {', '.join(missing_columns)}."
        )
    return df
